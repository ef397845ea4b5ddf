"""Directory listing, move and marker file utilities for any file system that Spark supports.

This is the only module that deletes anything, and it deletes only the randomly named directories
that it created during the current run.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from meterlake.errors import MeterlakeError


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_visible(name: str) -> bool:
    """Apply Spark's hidden file filter, which excludes metadata files and in-progress copies."""
    return not name.startswith(("_", ".")) and not name.endswith("._COPYING_")


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the directory is missing."""
        return sorted(
            path.rsplit("/", 1)[1] for path in self.matches(directory, pattern)
        )

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under a directory that match a glob."""
        statuses = self._system.globStatus(self._path(f"{directory}/{pattern}")) or []
        return [status.getPath().toString() for status in statuses]

    def files(self, path: str) -> Iterator[FileInfo]:
        """Recursively yield the non-hidden files at or under a path."""
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if not _is_visible(entry_path.rsplit("/", 1)[1]):
                continue
            if status.isDirectory():
                yield from self.files(entry_path)
            else:
                yield FileInfo(
                    entry_path, status.getLen(), status.getModificationTime()
                )

    def read_text(self, path: str) -> str:
        """Read the contents of a marker file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a marker file."""
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, path: str, target: str) -> None:
        """Stream a file to a new path, which may be on another file system."""
        hadoop_conf = self._system.getConf()
        target_path = self._path(target)
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._system,
            self._path(path),
            target_path.getFileSystem(hadoop_conf),
            target_path,
            False,
            False,
            hadoop_conf,
        )

    def move(self, path: str, target: str, but: Collection[str] = ()) -> None:
        """Rename a file or directory, or merge it into an existing directory, excluding the names in `but`.

        Never overwrites files, and is safe to retry after an interruption.
        """
        if not self.exists(target):
            self._system.mkdirs(self._path(target).getParent())
            if not self._system.rename(self._path(path), self._path(target)):
                raise MeterlakeError(f"Could not move {path} to {target}.")
        elif self._system.getFileStatus(self._path(target)).isDirectory():
            for name in self.names(path):
                if _is_visible(name) and name not in but:
                    self.move(f"{path}/{name}", f"{target}/{name}")
        else:
            raise MeterlakeError(f"{target} is in the way of {path}.")

    def make(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under `parent`."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        self._made.add(directory)
        return directory

    def make_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        directory = self.make(parent, prefix)
        self._system.deleteOnExit(self._path(directory))
        return directory

    def discard(self, directory: str) -> None:
        """Delete a directory created by `make`. Raise `MeterlakeError` for any other path."""
        if directory not in self._made:
            raise MeterlakeError(f"{directory} was not made by this run.")
        self._system.delete(self._path(directory), True)
        self._made.remove(directory)
