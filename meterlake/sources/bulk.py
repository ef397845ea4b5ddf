"""Bulk writes for readings. Spark's defaults waste memory and disk on such high-volume, narrow rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from meterlake.sizes import get_max_partition_bytes

# Cap the input split size, since a reading is over twenty times as large in memory as on disk.
SPLIT_BYTES = 16 * 2**20
SPLIT_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"

# Output partitions a task writes concurrently before it falls back to sorting the remaining rows by partition.
MAX_CONCURRENT_WRITERS = 32

_UNPLANNED_WRITE_CONFIG = {"spark.sql.optimizer.plannedWrite.enabled": False}

# A planned write would drop its sort during planning, then fail if the writer limit were restored before it ran.
# Key order therefore matters: planned writes are disabled first and restored last.
_UNSORTED_WRITE_CONFIG = {
    **_UNPLANNED_WRITE_CONFIG,
    "spark.sql.maxConcurrentOutputFileWriters": MAX_CONCURRENT_WRITERS,
}

# The Parquet v2 writer delta-encodes IDs.
_BULK_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_lock = Lock()
_override_ref_counts: Counter[tuple[JavaObject, str]] = Counter()
_original_config: dict[tuple[JavaObject, str], str] = {}


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so sorts do not spill, and let partitioned writes skip their sort.

    Skipping the sort keeps task memory low even for a non-splittable file, such as a daily CSV. Both are only
    configurable per session and writes run concurrently, so the last context to exit restores the settings.
    """
    return _override_config(
        spark,
        {
            SPLIT_SIZE_CONFIG_KEY: min(SPLIT_BYTES, get_max_partition_bytes(spark)),
            **_UNSORTED_WRITE_CONFIG,
        },
    )


def disable_planned_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable planned writes so one thread can safely enter `use_small_splits` while another starts a write.

    Spark fails a write if the setting is disabled during planning, so it stays disabled for the whole block.
    """
    return _override_config(spark, _UNPLANNED_WRITE_CONFIG)


@contextmanager
def _override_config(
    spark: SparkSession, settings: dict[str, int | bool]
) -> Iterator[None]:
    """Override session config. Each key is reference-counted and restored when the last context using it exits."""
    java_session = spark._jsparkSession
    with _lock:
        for key, value in settings.items():
            if not _override_ref_counts[java_session, key]:
                _original_config[java_session, key] = spark.conf.get(key)
                spark.conf.set(key, value)
            _override_ref_counts[java_session, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in reversed(settings):
                _override_ref_counts[java_session, key] -= 1
                if not _override_ref_counts[java_session, key]:
                    del _override_ref_counts[java_session, key]
                    spark.conf.set(key, _original_config.pop((java_session, key)))


def write_bulk(
    rows: DataFrame,
    path: str,
    mode: str | None = None,
    folders: str | list[str] | None = None,
    **options: str,
) -> None:
    """Write highly compressed Parquet, partitioned by the columns in `folders`."""
    with use_small_splits(rows.sparkSession):
        rows.write.options(**_BULK_PARQUET_OPTIONS, **options).parquet(
            path, mode, folders
        )
