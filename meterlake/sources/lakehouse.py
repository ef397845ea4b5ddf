"""Read and write the declared tables as plain Parquet under a single root directory.

Parquet does not support updates or deletes, and Spark cannot overwrite a table while reading it, so every
write has two phases. First, the new rows for all affected tables are staged in their final layout, where
they can be validated; a failure in this phase leaves the tables unchanged. Then they are published: new
data is moved into place and replaced data is overwritten. If publishing is interrupted, readers see the
staged rows until the next writer completes the commit.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from meterlake.errors import SchemaChangeError
from meterlake.session import run_concurrently
from meterlake.sources.bulk import write_bulk
from meterlake.sources.folders import HadoopFileSystem
from meterlake.sources.tables import ALL_TABLES, Table

# The ready marker flags a fully written staging directory and is renamed once its data is published.
_READY_MARKER = "_ready"
_PUBLISHED_MARKER = "_published"

# Glob for the temporary directories where Spark keeps uncommitted output.
_UNCOMMITTED_OUTPUT_GLOB = (
    "{.spark-staging-*,{,.spark-staging-*/}_temporary/*/{task_*,_temporary/attempt_*}}"
)


@dataclass(frozen=True)
class TableChange:
    """A pending write to a table. The rows may be derived from that same table.

    The rows overwrite the whole table, or only the given `partitions`. Rows in other partitions are
    appended, so an empty `partitions` makes the change a plain append. Set `arranged` to skip the shuffle
    when the rows are already clustered by partition.
    """

    table: Table
    rows: DataFrame
    partitions: Collection | None = None
    arranged: bool = False


class Lakehouse:
    """Read and write access to the tables under `root`. Only one job at a time may write to a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.folders = HadoopFileSystem(spark, self.root)
        self._staging = f"{self.root}/_staging"
        self._recovering = Lock()

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write. Only a commit creates its directory."""
        return self.folders.exists(self.path(table)) or bool(self._unpublished([table]))

    def layer_tables(self, *layers: str) -> list[Table]:
        """List the existing tables in the given layers, or in all layers by default."""
        return [
            table
            for table in ALL_TABLES
            if (not layers or table.layer in layers) and self.exists(table)
        ]

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table. If `partitions` is given, only those partitions are listed and scanned."""
        path = self.path(table)
        staging_dirs = self._unpublished([table])
        if not staging_dirs:
            df = self._scan(path, table, partitions)
            return df.selectExpr(*table.types) if table.folder_column else df

        staged_path = f"{staging_dirs[0]}/{table}"
        replaced = json.loads(self.folders.read_text(f"{staged_path}.json"))["replaced"]
        df = self._scan(
            staged_path, table, partitions if self.folders.exists(staged_path) else ()
        )
        if replaced is not None and self.folders.exists(path):
            existing_df = self._scan(path, table, partitions)
            is_replaced = (
                col(table.folder_column).cast("string").isin(replaced)
                if replaced
                else lit(False)
            )
            df = df.unionByName(existing_df.filter(~is_replaced))
        return df.selectExpr(*table.types)

    def read_all(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Read several tables, listing their files concurrently."""
        dfs = run_concurrently(
            self.spark, [partial(self.read, table) for table in tables]
        )
        return dict(zip(tables, dfs, strict=True))

    def read_or_empty(
        self, table: Table, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table, partitions) if self.exists(table) else self.empty(table)

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
        )
        return self.spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")

    def replace(
        self, table: Table, rows: DataFrame, *, change_schema: bool = False
    ) -> None:
        """Create or overwrite a table, so that reruns are idempotent.

        Creates the layer if it is missing. Existing data is kept until all new rows have been computed.
        """
        self.recover(table)
        if (
            not change_schema
            and self.exists(table)
            and not self.has_declared_schema(table)
        ):
            raise SchemaChangeError(
                f"{table} is stored with other columns; pass change_schema=True."
            )
        self.commit([TableChange(table, rows)])

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently, each in its own transaction."""
        run_concurrently(
            self.spark,
            [partial(self.replace, table, df) for table, df in dfs_by_table.items()],
        )

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.commit([TableChange(table, rows, ())])

    def commit(self, changes: Sequence[TableChange]) -> None:
        """Apply changes to several tables atomically. The new rows may be derived from those tables."""
        self.recover(*(change.table for change in changes))
        with self.transaction() as staging_area:
            staging_area.add(*changes)

    @contextmanager
    def transaction(self) -> Iterator[StagingArea]:
        """Publish the changes staged in the block unless it raises. Call `recover` before reading the target tables."""
        staging_dir = self.folders.make(self._staging, "commit")
        try:
            yield StagingArea(self, staging_dir)
        except Exception:
            self.folders.discard(staging_dir)
            raise
        self.folders.write_text(f"{staging_dir}/{_READY_MARKER}", "")
        self._publish(staging_dir)
        self.folders.discard(staging_dir)

    def recover(self, *tables: Table) -> bool:
        """Complete interrupted commits that involve any of the tables, and return whether any were found.

        Recovery moves files, so a job must call this before reading a table that it will modify.
        """
        with self._recovering:
            pending_dirs = self._unpublished(tables)
            for staging_dir in pending_dirs:
                self._publish(staging_dir)
        return bool(pending_dirs)

    def leftovers(self, table: Table) -> list[str]:
        """List a table's orphaned directories: output of interrupted jobs that no reader or writer needs."""
        pending_paths = {
            f"{staging_dir}/{table}" for staging_dir in self._unpublished([table])
        }
        orphaned = [
            path
            for path in self.folders.matches(self._staging, f"*/{table}{{,.split}}")
            if path not in pending_paths
        ]
        uncommitted = (
            self.folders.matches(path, _UNCOMMITTED_OUTPUT_GLOB)
            for path in [self.path(table), *orphaned]
        )
        return [*orphaned, *chain.from_iterable(uncommitted)]

    def has_declared_schema(self, table: Table) -> bool:
        """Return whether an existing table's files, if any, match its declared schema."""
        try:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return True
            raise
        data_columns = {*actual_types, *table.types} - {table.folder_column}
        return all(
            actual_types.get(name) == table.types.get(name) for name in data_columns
        )

    def stored_partitions(
        self, table: Table, values: Collection, path: str | None = None
    ) -> dict[str, str]:
        """Map partition values to their existing directories, in the table or in its copy at `path`."""
        partition_dirs = {
            str(value): f"{path or self.path(table)}/{table.folder_column}={value}"
            for value in values
        }
        return {
            value: directory
            for value, directory in partition_dirs.items()
            if self.folders.exists(directory)
        }

    def _scan(
        self, path: str, table: Table, partitions: Collection | None
    ) -> DataFrame:
        """Read a path that has the table's layout, including the partition column."""
        input_paths = (
            [path]
            if partitions is None
            else list(self.stored_partitions(table, partitions, path).values())
        )
        if not input_paths:
            return table.with_folder_column(self.empty(table))
        return (
            self.spark.read.schema(table.stored_columns)
            .option("basePath", path)
            .parquet(*input_paths)
        )

    def _unpublished(self, tables: Sequence[Table]) -> list[str]:
        """List the staging directories of ready but unpublished commits that involve any of the tables."""
        ready_dirs = (
            marker.rsplit("/", 1)[0]
            for marker in self.folders.matches(self._staging, f"*/{_READY_MARKER}")
        )
        return [
            path
            for path in ready_dirs
            if any(self.folders.exists(f"{path}/{table}.json") for table in tables)
        ]

    def _publish(self, staging_dir: str) -> None:
        entries = [
            json.loads(self.folders.read_text(path))
            for path in self.folders.matches(staging_dir, "*.json")
        ]
        jobs = [
            partial(
                self._publish_table,
                Table(**entry["table"]),
                staging_dir,
                entry["replaced"],
            )
            for entry in entries
        ]
        run_concurrently(self.spark, jobs)
        self.folders.move(
            f"{staging_dir}/{_READY_MARKER}", f"{staging_dir}/{_PUBLISHED_MARKER}"
        )

    def _publish_table(
        self, table: Table, staging_dir: str, replaced: list[str] | None
    ) -> None:
        """Overwrite the whole table, or overwrite the `replaced` partitions and move in the other staged files."""
        staged_path = f"{staging_dir}/{table}"
        partition_col = table.folder_column
        staged_partitions = self.stored_partitions(table, replaced or (), staged_path)
        if replaced is None or staged_partitions:
            df = self._scan(staged_path, table, replaced)
            overwrite_mode = "static" if replaced is None else "dynamic"
            _write_files(
                table,
                df,
                self.path(table),
                "overwrite",
                partition_col,
                partitionOverwriteMode=overwrite_mode,
            )
        if replaced is None:
            return

        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for value in set(replaced) - staged_partitions.keys():
            self.empty(table).drop(partition_col).write.parquet(
                f"{self.path(table)}/{partition_col}={value}", "overwrite"
            )
        if self.folders.exists(staged_path):
            self.folders.move(
                staged_path,
                self.path(table),
                but={f"{partition_col}={value}" for value in replaced},
            )


class StagingArea:
    """A transaction's staging directory. Each table accepts one change, optionally preceded by `add_part`."""

    def __init__(self, lake: Lakehouse, staging_dir: str):
        self._lake, self._folder = lake, staging_dir
        self._begun: set[Table] = set()

    def add(self, *changes: TableChange) -> None:
        """Stage changes concurrently."""
        run_concurrently(
            self._lake.spark, [partial(self._write, change) for change in changes]
        )

    def extend(self, table: Table, rows: DataFrame) -> None:
        """Append rows, already clustered by partition, to a table's staged change."""
        conformed_df = table.with_folder_column(_enforce_schema(table, rows))
        _write_files(
            table,
            conformed_df,
            f"{self._folder}/{table}",
            "append",
            table.folder_column,
        )

    def add_part(
        self,
        table: Table,
        rows: DataFrame,
        side_output_tag: Column,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Stage pre-clustered rows like a `TableChange`, excluding those with a non-null `side_output_tag`.

        The excluded rows are returned with their tag in `part`, and are readable until the transaction ends.
        This splits a large result without computing or writing it twice. A later change to the table appends
        to the staged rows, and its `partitions` then determine what is overwritten.
        """
        staged_path = f"{self._folder}/{table}"
        fs = self._lake.folders
        tagged_df = rows.withColumn("part", coalesce(side_output_tag, lit(table.name)))
        conformed_df = _enforce_schema(table, tagged_df, "part")
        _write_files(
            table,
            conformed_df,
            f"{staged_path}.split",
            None,
            ["part", table.partition_by],
        )
        if fs.exists(main_output_path := f"{staged_path}.split/part={table.name}"):
            fs.move(main_output_path, staged_path)
            self._record(table, partitions)
        else:
            self._write(TableChange(table, self._lake.empty(table), partitions))
        self._begun.add(table)
        return self._lake.spark.read.schema(f"{table.columns}, part string").parquet(
            f"{staged_path}.split"
        )

    def read(self, table: Table) -> DataFrame:
        """Read the rows staged for a table."""
        return self._lake.spark.read.schema(table.stored_columns).parquet(
            f"{self._folder}/{table}"
        )

    def _write(self, change: TableChange) -> None:
        table = change.table
        conformed_df = table.with_folder_column(_enforce_schema(table, change.rows))
        clustered_df = (
            conformed_df
            if change.arranged
            else _repartition_for_write(table, conformed_df)
        )
        mode = "append" if table in self._begun else None
        _write_files(
            table, clustered_df, f"{self._folder}/{table}", mode, table.folder_column
        )
        self._record(table, change.partitions)

    def _record(self, table: Table, partitions: Collection | None) -> None:
        """Record what the staged rows overwrite: the whole table (null) or a list of existing partitions."""
        if partitions is None and self._lake.exists(table):
            replaced = None
        else:
            replaced = list(self._lake.stored_partitions(table, partitions or ()))
        entry = {"table": asdict(table), "replaced": replaced}
        self._lake.folders.write_text(f"{self._folder}/{table}.json", json.dumps(entry))


def collect_partition_values(table: Table, rows: DataFrame) -> list:
    """Collect the rows' distinct partition values (dates or buckets). The table layout bounds the result size."""
    return sorted(
        row[0]
        for row in table.with_folder_column(rows)
        .select(table.folder_column)
        .distinct()
        .collect()
    )


def _write_files(
    table: Table,
    rows: DataFrame,
    path: str,
    mode: str | None,
    partition_by: str | list[str] | None,
    **options: str,
) -> None:
    """Write Parquet, using `write_bulk` only for readings: it would make other tables look small enough to broadcast."""
    if "reading_id" in table.types:
        write_bulk(rows, path, mode, partition_by, **options)
    else:
        rows.write.options(**options).parquet(path, mode, partition_by)


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by the partition column, splitting skewed partitions across tasks."""
    return rows.hint("rebalance", table.folder_column) if table.folder_column else rows


def _enforce_schema(table: Table, rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the declared columns and `extra_columns`. Raise if a declared column is missing or has the wrong type."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{name} {dtype}"
        for name, dtype in table.types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaChangeError(f"The rows for {table} lack {', '.join(mismatches)}.")
    return rows.selectExpr(*table.types, *extra_columns)
