"""Reporting on orphan files left by interrupted jobs. The library never deletes them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.frames import union_all
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.tables import ALL_TABLES, Table

RETENTION_DAYS = 7


def read_leftover_rows(lake: Lakehouse, table: Table) -> DataFrame | None:
    """Read a table's orphan files, if any. An unreadable file fails the job with an error that names it."""
    folders = lake.leftovers(table)
    return (
        lake.spark.read.schema(table.columns).parquet(
            *folders, recursiveFileLookup=True
        )
        if folders
        else None
    )


def list_leftover_files(
    lake: Lakehouse, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """List each orphan file with its table, size, modification time and whether it `is_expired` (safe to delete).

    Live files and files needed to recover an interrupted commit are never listed. Files from in-progress writes
    are listed, and only the retention period distinguishes them from orphan files.
    """
    reader = lake.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    folders_by_table = {
        table: folders for table in ALL_TABLES if (folders := lake.leftovers(table))
    }
    return union_all(
        reader.load(folders).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "path AS file_path",
            "length AS bytes",
            "modificationTime AS written_at",
            f"modificationTime < now() - INTERVAL {retention_days} DAYS AS is_expired",
        )
        for table, folders in (folders_by_table or {ALL_TABLES[0]: []}).items()
    )
