"""Text exports for systems that cannot read Parquet. Each export overwrites any previous one at its path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.parsing import ISO_DATE, ISO_TIME
from meterlake.sources.bulk import use_small_splits
from meterlake.sources.deliveries import CSV_DIALECT, STRICT_CSV_OPTIONS

_DATETIME_OPTIONS = {
    "dateFormat": ISO_DATE,
    "timestampFormat": ISO_TIME,
    "timeZone": "UTC",
}
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"} | _DATETIME_OPTIONS
_WRITE_OPTIONS = {"csv": CSV_DIALECT | _DATETIME_OPTIONS, "json": JSON_WRITE_OPTIONS}
_READ_OPTIONS = {
    "csv": STRICT_CSV_OPTIONS | _DATETIME_OPTIONS,
    "json": {"mode": "FAILFAST"} | _DATETIME_OPTIONS,
}

EXPORT_FORMATS = tuple(_WRITE_OPTIONS)


def export_table(rows: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a directory as CSV with a header or as JSON Lines."""
    rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).mode(
        "overwrite"
    ).save(path)


def scan_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read an export. Values round-trip unchanged, except that CSV converts empty strings to null."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path)
    )


def export_daily(
    rows: DataFrame,
    path: str,
    day: str,
    order_by: Sequence[str] = (),
    arranged: bool = False,
) -> None:
    """Write CSV with a header, partitioned by the `day` column and sorted by `order_by` within each file.

    A partition too large for one task is split across several files. Set `arranged` to skip the shuffle
    when the rows are already clustered by day.
    """
    sorted_df = (
        rows if arranged else rows.hint("rebalance", day)
    ).sortWithinPartitions(day, *order_by)
    writer = sorted_df.write.options(
        **_WRITE_OPTIONS["csv"], partitionOverwriteMode="static"
    )
    with use_small_splits(rows.sparkSession):
        writer.partitionBy(day).mode("overwrite").csv(path)
