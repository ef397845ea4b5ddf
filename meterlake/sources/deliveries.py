"""Readers for delivered CSV and JSON files.

A source directory contains each feed as a subdirectory (`customers/`), a single file (`customers.csv`), or both.
All non-hidden files in a feed directory are read recursively, regardless of name. Daily feeds take the delivery date
from a partition directory (`readings/batch_date=2024-10-01/`) or else from the filename (`readings_20241001.csv`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from meterlake.sources.feeds import Feed
from meterlake.sources.folders import FileInfo, HadoopFileSystem, escape_glob

# RFC 4180 in UTF-8, preserving leading and trailing whitespace. Shared by readers and writers.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# By default, Spark maps CSV columns by position and pads or truncates rows of the wrong length. These options
# raise an error on a mismatched header or field count instead.
STRICT_CSV_OPTIONS = {
    **CSV_DIALECT,
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
}

_JSON_ARRAY_OPTIONS = {"multiLine": "true", "mode": "FAILFAST"}

LINEAGE_COLUMNS = ("_source_file", "_ingested_at")

_FILENAME_DATE_PATTERN = r"(?<!\d)(\d{8}|\d{4}-\d\d-\d\d)(?!\d)"


def scan_csv_raw(
    spark: SparkSession, paths: str | list[str], schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files or directories with a header row and an explicit schema.

    Empty fields are read as null, and a mismatched header raises an error. With `multiline`, quoted values
    may span lines, but files cannot be split across tasks.
    """
    return (
        spark.read.schema(schema)
        .options(**STRICT_CSV_OPTIONS)
        .csv(paths, multiLine=multiline)
    )


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which requires a second pass over the data."""
    return spark.read.options(**CSV_DIALECT, multiLine="true", inferSchema="true").csv(
        path
    )


def scan_json_array(
    spark: SparkSession, paths: str | list[str], schema: str
) -> DataFrame:
    """Read files that each contain one multiline JSON array, returning one row per element."""
    return spark.read.schema(schema).options(**_JSON_ARRAY_OPTIONS).json(paths)


def find_feed_paths(spark: SparkSession, source_dir: str, feed: Feed) -> list[str]:
    """Return a feed's paths in the source directory, or an empty list if it has not been delivered."""
    fs = HadoopFileSystem(spark, source_dir)
    candidates = (
        f"{source_dir}/{feed.name}",
        f"{source_dir}/{feed.name}.{feed.file_format}",
    )
    return [path for path in candidates if fs.exists(path)]


def list_feed_files(spark: SparkSession, source_dir: str, feed: Feed) -> list[FileInfo]:
    """List all files in a feed. Raise `FileNotFoundError` if a required feed is missing."""
    paths = find_feed_paths(spark, source_dir, feed)
    if not paths and not feed.optional:
        raise FileNotFoundError(f"{source_dir} holds no delivery of {feed.name}.")
    fs = HadoopFileSystem(spark, source_dir)
    return [file for path in paths for file in fs.files(path)]


def scan_files(spark: SparkSession, feed: Feed, files: Sequence[FileInfo]) -> DataFrame:
    """Read only the given files of a feed."""
    paths = [escape_glob(file.path) for file in files]
    if feed.file_format == "json":
        return scan_json_array(spark, paths, feed.columns)
    return _normalise_delivered_rows(
        scan_csv_raw(spark, paths, feed.file_columns, feed.multiline), feed
    )


def scan_feed(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Read every delivery of a feed."""
    return scan_files(spark, feed, list_feed_files(spark, source_dir, feed))


def stream_feed(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a feed's directory, oldest first, with the same parsing as a batch load."""
    path = f"{source_dir}/{feed.name}"
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(
            f"A stream needs the folder {path}, even while it is empty."
        )
    reader = spark.readStream.schema(feed.file_columns).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if feed.file_format == "json":
        return reader.options(**_JSON_ARRAY_OPTIONS).json(path)
    return _normalise_delivered_rows(
        reader.options(**STRICT_CSV_OPTIONS).csv(path, multiLine=feed.multiline), feed
    )


def _normalise_delivered_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Strip a trailing carriage return from the last column, and add `batch_date` for daily feeds.

    The parser applies a file's first line ending to all lines, so a later CRLF can leave a CR in the last field.
    """
    *other_cols, last_col = df.columns
    strip_cr_expr = rf"IF(endswith({last_col}, '\r'), nullif(left({last_col}, length({last_col}) - 1), ''), {last_col}) AS {last_col}"
    df = df.selectExpr(*other_cols, strip_cr_expr)
    return (
        df.withColumn("batch_date", extract_delivery_date("_metadata.file_path"))
        if feed.daily
        else df
    )


def extract_delivery_date(url_expr: str) -> Column:
    """Extract the delivery date from a percent-encoded file path, failing the query if none can be parsed.

    This is evaluated per row, so the common `batch_date=` layout is parsed without a regular expression.
    """
    partition_date_expr = (
        f"try_cast(left(substring_index({url_expr}, '/batch_date=', -1), 10) AS date)"
    )
    filename_expr = _url_decode_sql(f"substring_index({url_expr}, '/', -1)")
    filename_date_expr = f"try_to_date(replace(regexp_extract({filename_expr}, r'{_FILENAME_DATE_PATTERN}'), '-'), 'yyyyMMdd')"
    error_expr = (
        f"raise_error(concat('No delivery day can be read from the name ', {url_expr}))"
    )
    return expr(
        f"coalesce(IF(contains({url_expr}, '/batch_date='), {partition_date_expr}, {filename_date_expr}), {error_expr})"
    )


def _url_decode_sql(url_expr: str) -> str:
    return f"url_decode(replace({url_expr}, '+', '%2B'))"


def add_lineage(df: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Add source file and ingestion timestamp columns. `df` must be read directly from files."""
    ingested_at_col = current_timestamp() if ingested_at is None else lit(ingested_at)
    return df.withColumns(
        {"_source_file": expr("_metadata.file_path"), "_ingested_at": ingested_at_col}
    )


def feed_relative_path(feed: Feed, path: str) -> str:
    """Return a file's path relative to its feed directory, which stays the same if the source is moved."""
    return path.rpartition(f"/{feed.name}/")[2]


def feed_relative_path_expr(feed: Feed, path_col: str) -> Column:
    """Return the column expression equivalent of `feed_relative_path` for Spark's percent-encoded paths."""
    return expr(_url_decode_sql(f"substring_index({path_col}, '/{feed.name}/', -1)"))
