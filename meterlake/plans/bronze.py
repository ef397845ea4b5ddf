"""Ingest source files as-is into landing tables, adding lineage columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline, lit

from meterlake.operators.frames import union_all
from meterlake.operators.profiling import by_table, row_counts
from meterlake.plans.suppression import flag_suppressed, drop_suppressed
from meterlake.session import run_concurrently
from meterlake.sources.deliveries import (
    add_lineage,
    list_feed_files,
    find_feed_paths,
    feed_relative_path,
    scan_feed,
    scan_files,
)
from meterlake.sources.feeds import CORE_FEEDS, SIDE_FEEDS, Feed
from meterlake.sources.folders import FileInfo
from meterlake.sources.lakehouse import TableChange, Lakehouse
from meterlake.sources.manifests import find_manifest_paths, scan_manifest
from meterlake.sources.tables import DQ_MANIFESTS, LOADED_FILES_BY_FEED, landing_table


def read_bronze_rows(
    lake: Lakehouse,
    feed: Feed,
    files: Sequence[FileInfo],
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Read the given files with lineage columns, excluding the rows of erased customers."""
    table = landing_table(feed)
    if not files:
        return lake.empty(table)
    return drop_suppressed(
        lake, table, add_lineage(scan_files(lake.spark, feed, files), ingested_at)
    )


def build_loaded_file_records(
    lake: Lakehouse, feed: Feed, files: Iterable[FileInfo]
) -> DataFrame:
    """Build records for the table that tracks a daily feed's loaded files."""
    table = LOADED_FILES_BY_FEED[feed]
    records = [
        dict(zip(table.types, (feed_relative_path(feed, path), *metadata), strict=True))
        for path, *metadata in files
    ]
    records_array = from_json(
        lit(json.dumps(records)), f"array<struct<{table.columns}>>"
    )
    return lake.spark.range(1, numPartitions=1).select(inline(records_array))


def land_feed(
    lake: Lakehouse, source: str, feed: Feed, ingested_at: datetime | None = None
) -> None:
    """Overwrite a feed's landing table. For a daily feed, also record exactly which files were loaded."""
    files = list_feed_files(lake.spark, source, feed)
    df = read_bronze_rows(lake, feed, files, ingested_at)
    changes = [TableChange(landing_table(feed), df, arranged=True)]
    if feed in LOADED_FILES_BY_FEED:
        changes.append(
            TableChange(
                LOADED_FILES_BY_FEED[feed], build_loaded_file_records(lake, feed, files)
            )
        )
    lake.commit(changes)


def ingest_feeds(
    lake: Lakehouse, source: str, feeds: Sequence[Feed] = CORE_FEEDS
) -> None:
    """Ingest feeds concurrently with a shared ingestion timestamp. Defaults to the whole bronze layer."""
    ingested_at = datetime.now(UTC)
    run_concurrently(
        lake.spark,
        [partial(land_feed, lake, source, feed, ingested_at) for feed in feeds],
    )


def reconcile_ingestion(
    lake: Lakehouse, source: str, feeds: Sequence[Feed] = CORE_FEEDS
) -> DataFrame:
    """Return the source, suppressed (erased customer) and landed row counts for each delivered feed."""
    feeds_by_table = {
        landing_table(feed): feed
        for feed in feeds
        if find_feed_paths(lake.spark, source, feed)
    }
    source_counts = {
        table.name: flag_suppressed(
            lake, table, scan_feed(lake.spark, source, feed)
        ).selectExpr(
            "count(*) AS delivered_rows", "count_if(is_subject) AS suppressed_rows"
        )
        for table, feed in feeds_by_table.items()
    }
    target_counts = row_counts(
        {table.name: lake.read(table) for table in feeds_by_table}
    )
    return by_table(source_counts).join(
        target_counts.withColumnRenamed("row_count", "landed_rows"), "table_name"
    )


def ingest_side_feeds(lake: Lakehouse, source: str) -> None:
    """Ingest any side feeds and manifests present in `source`."""
    ingest_feeds(
        lake,
        source,
        [feed for feed in SIDE_FEEDS if find_feed_paths(lake.spark, source, feed)],
    )
    manifests = [
        scan_manifest(lake.spark, path)
        for path in find_manifest_paths(lake.spark, source)
    ]
    if manifests:
        lake.replace(DQ_MANIFESTS, union_all(manifests))
