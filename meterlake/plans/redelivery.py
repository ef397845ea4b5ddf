"""Incremental ingestion of new and modified reading files, producing the same tables as a full load.

Files are identified by name, size and modification time, regardless of delivery date. Overwriting a file removes
the rows previously loaded from it. That can restore duplicates those rows had superseded, so the affected dates
are rebuilt from bronze. Removing a file from the source, for example to archive it, does not remove its rows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from meterlake.operators.cleaning import with_partition_date
from meterlake.operators.conform import DRIFT_FORMAT, MAIN_FORMAT, conform_schema
from meterlake.operators.frames import (
    collect_distinct_dates,
    create_literal_df,
    aggregate_by,
    union_all,
)
from meterlake.plans.bronze import build_loaded_file_records, read_bronze_rows
from meterlake.plans.incremental import (
    INCREMENTAL_TABLES,
    count_incoming_readings,
    build_delivery_log_change,
    merge_readings,
    rebuild_days,
)
from meterlake.session import materialize_bulk, scratch_scope
from meterlake.sources import feeds
from meterlake.sources.deliveries import (
    list_feed_files,
    extract_delivery_date,
    feed_relative_path,
    feed_relative_path_expr,
)
from meterlake.sources.feeds import Feed
from meterlake.sources.folders import FileInfo
from meterlake.sources.lakehouse import TableChange, Lakehouse, StagingArea
from meterlake.sources.tables import (
    LOADED_DELIVERIES,
    LOADED_FILES_BY_FEED,
    landing_table,
)

FEED_LAYOUTS = {feeds.READINGS: MAIN_FORMAT, feeds.READINGS_DRIFT: DRIFT_FORMAT}


def load_files(lake: Lakehouse, source: str, meters: DataFrame) -> list[str]:
    """Ingest and merge new and modified reading files in a single commit, and return their paths.

    The files are parsed directly into the staged bronze tables, which the merge then reads.
    """
    lake.recover(
        *INCREMENTAL_TABLES,
        *LOADED_FILES_BY_FEED.values(),
        *map(landing_table, FEED_LAYOUTS),
    )
    now = datetime.now(UTC)
    batches = [_FeedBatch.find(lake, source, feed, now) for feed in FEED_LAYOUTS]
    if paths := sorted(file.path for batch in batches for file in batch.files):
        with scratch_scope(lake.spark), lake.transaction() as stage:
            stage.add(*(change for batch in batches for change in batch.changes()))
            stage.add(*_build_reading_changes(lake, stage, batches, meters))
            # This must run last, because the merge treats every staged bronze row as new.
            for batch in batches:
                batch.keep_other_files(stage)
    return paths


def exclude_loaded_files(lake: Lakehouse, feed: Feed, df: DataFrame) -> DataFrame:
    """Filter out rows from files that are already loaded. `df` must be a direct batch or streaming file read."""
    metadata_cols = {
        "file_name": feed_relative_path_expr(feed, "_metadata.file_path"),
        "size": expr("_metadata.file_size"),
        "modified": expr("unix_millis(_metadata.file_modification_time)"),
    }
    # Safe to broadcast: one row per loaded file is smaller than Spark's own file listing.
    loaded_files = broadcast(lake.read_or_empty(LOADED_FILES_BY_FEED[feed]))
    return (
        df.withColumns(metadata_cols)
        .join(loaded_files, list(metadata_cols), "anti")
        .drop(*metadata_cols)
    )


@dataclass(frozen=True)
class _FeedBatch:
    """One feed's pending `files` and their `rows`. `overwritten` names the files that were loaded before."""

    lake: Lakehouse
    feed: Feed
    files: list[FileInfo]
    rows: DataFrame
    overwritten: list[str]
    corrected_deliveries: list[date]

    @classmethod
    def find(
        cls, lake: Lakehouse, source: str, feed: Feed, now: datetime
    ) -> _FeedBatch:
        loaded_files = set(
            map(tuple, lake.read_or_empty(LOADED_FILES_BY_FEED[feed]).collect())
        )
        source_files = [
            (feed_relative_path(feed, file.path), file)
            for file in list_feed_files(lake.spark, source, feed)
        ]
        changed_names = {
            name
            for name, file in source_files
            if (name, file.size, file.modified) not in loaded_files
        }
        files = [file for name, file in source_files if name in changed_names]
        rows = read_bronze_rows(lake, feed, files, now)

        corrected_deliveries = []
        if overwritten := sorted(changed_names & {name for name, *_ in loaded_files}):
            urls = [
                [quote(file.path, "/:=")]
                for name, file in source_files
                if name in overwritten
            ]
            corrected_deliveries = collect_distinct_dates(
                create_literal_df(lake.spark, ["url"], urls).select(
                    extract_delivery_date("url").alias("date")
                )
            )
        return cls(lake, feed, files, rows, overwritten, corrected_deliveries)

    def landed(self, delivery_dates: Collection[date], *, withdrawn: bool) -> DataFrame:
        """Read bronze rows for `delivery_dates`: from overwritten files if `withdrawn`, otherwise from the rest."""
        df = self.lake.read_or_empty(landing_table(self.feed), delivery_dates)
        return df.filter(
            feed_relative_path_expr(self.feed, "_source_file").isin(self.overwritten)
            == withdrawn
        )

    def conformed(self, df: DataFrame) -> DataFrame:
        return conform_schema(df, FEED_LAYOUTS[self.feed])

    def changes(self) -> list[TableChange]:
        """Build the changes to the feed's file log and bronze table, except rows staged by `keep_other_files`."""
        bronze_table = landing_table(self.feed)
        file_log_table = LOADED_FILES_BY_FEED[self.feed]
        if not self.files and self.lake.exists(bronze_table):
            return []
        retained_entries = self.lake.read_or_empty(file_log_table).filter(
            ~col("file_name").isin(self.overwritten)
        )
        return [
            TableChange(
                bronze_table, self.rows, self.corrected_deliveries, arranged=True
            ),
            TableChange(
                file_log_table,
                retained_entries.union(
                    build_loaded_file_records(self.lake, self.feed, self.files)
                ).coalesce(1),
            ),
        ]

    def staged(self, stage: StagingArea) -> DataFrame:
        """Read `rows` back from the staging area. Call this after staging `changes`."""
        return stage.read(landing_table(self.feed)) if self.files else self.rows

    def keep_other_files(self, stage: StagingArea) -> None:
        """Stage rows from the unchanged files of corrected deliveries, whose partitions are fully overwritten."""
        if self.corrected_deliveries:
            stage.extend(
                landing_table(self.feed),
                self.landed(self.corrected_deliveries, withdrawn=False),
            )


def _build_reading_changes(
    lake: Lakehouse, stage: StagingArea, batches: list[_FeedBatch], meters: DataFrame
) -> list[TableChange]:
    incoming = union_all(batch.conformed(batch.staged(stage)) for batch in batches)
    counts = count_incoming_readings(with_partition_date(incoming))
    delivery_log_change = build_delivery_log_change(incoming, counts)
    if not any(batch.corrected_deliveries for batch in batches):
        return [
            *merge_readings(lake, incoming, meters, counts, stage),
            delivery_log_change,
        ]

    withdrawn = (
        batch.conformed(batch.landed(batch.corrected_deliveries, withdrawn=True))
        for batch in batches
    )
    days = collect_distinct_dates(
        counts.select("date").union(
            with_partition_date(union_all(withdrawn)).select("date")
        )
    )
    remaining = _get_remaining_readings(lake, batches, days)
    return [
        *rebuild_days(lake, incoming.unionByName(remaining), meters, days, stage),
        delivery_log_change,
    ]


def _get_remaining_readings(
    lake: Lakehouse, batches: list[_FeedBatch], days: list[date]
) -> DataFrame:
    """Return the bronze readings for `days`, excluding overwritten files. Other dates may also be included.

    A few late-arriving readings pull in their entire delivery, and a rebuild scans its input twice. If most rows
    in those deliveries belong to other dates, the relevant rows are first materialized in scratch space.
    """
    is_target_day = col("date").isin(days)
    delivery_log = lake.read(LOADED_DELIVERIES).withColumn(
        "wanted", when(is_target_day, col("row_count"))
    )
    delivery_counts = aggregate_by(
        delivery_log, ["batch_date"], landed="sum(row_count)", wanted="sum(wanted)"
    )
    matching_deliveries = delivery_counts.filter("wanted IS NOT NULL").collect()
    delivery_dates = sorted(row.batch_date for row in matching_deliveries)
    readings = union_all(
        batch.conformed(batch.landed(delivery_dates, withdrawn=False))
        for batch in batches
    )
    if 2 * sum(row.wanted for row in matching_deliveries) >= sum(
        row.landed for row in matching_deliveries
    ):
        return readings
    return materialize_bulk(
        with_partition_date(readings).filter(is_target_day).drop("date"), "remaining"
    )
