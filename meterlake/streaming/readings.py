"""Structured Streaming jobs for meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.cleaning import deduplicate_by_day, with_partition_date
from meterlake.operators.duplicates import READING_KEY, deduplicate, key_not_null_sql
from meterlake.operators.frames import collect_distinct_dates
from meterlake.operators.meter_status import get_latest_readings, compute_status_updates
from meterlake.operators.quality import with_days_late
from meterlake.operators.star import join_meters
from meterlake.operators.validation import (
    filter_valid_rows,
    quarantine_rows,
    find_unregistered_meters,
    validate_by_exception,
)
from meterlake.plans.incremental import (
    INCREMENTAL_TABLES,
    initialize_daily_totals,
    merge_readings,
)
from meterlake.plans.suppression import drop_suppressed
from meterlake.session import materialize, materialize_bulk
from meterlake.sources import tables
from meterlake.sources.deliveries import add_lineage
from meterlake.sources.lakehouse import TableChange, Lakehouse, collect_partition_values
from meterlake.streaming.batches import plan_append, get_or_read_table, start_stream

MAX_DAYS_LATE = 3


def ingest_readings(
    lake: Lakehouse, raw_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest each new readings file into the bronze table once, as strings with lineage columns."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> list[TableChange]:
        return [plan_append(lake, tables.LIVE_BRONZE_READINGS, batch_df, batch_id)]

    return start_stream(
        lake, "ingest_readings", add_lineage(raw_df), ingest_batch, interval
    )


def deduplicate_readings(
    lake: Lakehouse,
    conformed_df: DataFrame,
    interval: str | None = None,
    max_days_late: int = MAX_DAYS_LATE,
) -> StreamingQuery:
    """Deduplicate readings by meter and timestamp, checking only recent date partitions.

    Readings with a null key, or delivered before their date or more than `max_days_late` days after it, go to
    the skipped table. The stream is stateless: each micro-batch is compared with the output partitions for
    its accepted readings' dates. Unlike a watermark, this loses no data when deliveries arrive out of order.
    """
    is_accepted = f"coalesce({key_not_null_sql(READING_KEY)} AND days_late >= 0 AND days_late <= {max_days_late}, false)"

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> list[TableChange]:
        readings_df = materialize_bulk(
            with_partition_date(with_days_late(batch_df)), "batch"
        )
        target_table = tables.LIVE_UNIQUE_READINGS
        accepted_df = readings_df.filter(is_accepted)
        existing_dates = list(
            lake.stored_partitions(target_table, collect_distinct_dates(accepted_df))
        )
        partition_exists = col("date").isin(
            [lit(day).cast("date") for day in existing_dates]
        )
        existing_keys_df = (
            lake.read_or_empty(target_table, existing_dates)
            .selectExpr(*READING_KEY, "true AS seen")
            .hint("merge")
        )
        # An anti join would be pushed below the deduplication and send all duplicates of a key to one task.
        unmatched_df = (
            deduplicate(accepted_df.filter(partition_exists))
            .join(existing_keys_df, list(READING_KEY), "left")
            .filter("seen IS NULL")
        )
        # New date partitions need no join, and their single shuffle already partitions the rows for writing.
        new_df = deduplicate_by_day(accepted_df.filter(~partition_exists)).unionByName(
            unmatched_df.drop("seen").hint("rebalance", "date")
        )
        return [
            plan_append(lake, target_table, new_df, batch_id, arranged=True),
            plan_append(
                lake,
                tables.LIVE_SKIPPED_READINGS,
                readings_df.filter(f"NOT {is_accepted}"),
                batch_id,
            ),
        ]

    return start_stream(
        lake, "deduplicate_readings", conformed_df, deduplicate_batch, interval
    )


def validate_arrivals(
    lake: Lakehouse,
    conformed_df: DataFrame,
    meters: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Route every reading, including duplicates and late arrivals, to the accepted or quarantine table."""

    def validate_batch(batch_df: DataFrame, batch_id: int) -> list[TableChange]:
        readings_df = materialize(batch_df, "batch")
        meters_df = get_or_read_table(lake, tables.METERS, meters)
        tagged_df = validate_by_exception(
            readings_df,
            materialize(
                find_unregistered_meters(readings_df, meters_df), "unregistered"
            ),
        )
        return [
            plan_append(
                lake, tables.LIVE_ACCEPTED, filter_valid_rows(tagged_df), batch_id
            ),
            plan_append(
                lake, tables.LIVE_QUARANTINE, quarantine_rows(tagged_df), batch_id
            ),
        ]

    return start_stream(
        lake, "validate_arrivals", conformed_df, validate_batch, interval
    )


def track_daily_consumption(
    lake: Lakehouse,
    conformed_df: DataFrame,
    meters: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the silver readings and daily totals per meter, with no cutoff for late-arriving data.

    Each micro-batch is merged with the stored readings, so no state store or watermark is needed. The stream
    merges every input row and replaces incremental batch loads.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> list[TableChange]:
        lake.recover(*INCREMENTAL_TABLES)
        return merge_readings(
            lake,
            materialize_bulk(batch_df, "batch"),
            get_or_read_table(lake, tables.METERS, meters),
        )

    initialize_daily_totals(lake)
    return start_stream(
        lake, "track_daily_consumption", conformed_df, merge_batch, interval
    )


def track_meter_status(
    lake: Lakehouse,
    conformed_df: DataFrame,
    meters: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one row per registered meter with its latest reading and whether it has stopped reporting."""
    table = tables.METER_STATUS

    def upsert_batch(batch_df: DataFrame, _: int) -> list[TableChange]:
        meters_df = get_or_read_table(lake, tables.METERS, meters)
        latest_df = materialize(
            drop_suppressed(
                lake, table, join_meters(get_latest_readings(batch_df), meters_df)
            ),
            "arrived",
        )
        updates_df = materialize(
            compute_status_updates(lake.read_or_empty(table), latest_df), "updates"
        )
        buckets = collect_partition_values(table, updates_df)
        unchanged_df = lake.read_or_empty(table, buckets).join(
            updates_df, "meter_id", "anti"
        )
        return [TableChange(table, unchanged_df.unionByName(updates_df), buckets)]

    return start_stream(
        lake, "track_meter_status", conformed_df, upsert_batch, interval
    )
