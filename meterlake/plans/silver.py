"""Full rebuild of the silver layer: typed, deduplicated and validated tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from meterlake.dataset import Dataset
from meterlake.errors import ControlTotalError
from meterlake.operators import conform
from meterlake.operators.cleaning import (
    count_by_meter,
    count_deliveries,
    with_partition_date,
    mark_duplicates_by_day,
)
from meterlake.operators.frames import first_matching_rule, aggregate_by
from meterlake.operators.star import aggregate_daily_consumption
from meterlake.operators.validation import (
    can_broadcast_ids,
    quarantine_rows,
    validator,
    with_quality_flags,
)
from meterlake.session import run_concurrently, materialize, scratch_scope
from meterlake.sources import feeds, tables
from meterlake.sources.feeds import Feed
from meterlake.sources.lakehouse import TableChange, Lakehouse, StagingArea
from meterlake.sources.tables import Table

# Silver tables with one row per source row, mapped to their feed and standardisation function.
RECORD_TABLES: dict[Table, tuple[Feed, Callable[[DataFrame], DataFrame]]] = {
    tables.CUSTOMERS: (feeds.CUSTOMERS, conform.standardise_customers),
    tables.METERS: (feeds.METERS, conform.standardise_meters),
    tables.TARIFFS: (feeds.TARIFFS, conform.standardise_tariffs),
    tables.INVOICES: (feeds.INVOICES, conform.standardise_invoices),
    tables.PAYMENTS: (feeds.PAYMENTS, conform.standardise_payments),
}

# Tables that are committed together whenever readings change.
READING_TABLES = (
    tables.READINGS,
    tables.QUARANTINE,
    tables.DAILY_CONSUMPTION,
    tables.LOADED_DELIVERIES,
)


def store_records(lake: Lakehouse, bronze: Dataset, table: Table) -> None:
    """Overwrite one of the `RECORD_TABLES` with its standardised bronze rows."""
    feed, standardise = RECORD_TABLES[table]
    lake.replace(table, standardise(bronze.raw(feed)))


def store_readings(lake: Lakehouse, conformed: DataFrame, meters: DataFrame) -> None:
    """Overwrite the clean readings and quarantine tables.

    Deduplication keeps the highest-precedence row even if it is invalid and has a valid duplicate.

    An initial scan of only meter IDs and timestamps counts the readings, finds unregistered meters and sizes the
    plan; the readings are then shuffled once and written once. Raises `ControlTotalError` without committing
    unless the input row count equals the sum of duplicate, clean and quarantined rows.
    """
    lake.recover(*READING_TABLES)
    dated_readings = with_partition_date(conformed)
    with scratch_scope(lake.spark), lake.transaction() as stage:
        counts = count_by_meter(dated_readings)
        # If the meter IDs can be broadcast, only the delivery log uses the counts, so skip materializing them.
        if not can_broadcast_ids(meters):
            counts = materialize(counts, "counts")
        setup_jobs = [
            partial(_record_deliveries, stage, dated_readings, counts),
            partial(validator, counts, meters),
        ]
        stats, validate = run_concurrently(lake.spark, setup_jobs)
        tagged = mark_duplicates_by_day(
            validate(dated_readings), stats.day_rows, stats.meter_day_rows, stats.landed
        )
        # Duplicates are only counted, so they do not need to be partitioned by date.
        tagged = with_quality_flags(tagged).withColumn(
            "date", expr("IF(is_duplicate, NULL, date)")
        )
        exclusion_reason = first_matching_rule(
            {"duplicates": "is_duplicate", "rejects": "reject_reason IS NOT NULL"}
        )
        excluded = stage.add_part(tables.READINGS, tagged, exclusion_reason)

        rejects = validate(excluded.filter("part = 'rejects'"))
        clean = stage.read(tables.READINGS)
        changes = [
            TableChange(tables.QUARANTINE, quarantine_rows(rejects), arranged=True)
        ]
        if lake.exists(tables.DAILY_CONSUMPTION):
            changes.append(
                TableChange(
                    tables.DAILY_CONSUMPTION, aggregate_daily_consumption(clean)
                )
            )
        jobs = [
            excluded.filter("part = 'duplicates'").count,
            clean.count,
            partial(stage.add, *changes),
        ]
        duplicates, kept, _ = run_concurrently(lake.spark, jobs)
        landed = stats.landed
        quarantined = stage.read(tables.QUARANTINE).count()
        if landed != duplicates + kept + quarantined:
            raise ControlTotalError(
                f"Readings do not balance: {landed=}, {duplicates=}, {kept=}, {quarantined=}."
            )


def _record_deliveries(stage: StagingArea, filed: DataFrame, counts: DataFrame) -> Row:
    """Stage the delivery log. Returns the total row count (`landed`) and upper bounds per day and per meter-day."""
    stage.add(TableChange(tables.LOADED_DELIVERIES, count_deliveries(filed, counts)))
    deliveries = stage.read(tables.LOADED_DELIVERIES).coalesce(1)
    daily_counts = aggregate_by(
        deliveries, ["date"], total="sum(row_count)", most="sum(meter_rows)"
    )
    return (
        aggregate_by(
            daily_counts,
            [],
            landed="sum(total)",
            day_rows="max(total)",
            meter_day_rows="max(most)",
        )
        .fillna(0)
        .first()
    )


def build_silver(lake: Lakehouse, bronze: Dataset) -> None:
    """Rebuild all seven silver tables from bronze."""
    readings_job = partial(
        store_readings, lake, bronze.conformed, bronze.raw(feeds.METERS)
    )
    run_concurrently(
        lake.spark,
        [
            readings_job,
            *(partial(store_records, lake, bronze, table) for table in RECORD_TABLES),
        ],
    )
