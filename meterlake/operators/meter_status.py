"""Track each meter's first and latest reading. Merges are idempotent and order-independent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds

from meterlake.operators.frames import aggregate_by

SILENCE_THRESHOLD_HOURS = 24


def get_latest_readings(conformed: DataFrame) -> DataFrame:
    """Return the status of each meter with a timestamped reading, regardless of its consumption value."""
    statuses = conformed.filter("read_timestamp IS NOT NULL").selectExpr(
        "meter_id",
        "read_timestamp AS first_timestamp",
        "read_timestamp AS last_timestamp",
        "reading_id AS last_reading_id",
        "consumption_kwh AS last_kwh",
    )
    return _get_latest_per_meter(statuses)


def compute_status_updates(
    existing: DataFrame,
    incoming: DataFrame,
    threshold_hours: int = SILENCE_THRESHOLD_HOURS,
) -> DataFrame:
    """Return the updated status of meters that have incoming readings or whose `is_silent` flag changes.

    A meter is silent if its latest reading is more than `threshold_hours` behind the latest of any meter.
    """
    all_statuses = existing.selectExpr(*incoming.columns).union(incoming)
    latest_epoch_seconds = all_statuses.selectExpr(
        "max(unix_seconds(last_timestamp))"
    ).first()[0]
    is_silent = (
        lit(latest_epoch_seconds) - unix_seconds("last_timestamp")
        > threshold_hours * 3600
    )
    changed_meters = incoming.select("meter_id").union(
        existing.filter(col("is_silent") != is_silent).select("meter_id")
    )
    return _get_latest_per_meter(
        all_statuses.join(changed_meters, "meter_id", "semi")
    ).withColumn("is_silent", is_silent)


def _get_latest_per_meter(statuses: DataFrame) -> DataFrame:
    """Merge statuses per meter, breaking timestamp ties by lowest reading ID, then lowest kWh (nulls last)."""
    sort_key = (
        "-unix_micros(last_timestamp), last_reading_id, last_kwh IS NULL, last_kwh"
    )
    merged = aggregate_by(
        statuses,
        ["meter_id"],
        first_timestamp="min(first_timestamp)",
        last_timestamp="max(last_timestamp)",
        latest=f"min(struct({sort_key}))",
    )
    return merged.selectExpr(
        "* EXCEPT (latest)", "latest.last_reading_id", "latest.last_kwh"
    )
