"""Deduplicate readings and partition them for storage in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from meterlake.functions.times import DAY_SECONDS, utc_day
from meterlake.operators.duplicates import (
    READING_KEY,
    READING_PRECEDENCE,
    deduplicate,
    key_not_null_sql,
    with_sort_key,
)
from meterlake.operators.frames import aggregate_by
from meterlake.sizes import repartition_by_row_count, compute_num_partitions

# Target rows per salt bucket (`_lane`). Each of a day's buckets becomes a file, and a task handles a few buckets.
LANE_ROWS = 250_000

# Skew threshold. A meter has at most one key per second, so a meter-day with more rows is mostly duplicates.
FLOOD_ROWS = 2 * DAY_SECONDS

_DELIVERY_DAY_KEY = ("feed", "batch_date", "date")


def with_partition_date(conformed: DataFrame) -> DataFrame:
    """Add the `date` partition column: the reading's UTC date, or `batch_date` if its timestamp is null."""
    return conformed.withColumn(
        "date", coalesce(utc_day("read_timestamp"), "batch_date")
    )


def count_by_meter(readings: DataFrame) -> DataFrame:
    """Count readings by feed, batch, date and meter."""
    return aggregate_by(readings, [*_DELIVERY_DAY_KEY, "meter_id"], readings="count(*)")


def count_deliveries(readings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return the total `row_count` and largest per-meter count (`meter_rows`) for each feed, batch and date.

    Pass `counts` from `count_by_meter` to avoid rescanning the readings.
    """
    counts = count_by_meter(readings) if counts is None else counts
    return aggregate_by(
        counts, _DELIVERY_DAY_KEY, row_count="sum(readings)", meter_rows="max(readings)"
    )


def deduplicate_by_day(
    readings: DataFrame,
    deduplicate_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = deduplicate,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `deduplicate_fn` to each day. The output is clustered by date, so writing it needs no shuffle.

    An initial scan counts rows per meter and day to size the plan, so the readings should come from storage.
    Pass `counts` from `count_by_meter` to skip that scan.
    """
    if counts is None:
        meter_days = aggregate_by(readings, ["date", "meter_id"], readings="count(*)")
    else:
        meter_days = aggregate_by(
            counts, ["date", "meter_id"], readings="sum(readings)"
        )
    days = aggregate_by(
        meter_days, ["date"], total="sum(readings)", most="max(readings)"
    )
    total_rows, day_rows, meter_day_rows = (
        days.selectExpr("sum(total)", "max(total)", "max(most)").fillna(0).first()
    )
    rows, is_skewed = readings, lit(False)
    if meter_day_rows > FLOOD_ROWS:
        is_skewed = _is_skewed_meter(readings)
        deduplicated_skewed = deduplicate_fn(readings.filter(is_skewed), READING_KEY)
        rows = readings.filter(~is_skewed).union(
            deduplicated_skewed.select(readings.columns)
        )
    salt = expr(
        f"IF({key_not_null_sql(READING_KEY)}, hash(read_timestamp), hash(reading_id))"
    )
    repartitioned = _repartition_with_salt(
        rows, when(is_skewed, salt), day_rows, total_rows
    )
    return deduplicate_fn(repartitioned, ("date", "_lane", *READING_KEY)).select(
        readings.columns
    )


def mark_duplicates_by_day(
    readings: DataFrame, day_rows: int, meter_day_rows: int, total_rows: int = 0
) -> DataFrame:
    """Add `is_duplicate` and cluster the readings by date, grouped by meter and sorted by timestamp.

    `day_rows` and `meter_day_rows` are the maximum row counts per day and per meter-day; `total_rows` is the
    overall count. They affect only the plan, not the result: heavily duplicated keys, which would overload
    one task, are first reduced in a separate shuffle.
    """
    rows = readings.selectExpr("*", "false AS is_duplicate")
    salt = lit(0)
    if meter_day_rows > FLOOD_ROWS:
        is_skewed = _is_skewed_meter(readings)
        skewed = rows.filter(is_skewed).selectExpr(
            "*", "spark_partition_id() AS _origin"
        )
        flagged_skewed = _flag_duplicates(
            repartition_by_row_count(skewed, "_origin", *READING_KEY), "_origin"
        )
        rows = rows.filter(~is_skewed).unionByName(
            flagged_skewed, allowMissingColumns=True
        )
        is_candidate = f"{key_not_null_sql(READING_KEY)} AND NOT is_duplicate"
        # Only the remaining candidates must be co-located by key. Other skewed rows can go to any bucket of their day.
        salt_sql = f"IF({is_candidate}, hash(read_timestamp), hash(_origin, read_timestamp, reading_id))"
        salt = expr(f"IF(_origin IS NULL, NULL, {salt_sql})")
    repartitioned = _repartition_with_salt(
        rows, salt, day_rows, max(day_rows, total_rows)
    )
    return _flag_duplicates(repartitioned, "date", "_lane").drop("_origin", "_lane")


def _is_skewed_meter(readings: DataFrame) -> Column:
    """Build a predicate for null meter ids and meters with over `FLOOD_ROWS` readings (few enough to collect)."""
    meter_counts = aggregate_by(
        readings.select("meter_id").dropna(), ["meter_id"], readings="count(*)"
    )
    skewed_meter_ids = [
        row.meter_id
        for row in meter_counts.filter(f"readings > {FLOOD_ROWS}").collect()
    ]
    return col("meter_id").isNull() | col("meter_id").isin(skewed_meter_ids)


def _repartition_with_salt(
    rows: DataFrame, salt: Column, day_rows: int, total_rows: int
) -> DataFrame:
    """Repartition by `date` and salt bucket (`_lane`). Rows with the same meter, date and `salt` share a bucket."""
    bucket = pmod(xxhash64("meter_id", salt), lit(day_rows // LANE_ROWS + 1))
    return rows.withColumn("_lane", bucket).repartition(
        compute_num_partitions(rows.sparkSession, total_rows), "date", "_lane"
    )


def _flag_duplicates(rows: DataFrame, *within: str) -> DataFrame:
    order = ", ".join(
        f"{column} NULLS LAST" for column in ("is_duplicate", *READING_PRECEDENCE)
    )
    row_number = f"row_number() OVER (PARTITION BY {', '.join(('_sort_key', *READING_KEY, *within))} ORDER BY {order})"
    is_duplicate = expr(
        f"is_duplicate OR {key_not_null_sql(READING_KEY)} AND {row_number} > 1"
    )
    return (
        with_sort_key(rows, (*within, *READING_KEY))
        .withColumn("is_duplicate", is_duplicate)
        .drop("_sort_key")
    )
