"""Statistical anomaly detection that compares each meter with its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from meterlake.functions.times import slot_of_day
from meterlake.operators.duplicates import with_sort_key
from meterlake.operators.frames import aggregate_by
from meterlake.sizes import repartition_by_row_count

# Below these deviations, a meter varies too little for a z-score to be meaningful.
MIN_DAILY_DEVIATION = 0.001
MIN_MEDIAN_DEVIATION = 0.00001

# The median absolute deviation of a standard normal distribution.
NORMAL_MEDIAN_DEVIATION = 0.6745

# Meters with more readings than this are treated as hot keys and split across tasks.
BUSY_METER_ROWS = 100_000


def detect_daily_anomalies(
    daily: DataFrame, lookback_days: int = 14, min_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Return meter-days more than `threshold` standard deviations from the mean of the meter's preceding days."""
    window = f"PARTITION BY meter_id ORDER BY unix_date(date) RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    rolling_stats = daily.selectExpr(
        "meter_id",
        "date",
        "total_kwh",
        f"int(count(*) OVER ({window})) AS history_days",
        f"avg(total_kwh) OVER ({window}) AS mean_kwh",
        f"stddev_samp(total_kwh) OVER ({window}) AS deviation",
    )
    return (
        rolling_stats.filter(
            f"history_days >= {min_days} AND deviation > {MIN_DAILY_DEVIATION}"
        )
        .selectExpr(
            "* EXCEPT (deviation)",
            "try_divide(total_kwh - mean_kwh, deviation) AS z_score",
        )
        .filter(f"abs(z_score) > {threshold}")
    )


def detect_reading_spikes(
    readings: DataFrame, min_readings: int = 7, threshold: float = 3.5
) -> DataFrame:
    """Return readings whose modified z-score within their meter and half-hour slot exceeds `threshold`.

    Readings are unique per meter and second, so even the most skewed meter is split into 48 groups of at
    most 1,800 rows per day of history. The input is counted eagerly, so it should be read from storage.
    """
    keyed = with_sort_key(
        _repartition_by_meter(readings).withColumn(
            "slot", slot_of_day("read_timestamp")
        ),
        ["meter_id", "slot"],
    )
    window = "OVER (PARTITION BY _sort_key, meter_id, _lane, slot)"
    return (
        keyed.selectExpr(
            "*",
            f"count(*) {window} AS peers",
            f"percentile(consumption_kwh, 0.5) {window} AS median_kwh",
        )
        .filter(f"peers >= {min_readings}")
        .selectExpr(
            "*",
            f"percentile(abs(consumption_kwh - median_kwh), 0.5) {window} AS mad_kwh",
        )
        .selectExpr(
            "reading_id",
            "meter_id",
            "read_timestamp",
            "consumption_kwh",
            "median_kwh",
            "mad_kwh",
            f"try_divide({NORMAL_MEDIAN_DEVIATION} * (consumption_kwh - median_kwh), mad_kwh) AS score",
            "is_implausible",
        )
        .filter(f"mad_kwh >= {MIN_MEDIAN_DEVIATION} AND score > {threshold}")
    )


def _repartition_by_meter(readings: DataFrame) -> DataFrame:
    """Repartition by meter and the `_lane` salt. Only null IDs and the few hot meters are salted, by half-hour slot.

    Other meters' readings stay co-located, which compresses far better than spreading them across partitions.
    """
    meter_counts = aggregate_by(readings, ["meter_id"], readings="count(*)").dropna()
    hot_meter_ids = [
        row.meter_id
        for row in meter_counts.filter(f"readings > {BUSY_METER_ROWS}").collect()
    ]
    is_hot_key = col("meter_id").isNull() | col("meter_id").isin(hot_meter_ids)
    salted = readings.withColumn(
        "_lane", when(is_hot_key, slot_of_day("read_timestamp"))
    )
    return repartition_by_row_count(salted, "meter_id", "_lane")
