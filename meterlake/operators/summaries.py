"""Sketches and summaries of the reading feeds. Their size does not grow with the number of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlake.functions.times import utc_day
from meterlake.operators.frames import aggregate_by
from meterlake.session import materialize

# 2 ** 14 registers: about 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def build_daily_meter_sketches(conformed_readings: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of meter ids per UTC day, ignoring null meter ids."""
    # Hash the id first because the sketch ignores empty strings.
    return aggregate_by(
        conformed_readings.filter("meter_id IS NOT NULL"),
        [utc_day("read_timestamp").alias("date")],
        row_count="count(read_timestamp)",
        sketch=f"hll_sketch_agg(xxhash64(meter_id), {HLL_PRECISION_BITS})",
    ).filter("row_count > 0")


def estimate_active_meters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active meters per day, per month and overall, using only the daily sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', date, 'month', trunc(date, 'month'), 'all', NULL) AS (grain, period)",
    )
    return aggregate_by(
        periods,
        ["grain", "period"],
        period_start="coalesce(period, min(date))",
        row_count="sum(row_count)",
        meter_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    ).drop("period")


def estimate_energy_quantiles(
    readings: DataFrame,
    group_column: str,
    per_mille: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Compute approximate consumption percentiles per group. Each is a value observed in that group."""
    fractions = ", ".join(f"{level / 1000}D" for level in per_mille)
    quantiles = aggregate_by(
        readings,
        [group_column],
        read_count="count(*)",
        kwh=f"percentile_approx(consumption_kwh, array({fractions}), {PERCENTILE_ACCURACY})",
    )
    levels_expr = f"array({', '.join(map(str, per_mille))})"
    exploded = quantiles.selectExpr(
        group_column,
        "read_count",
        f"inline(arrays_zip({levels_expr}, kwh)) AS (per_mille, kwh)",
    )
    return exploded.selectExpr(group_column, "per_mille", "read_count", "kwh")


def find_heavy_hitters(
    df: DataFrame, key_column: str, min_percent: int = 1
) -> DataFrame:
    """Return exact counts for keys that account for at least `min_percent` percent of rows with a non-null key."""
    counts = materialize(
        aggregate_by(
            df.filter(f"{key_column} IS NOT NULL"), [key_column], row_count="count(*)"
        ),
        "key-counts",
    )
    total_rows = counts.selectExpr("coalesce(sum(row_count), 0)").first()[0]
    heavy_hitters = counts.filter(f"row_count * 100 >= {total_rows * min_percent}")
    return heavy_hitters.withColumn("total_rows", lit(total_rows).cast("bigint"))
