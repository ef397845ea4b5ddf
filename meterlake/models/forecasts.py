"""Week-ahead energy forecasts.

Both models are closed-form weighted sums, so all meters and regions are fitted at once with standard
aggregations. Data on or after `start` is used only to report `actual_kwh`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterlake.functions.parsing import finite_or_null
from meterlake.functions.times import SLOTS_PER_DAY, is_weekend, slot_start
from meterlake.operators.consumption import with_day_and_slot
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.operators.validation import filter_to_registered_meters
from meterlake.session import materialize

HORIZON_DAYS = 7

MIN_HISTORY_DAYS = 14

# Days that differ from the meter's median by more than this factor are excluded as outliers (outages or faults).
USUAL_DAY_FACTOR = 1.6

# Ridge penalty that shrinks the trend toward zero. It halves the trend of a meter with about two weeks of history.
TREND_PENALTY = 300

# Half-lives, in days, of the exponential decay weights.
METER_HALF_LIFE = 28
SHAPE_HALF_LIFE = 7
LEVEL_HALF_LIFE = 1


def _with_calendar(df: DataFrame, start: date) -> DataFrame:
    """Add `t` (the day offset from `start`) and `is_weekend`."""
    return df.selectExpr("*", f"datediff(date, DATE '{start}') AS t").withColumn(
        "is_weekend", is_weekend("date")
    )


def _expand_horizon(df: DataFrame, start: date, horizon_days: int) -> DataFrame:
    dates_expr = f"explode(sequence(DATE '{start}', date_add(DATE '{start}', {horizon_days - 1}))) AS date"
    return _with_calendar(df.selectExpr("*", dates_expr), start)


def forecast_meters(
    daily: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily consumption per meter, alongside the historical mean (`baseline_kwh`) and actuals.

    The model has separate weekday and weekend levels and a shared linear trend. It is fitted by weighted
    least squares after removing outlier days.
    """
    totals = materialize(daily.select("meter_id", "date", "total_kwh"), "meter-days")
    history = _with_calendar(totals.filter(f"date < DATE '{start}'"), start)
    meter_stats = aggregate_by(
        history, ["meter_id"], baseline_kwh="avg(total_kwh)", history_days="count(*)"
    )

    day_type_window = "OVER (PARTITION BY meter_id, is_weekend)"
    inliers = history.selectExpr(
        "*", f"percentile(total_kwh, 0.5) {day_type_window} AS median"
    ).filter(
        f"total_kwh >= median / {USUAL_DAY_FACTOR} AND total_kwh <= median * {USUAL_DAY_FACTOR}"
    )
    # Measure age from each group's latest day, so its weights sum to at least 1 even when its data is old.
    levels = aggregate_by(
        inliers.selectExpr(
            "*", f"pow(0.5, (max(t) {day_type_window} - t) / {METER_HALF_LIFE}) AS w"
        ),
        ["meter_id", "is_weekend"],
        centre="sum(w * t) / sum(w)",
        level="sum(w * total_kwh) / sum(w)",
        covariation="sum(w * t * total_kwh) - sum(w * t) * sum(w * total_kwh) / sum(w)",
        variation="sum(w * t * t) - pow(sum(w * t), 2) / sum(w)",
    )
    by_meter = "OVER (PARTITION BY meter_id)"
    fitted = levels.selectExpr(
        "*",
        f"sum(covariation) {by_meter} / (sum(variation) {by_meter} + {TREND_PENALTY}) AS trend",
    )

    return (
        _expand_horizon(
            meter_stats.filter(f"history_days >= {MIN_HISTORY_DAYS}"),
            start,
            horizon_days,
        )
        .join(fitted, ["meter_id", "is_weekend"], "left")
        .join(totals.filter(f"date >= DATE '{start}'"), ["meter_id", "date"], "left")
        .withColumn("modelled", finite_or_null("(level + trend * (t - centre))"))
        .selectExpr(
            "meter_id",
            "date",
            "greatest(coalesce(modelled, baseline_kwh), 0) AS forecast_kwh",
            "baseline_kwh",
            "total_kwh AS actual_kwh",
        )
    )


def regional_load(
    readings: DataFrame, meters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum plausible consumption by region, date and half-hour slot, ignoring customer moves between regions."""
    regions = customers.filter("region IS NOT NULL").select("account_id", "region")
    meter_regions = lookup_join(
        meters,
        regions,
        "account_id",
        spread="meter_id",
        how="inner",
        lanes=LOW_SALT_FACTOR,
    )
    region_lookup = materialize(
        meter_regions.select("meter_id", "region"), "meter-regions"
    )
    plausible = filter_to_registered_meters(
        readings.filter("NOT is_implausible"), region_lookup, "region"
    )
    return aggregate_by(
        with_day_and_slot(plausible),
        ["region", "date", "slot"],
        kwh="sum(consumption_kwh)",
    )


def forecast_regions(
    load: DataFrame, train_start: date, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast half-hourly consumption per region, alongside the historical mean (`baseline_kwh`) and actuals.

    The model scales the recent weekday or weekend load shape to the level of the last few days, so it
    adapts as meters are added and removed.
    """
    slots = materialize(load, "regional-load")
    history = _with_calendar(
        slots.filter(f"date >= DATE '{train_start}' AND date < DATE '{start}'"), start
    )
    region_stats = aggregate_by(
        history, ["region"], baseline_kwh="avg(kwh)", last_t="max(t)"
    )
    train_df = history.join(region_stats, "region")

    shape_key = ["region", "is_weekend", "slot"]
    shape_weight, level_weight = (
        f"pow(0.5, (last_t - t) / {half_life})"
        for half_life in (SHAPE_HALF_LIFE, LEVEL_HALF_LIFE)
    )
    shapes = aggregate_by(
        train_df,
        shape_key,
        shape=f"try_divide(sum({shape_weight} * kwh), sum({shape_weight}))",
    )
    levels = aggregate_by(
        train_df.join(shapes, shape_key),
        ["region"],
        level=f"try_divide(sum({level_weight} * kwh), sum({level_weight} * shape))",
    )

    return (
        _expand_horizon(region_stats.join(levels, "region"), start, horizon_days)
        .selectExpr("*", f"explode(sequence(0, {SLOTS_PER_DAY - 1})) AS slot")
        .join(shapes, shape_key, "left")
        .join(
            slots.filter(f"date >= DATE '{start}'"), ["region", "date", "slot"], "left"
        )
        .withColumn("slot_start", slot_start("date", "slot"))
        .selectExpr(
            "region",
            "slot_start",
            "coalesce(shape * level, baseline_kwh) AS forecast_kwh",
            "baseline_kwh",
            "kwh AS actual_kwh",
        )
    )
