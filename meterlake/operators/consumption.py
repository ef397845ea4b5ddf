"""Energy consumption reports. Unpartitioned windows run only on aggregated report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from meterlake.functions.times import is_weekend, slot_of_day, slot_start, utc_day
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.operators.medians import grouped_median
from meterlake.operators.star import join_customer_versions, join_meters
from meterlake.operators.validation import READ_TYPE_ACTUAL

# Round sums of doubles to the precision of a reading before comparing, so floating-point error does not break ties.
KWH_DECIMAL_PLACES = 4


def _meter_totals(daily: DataFrame, meters: DataFrame, column: str) -> DataFrame:
    return join_meters(
        aggregate_by(daily, ["meter_id"], total_kwh="sum(total_kwh)"), meters, column
    )


def consumption_by_region(
    daily: DataFrame, meters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank regions by total consumption in descending order, ignoring customers' region changes."""
    accounts = aggregate_by(
        _meter_totals(daily, meters, "account_id"),
        ["account_id"],
        total_kwh="sum(total_kwh)",
    )
    with_region = accounts.join(customers.select("account_id", "region"), "account_id")
    regions = aggregate_by(with_region, ["region"], total_kwh="sum(total_kwh)")
    rank = f"rank() OVER (ORDER BY round(total_kwh, {KWH_DECIMAL_PLACES}) DESC) AS energy_rank"
    return regions.selectExpr("*", rank).orderBy(desc("total_kwh"), "region")


def consumption_by_meter_type(daily: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute consumption, meter count and share of total consumption for each meter type."""
    by_meter = _meter_totals(daily, meters, "meter_type")
    by_type = aggregate_by(
        by_meter, ["meter_type"], total_kwh="sum(total_kwh)", meter_count="count(*)"
    )
    return by_type.selectExpr(
        "*", "try_divide(total_kwh, sum(total_kwh) OVER ()) AS energy_share"
    )


def enrich_meter_days(
    daily: DataFrame, meters: DataFrame, versions: DataFrame
) -> DataFrame:
    """Enrich meter-day totals with the account, meter type and customer's region as of that date."""
    return join_customer_versions(
        join_meters(daily, meters, "account_id", "meter_type"), versions, "region"
    )


def regional_totals(meter_days: DataFrame) -> DataFrame:
    """Aggregate consumption, meter-days and distinct accounts by the customer's region as of each date."""
    return aggregate_by(
        meter_days,
        ["region"],
        total_kwh="sum(total_kwh)",
        meter_days="count(*)",
        account_count="count(DISTINCT account_id)",
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Compute daily consumption and its seven-day moving average, filling missing dates with zero."""
    days = aggregate_by(
        daily, ["date"], day_kwh="sum(total_kwh)", day_meters="count(*)"
    )
    range_end = "coalesce(date_sub(lead(date) OVER (ORDER BY date), 1), date) AS until"
    date_ranges = days.selectExpr("date AS since", range_end, "day_kwh", "day_meters")
    filled = date_ranges.selectExpr(
        "*", "explode(sequence(since, until)) AS date"
    ).select(
        "date",
        is_weekend("date").alias("is_weekend"),
        expr("IF(date = since, day_kwh, 0) AS total_kwh"),
        expr("IF(date = since, day_meters, 0) AS meter_count"),
    )
    return filled.selectExpr(
        "*", "avg(total_kwh) OVER (ORDER BY date ROWS 6 PRECEDING) AS week_mean_kwh"
    )


def consumption_subtotals(meter_days: DataFrame) -> DataFrame:
    """Compute the dashboard measures as a cube over region, meter type and month.

    `rolled_up` is the grouping id, a bitmask of the rolled-up dimensions: region (4), meter type (2), month (1).
    """
    meter_months = aggregate_by(
        meter_days,
        ["meter_id", "region", "meter_type", expr("trunc(date, 'month') AS month")],
        total_kwh="sum(total_kwh)",
        reading_count="sum(reading_count)",
        estimated_count="sum(estimated_count)",
    )
    cube = meter_months.cube("region", "meter_type", "month").agg(
        expr("int(grouping_id()) AS rolled_up"),
        expr("sum(total_kwh) AS total_kwh"),
        expr("count(DISTINCT meter_id) AS meter_count"),
        expr("sum(estimated_count) / sum(reading_count) AS estimated_share"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def top_accounts(meter_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` accounts by consumption for each region and month.

    Spark applies the limit within each partition before the shuffle, so large regions stay cheap to rank.
    """
    accounts = aggregate_by(
        meter_days.filter("region IS NOT NULL"),
        ["region", expr("trunc(date, 'month') AS month"), "account_id"],
        total_kwh="sum(total_kwh)",
    )
    order = f"round(total_kwh, {KWH_DECIMAL_PLACES}) DESC, account_id"
    row_number = (
        f"row_number() OVER (PARTITION BY region, month ORDER BY {order}) AS place"
    )
    return accounts.selectExpr(
        "region", "month", row_number, "account_id", "total_kwh"
    ).filter(f"place <= {top_n}")


def with_day_and_slot(readings: DataFrame) -> DataFrame:
    """Add each reading's UTC `date` and half-hour `slot` of the day."""
    return readings.withColumns(
        {"date": utc_day("read_timestamp"), "slot": slot_of_day("read_timestamp")}
    )


def enrich_readings(
    readings: DataFrame, meters: DataFrame, versions: DataFrame, *columns: str
) -> DataFrame:
    """Add meter columns, or customer columns as of each reading's `date`, dropping unregistered meters.

    Meters are joined to customer versions first, so the readings need only one lookup join.
    """
    history = versions.selectExpr(
        "account_id", "valid_from", "valid_to", *set(columns) - set(meters.columns)
    )
    # Versions are contiguous and the last is open-ended, so only dates before the first need a placeholder.
    placeholders = aggregate_by(
        versions, ["account_id"], valid_to="date_sub(min(valid_from), 1)"
    )
    full_history = history.unionByName(placeholders, allowMissingColumns=True)
    meter_versions = lookup_join(
        meters, full_history, "account_id", spread="meter_id", lanes=LOW_SALT_FACTOR
    )
    is_effective = (
        "coalesce(date >= valid_from, true) AND coalesce(date <= valid_to, true)"
    )
    meter_lookup = meter_versions.selectExpr(
        "meter_id", "valid_from", "valid_to", *columns
    )
    return lookup_join(
        readings,
        meter_lookup,
        "meter_id",
        spread="read_timestamp",
        how="inner",
        where=is_effective,
    )


def compute_load_profile(
    readings: DataFrame, meters: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute mean and median kWh of actual, plausible readings by segment, meter type, weekend flag and slot."""
    valid_readings = readings.filter(
        f"read_type = '{READ_TYPE_ACTUAL}' AND NOT is_implausible"
    )
    enriched = enrich_readings(
        with_day_and_slot(valid_readings), meters, versions, "meter_type", "segment"
    )
    with_weekend_flag = enriched.withColumn("is_weekend", is_weekend("date"))
    profile = grouped_median(
        with_weekend_flag,
        ["segment", "meter_type", "is_weekend", "slot"],
        "consumption_kwh",
    )
    return profile.withColumnsRenamed(
        {"count": "read_count", "mean": "mean_kwh", "median": "median_kwh"}
    )


def regional_peak_demand(
    readings: DataFrame, meters: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute peak half-hourly electricity demand and load factor for each region and day."""
    electric = meters.filter("meter_type = 'electricity'")
    enriched = enrich_readings(
        with_day_and_slot(readings.filter("NOT is_implausible")),
        electric,
        versions,
        "region",
    )
    slot_totals = aggregate_by(
        enriched, ["region", "date", "slot"], kwh="sum(consumption_kwh)"
    )
    daily_peaks = aggregate_by(
        slot_totals.filter("region IS NOT NULL"),
        ["region", "date"],
        peak=f"max_by(struct(slot, 2 * kwh AS kw), struct(round(kwh, {KWH_DECIMAL_PLACES}), -slot))",
        total_kwh="sum(kwh)",
    )
    return daily_peaks.withColumn(
        "peak_start", slot_start("date", "peak.slot")
    ).selectExpr(
        "region",
        "date",
        "peak_start",
        "peak.kw AS peak_kw",
        "total_kwh",
        "try_divide(total_kwh, 24 * peak.kw) AS load_factor",
    )
