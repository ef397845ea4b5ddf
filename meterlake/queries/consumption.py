"""Energy consumption reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.operators import consumption
from meterlake.operators.gaps import estimate_missing_energy
from meterlake.operators.star import join_meters
from meterlake.periods import WINDOW_END, WINDOW_START


def consumption_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total consumption, ignoring customers' moves between regions."""
    dataset = open_dataset(spark, data_dir)
    return consumption.consumption_by_region(
        dataset.daily_totals, dataset.meters, dataset.customers
    )


def consumption_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by each customer's region as of the consumption date."""
    return consumption.regional_totals(open_dataset(spark, data_dir).meter_days)


def consumption_by_meter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by meter type (electricity or gas)."""
    dataset = open_dataset(spark, data_dir)
    return consumption.consumption_by_meter_type(dataset.daily_totals, dataset.meters)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per calendar day, with a seven-day moving average."""
    dataset = open_dataset(spark, data_dir)
    return consumption.daily_trend(join_meters(dataset.daily_totals, dataset.meters))


def consumption_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumption dashboard's measures for every combination of region, meter type and month."""
    return consumption.consumption_subtotals(open_dataset(spark, data_dir).meter_days)


def top_accounts(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return the top accounts by consumption for each region and month."""
    return consumption.top_accounts(open_dataset(spark, data_dir).meter_days, places)


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical half-hourly load curves per segment and meter type, for weekdays and weekends."""
    dataset = open_dataset(spark, data_dir)
    return consumption.compute_load_profile(
        dataset.sound_readings, dataset.meters, dataset.customer_versions
    )


def regional_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-hour interval with peak electricity demand for each region and day."""
    dataset = open_dataset(spark, data_dir)
    return consumption.regional_peak_demand(
        dataset.sound_readings, dataset.meters, dataset.customer_versions
    )


def missing_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = WINDOW_START,
    last_day: date = WINDOW_END,
) -> DataFrame:
    """Estimate each meter's consumption during half-hour intervals that have no plausible reading."""
    dataset = open_dataset(spark, data_dir)
    plausible_readings = dataset.sound_readings.filter("NOT is_implausible")
    return join_meters(
        estimate_missing_energy(plausible_readings, first_day, last_day), dataset.meters
    )
