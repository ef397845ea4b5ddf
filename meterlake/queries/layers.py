"""Queries that build the silver and gold layers, in full or one table at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.operators import star
from meterlake.operators.history import build_version_log, cast_valid_to_as_string
from meterlake.periods import CALENDAR_END, CALENDAR_START, HISTORY_START
from meterlake.plans import customer_history, gold, silver
from meterlake.plans.controls import layer_totals
from meterlake.queries.output import get_output_lakehouse
from meterlake.sources import feeds, tables
from meterlake.sources.tables import Table


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both reading feeds to one typed schema without dropping any rows."""
    return open_dataset(spark, data_dir).conformed


def silver_build(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all seven silver tables and return their control totals."""
    lake = get_output_lakehouse(spark, target)
    silver.build_silver(lake, open_dataset(spark, data_dir))
    return layer_totals(lake, "silver")


def silver_readings(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the clean readings and quarantine tables, and return the clean readings."""
    dataset = open_dataset(spark, data_dir)
    lake = get_output_lakehouse(spark, target)
    silver.store_readings(lake, dataset.conformed, dataset.raw(feeds.METERS))
    return lake.read(tables.READINGS).drop("date")


def silver_quarantine(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the clean readings and quarantine tables, and return each rejected reading with a single reason."""
    dataset = open_dataset(spark, data_dir)
    lake = get_output_lakehouse(spark, target)
    silver.store_readings(lake, dataset.conformed, dataset.raw(feeds.METERS))
    return lake.read(tables.QUARANTINE).drop("date")


def _build_silver_table(
    spark: SparkSession, data_dir: str, target: str | None, table: Table
) -> DataFrame:
    lake = get_output_lakehouse(spark, target)
    silver.store_records(lake, open_dataset(spark, data_dir), table)
    return lake.read(table)


def silver_customers(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the customers with normalised regions and emails."""
    return _build_silver_table(spark, data_dir, target, tables.CUSTOMERS)


def silver_meters(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the typed meter register."""
    return _build_silver_table(spark, data_dir, target, tables.METERS)


def silver_invoices(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the invoices with typed dates and normalised statuses."""
    return _build_silver_table(spark, data_dir, target, tables.INVOICES)


def silver_payments(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the payments with typed amounts and dates and normalised payment methods."""
    return _build_silver_table(spark, data_dir, target, tables.PAYMENTS)


def gold_build(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the four dimension tables and two fact tables, and return their control totals."""
    dataset = open_dataset(spark, data_dir)
    lake = get_output_lakehouse(spark, target)
    gold.build_gold(lake, dataset, dataset.raw(feeds.CUSTOMER_CHANGES))
    return layer_totals(lake, "gold")


def dim_date(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    target: str | None = None,
) -> DataFrame:
    """Write and return the date dimension, extended to cover every clean reading and issued invoice."""
    dataset = open_dataset(spark, data_dir)
    # Only readings outside the range can extend it, and Spark pushes this filter down ahead of deduplication.
    out_of_range_df = dataset.daily_totals.filter(
        f"date < DATE '{start}' OR date > DATE '{end}'"
    )
    fact_dates_df = star.get_fact_dates(
        star.join_meters(out_of_range_df, dataset.meters), dataset.invoices
    )
    return get_output_lakehouse(spark, target).store(
        tables.DIM_DATE, star.dim_date(fact_dates_df, start, end)
    )


def dim_meter(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the meter dimension."""
    meters_df = open_dataset(spark, data_dir).meters
    return get_output_lakehouse(spark, target).store(
        tables.DIM_METER, star.dim_meter(meters_df)
    )


def dim_tariff(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the tariff dimension."""
    tariffs_df = open_dataset(spark, data_dir).tariffs
    return get_output_lakehouse(spark, target).store(
        tables.DIM_TARIFF, star.dim_tariff(tariffs_df)
    )


def dim_customer_snapshot(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the customer dimension without history or contact details."""
    snapshot_df = star.build_dim_customer_snapshot(
        open_dataset(spark, data_dir).customers
    )
    return get_output_lakehouse(spark, target).store(
        tables.DIM_CUSTOMER_SNAPSHOT, snapshot_df
    )


def dim_customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    target: str | None = None,
) -> DataFrame:
    """Write each account's initial version, merge all changes, and return the resulting SCD Type 2 history."""
    dataset = open_dataset(spark, data_dir)
    lake = get_output_lakehouse(spark, target)
    customer_history.store_history(lake, dataset.customers, start=start)
    customer_history.merge_changes(
        lake, dataset.customers, dataset.raw(feeds.CUSTOMER_CHANGES)
    )
    return cast_valid_to_as_string(lake.read(tables.DIM_CUSTOMER))


def customer_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's numbered versions, with the changes from the previous version."""
    version_log_df = build_version_log(
        open_dataset(spark, data_dir).customer_versions,
        "account_id",
        star.TRACKED_COLUMNS,
    )
    return cast_valid_to_as_string(version_log_df).selectExpr(
        "account_id",
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "region",
        "previous_region",
        "changed",
    )


def fact_consumption(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the meter-day fact table, keyed to the customer version effective on each day."""
    dataset = open_dataset(spark, data_dir)
    fact_df = star.fact_consumption(
        star.aggregate_daily_consumption(dataset.sound_readings),
        dataset.meters,
        dataset.customer_versions,
    )
    return get_output_lakehouse(spark, target).store(tables.FACT_CONSUMPTION, fact_df)


def fact_billing(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return the invoice fact table, keyed to the date dimension by issue date."""
    invoices_df = open_dataset(spark, data_dir).invoices
    return get_output_lakehouse(spark, target).store(
        tables.FACT_BILLING, star.fact_billing(invoices_df)
    )
