"""Queries for the billing run and for invoice and payment reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterlake.dataset import open_dataset
from meterlake.operators import billing, receivables, revenue
from meterlake.operators.billing import STANDARD_TERMS, BillingTerms
from meterlake.operators.validation import filter_to_registered_meters
from meterlake.periods import REPORTING_DATE
from meterlake.plans.billing_run import build_rated_usage, run_billing
from meterlake.queries.output import get_output_lakehouse
from meterlake.sources import tables


def billable_readings(
    spark: SparkSession, data_dir: str, *, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Return the readings that count towards each account's usage, as evidence for billing disputes."""
    dataset = open_dataset(spark, data_dir)
    assigned_meters = dataset.meters.filter("account_id IS NOT NULL")
    readings = filter_to_registered_meters(
        billing.billable_readings(dataset.sound_readings, terms),
        assigned_meters,
        "account_id",
    )
    return readings.selectExpr(
        "account_id", "meter_id", "read_timestamp", "reading_id", "consumption_kwh"
    )


def monthly_usage(
    spark: SparkSession, data_dir: str, *, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Return billable energy per account and month, and whether the month has enough readings to bill."""
    dataset = open_dataset(spark, data_dir)
    usage = billing.monthly_usage(dataset.sound_readings, dataset.meters, terms)
    return usage.withColumn("total_kwh", expr("double(total_kwh)"))


def monthly_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: BillingTerms = STANDARD_TERMS,
    target: str | None = None,
) -> DataFrame:
    """Price each account's monthly usage, write the invoices and billing failures, and return the invoices."""
    lake = get_output_lakehouse(spark, target)
    run_billing(lake, open_dataset(spark, data_dir), terms)
    return lake.read(tables.ISSUED_INVOICES)


def unbilled_energy(
    spark: SparkSession, data_dir: str, *, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Break down consumed but unbilled energy by month and reason."""
    dataset = open_dataset(spark, data_dir)
    return billing.unbilled_energy(
        dataset.sound_readings,
        dataset.meters,
        dataset.customers,
        dataset.tariffs,
        terms,
    )


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, *, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Reconcile the billing system's invoices with bills recomputed from the readings."""
    dataset = open_dataset(spark, data_dir)
    return billing.reconcile_invoices(
        dataset.invoices, build_rated_usage(dataset, terms)
    )


def tariff_switch_adjustments(
    spark: SparkSession, data_dir: str, *, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute invoice adjustments for customers who were on a different tariff for part of the month."""
    dataset = open_dataset(spark, data_dir)
    return billing.tariff_switch_adjustments(
        dataset.sound_readings,
        dataset.meters,
        dataset.customers,
        dataset.customer_versions,
        dataset.tariffs,
        terms,
    )


def expected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected payment for each paid invoice."""
    return receivables.compute_expected_payments(open_dataset(spark, data_dir).invoices)


def payment_reconciliation(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Report underpayments, overpayments and missing payments per invoice, and store unmatched payments."""
    dataset = open_dataset(spark, data_dir)
    unmatched = receivables.unmatched_payments(dataset.invoices, dataset.payments)
    get_output_lakehouse(spark, target).replace(tables.UNMATCHED_PAYMENTS, unmatched)
    return receivables.reconcile_payments(dataset.invoices, dataset.payments)


def aged_debt(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return outstanding balances by region and age as of the reporting date."""
    dataset = open_dataset(spark, data_dir)
    return receivables.aged_debt(
        dataset.invoices, dataset.payments, dataset.customer_versions, as_of
    )


def invoice_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and billed amount in pence per status."""
    return revenue.summarise_invoices_by_status(
        open_dataset(spark, data_dir).fact_billing
    )


def revenue_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed revenue by the tariff in effect at the end of each billing period."""
    dataset = open_dataset(spark, data_dir)
    return revenue.revenue_by_tariff(
        dataset.fact_billing, dataset.customer_versions, dataset.tariffs
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed revenue by the customer's segment at the end of each billing period."""
    dataset = open_dataset(spark, data_dir)
    return revenue.revenue_by_segment(dataset.fact_billing, dataset.customer_versions)


def billing_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's statement line items, with the tariff and account total."""
    dataset = open_dataset(spark, data_dir)
    return revenue.build_billing_statements(
        dataset.fact_billing,
        dataset.customers,
        dataset.customer_versions,
        dataset.tariffs,
    )
