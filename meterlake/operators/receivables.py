"""Reconcile invoices with payments. Payments are deduplicated before balances are computed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterlake.operators.frames import first_matching_rule, aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join

# Inclusive range of days after the invoice's issue date in which a payment is on time.
FIRST_PAYMENT_DAY = 1
LAST_PAYMENT_DAY = 25

_SETTLEMENT_RULES = {
    "no_amount": "balance_pence IS NULL",
    "settled": "balance_pence = 0",
    "unpaid": "paid_pence = 0",
    "underpaid": "balance_pence > 0",
}
_AGEING_BUCKETS = {"0-30": "age <= 30", "31-60": "age <= 60", "61-90": "age <= 90"}


def compute_expected_payments(invoices: DataFrame) -> DataFrame:
    """Return the expected settlement amount and payment date range for each paid invoice."""
    return invoices.filter("status = 'paid'").selectExpr(
        "invoice_id",
        "account_id",
        "amount_pence",
        f"date_add(issued_date, {FIRST_PAYMENT_DAY}) AS earliest_date",
        f"date_add(issued_date, {LAST_PAYMENT_DAY}) AS latest_date",
    )


def compute_invoice_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `payment_count`, `paid_pence` (net of refunds) and `balance_pence` to each invoice."""
    payment_totals = aggregate_by(
        payments.select("payment_id", "invoice_id", "amount_pence").distinct(),
        ["invoice_id"],
        payment_count="count(*)",
        paid_pence="sum(amount_pence)",
    )
    joined_df = invoices.join(payment_totals, "invoice_id", "left").fillna(
        {"payment_count": 0, "paid_pence": 0}
    )
    return joined_df.selectExpr("*", "amount_pence - paid_pence AS balance_pence")


def reconcile_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify each invoice's settlement outcome and check it against the recorded status."""
    outcomes = compute_invoice_balances(invoices, payments).withColumn(
        "outcome", first_matching_rule(_SETTLEMENT_RULES, "overpaid")
    )
    return outcomes.selectExpr(
        "invoice_id",
        "status",
        "amount_pence",
        "payment_count",
        "paid_pence",
        "balance_pence",
        "outcome",
        "(status <=> 'paid') = (outcome = 'settled') AS status_agrees",
    )


def unmatched_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return distinct payments whose invoice ID is null or unknown."""
    invoice_ids = invoices.select("invoice_id")
    return lookup_join(
        payments,
        invoice_ids,
        "invoice_id",
        spread="payment_id",
        how="anti",
        lanes=LOW_SALT_FACTOR,
    ).distinct()


def timely_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments made within their invoice's payment terms, without deduplicating them."""
    invoice_details = invoices.selectExpr(
        "invoice_id", "account_id", "amount_pence AS invoice_pence", "issued_date"
    )
    payment_details = payments.selectExpr(
        "payment_id", "invoice_id", "amount_pence AS paid_pence", "paid_date"
    )
    matched = lookup_join(
        payment_details,
        invoice_details,
        "invoice_id",
        spread="payment_id",
        how="inner",
        lanes=LOW_SALT_FACTOR,
    )
    return matched.selectExpr(
        "payment_id",
        "invoice_id",
        "account_id",
        "invoice_pence",
        "paid_pence",
        "datediff(paid_date, issued_date) AS days_to_pay",
        "paid_date",
    ).filter(f"days_to_pay BETWEEN {FIRST_PAYMENT_DAY} AND {LAST_PAYMENT_DAY}")


def aged_debt(
    invoices: DataFrame, payments: DataFrame, versions: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate outstanding balances by customer region and invoice age, all as of the given date."""
    as_of_sql = f"DATE '{as_of}'"
    balances = compute_invoice_balances(
        invoices.filter(f"issued_date <= {as_of_sql}"),
        payments.filter(f"paid_date <= {as_of_sql}"),
    )
    outstanding = balances.filter("balance_pence > 0").selectExpr(
        "*", f"datediff({as_of_sql}, issued_date) AS age"
    )
    by_account = aggregate_by(
        outstanding,
        ["account_id", first_matching_rule(_AGEING_BUCKETS, "91+").alias("age_band")],
        invoice_count="count(*)",
        balance_pence="sum(balance_pence)",
    )
    regions = versions.filter(f"{as_of_sql} BETWEEN valid_from AND valid_to").select(
        "account_id", "region"
    )
    return aggregate_by(
        by_account.join(regions, "account_id", "left"),
        ["region", "age_band"],
        invoice_count="sum(invoice_count)",
        balance_pence="sum(balance_pence)",
    )
