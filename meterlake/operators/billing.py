"""Billing operators that turn meter readings into priced, numbered invoices.

Energy and rates are exact decimals, so invoice amounts do not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from meterlake.functions.times import utc_day, utc_month
from meterlake.operators.frames import first_matching_rule, aggregate_by
from meterlake.operators.joins import lookup_join, point_in_time_join
from meterlake.operators.numbering import add_row_numbers
from meterlake.operators.star import join_meters
from meterlake.operators.validation import READ_TYPE_ACTUAL


@dataclass(frozen=True)
class BillingTerms:
    """The supplier's billing rules.

    Readings of `cap_kwh` or more are treated as faults. A month needs at least `min_reads` billable
    readings, which filters out spurious months created by misdated readings.
    """

    cap_kwh: float = 50.0
    min_reads: int = 300
    issue_lag_days: int = 5
    first_invoice_number: int = 500_001

    @property
    def exclusions(self) -> dict[str, str]:
        """SQL conditions that exclude a clean reading from billing, keyed by reason."""
        return {
            "not_actual": f"NOT read_type <=> '{READ_TYPE_ACTUAL}'",
            "over_cap": f"consumption_kwh >= {self.cap_kwh}",
        }


STANDARD_TERMS = BillingTerms()

_ENERGY_TYPE = "decimal(18, 4)"
_RATE_TYPE = "decimal(18, 3)"
_USAGE_TOTALS = {
    "total_kwh": f"CAST(sum(total_kwh) AS {_ENERGY_TYPE})",
    "read_count": "sum(read_count)",
}
_RATE_PROBLEMS = {
    "no_tariff": "tariff_id IS NULL",
    "unknown_tariff": "_is_known IS NULL",
    "no_unit_rate": "unit_rate IS NULL",
    "no_standing_charge": "standing_charge IS NULL",
}


def billable_readings(
    readings: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Filter to actual readings with non-negative consumption below the cap."""
    return readings.filter(
        f"consumption_kwh >= 0 AND NOT ({' OR '.join(terms.exclusions.values())})"
    )


def billable_usage(
    readings: DataFrame, meters: DataFrame, period: Column, terms: BillingTerms
) -> DataFrame:
    """Aggregate billable energy and reading counts by account and `period`, across the account's meters."""
    by_meter = aggregate_by(
        billable_readings(readings, terms),
        ["meter_id", period.alias("period")],
        total_kwh=f"sum(CAST(consumption_kwh AS {_ENERGY_TYPE}))",
        read_count="count(*)",
    )
    with_account = join_meters(by_meter, meters, "account_id").filter(
        "account_id IS NOT NULL"
    )
    return aggregate_by(with_account, ["account_id", "period"], **_USAGE_TOTALS)


def monthly_usage(
    readings: DataFrame, meters: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Aggregate billable energy by account and month, and flag the months that can be billed."""
    usage = billable_usage(readings, meters, utc_month("read_timestamp"), terms)
    return with_billable_flag(usage.withColumnRenamed("period", "month"), terms)


def with_billable_flag(
    usage: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Add `is_billable`, which is true when a month meets the minimum reading count."""
    return usage.selectExpr("*", f"read_count >= {terms.min_reads} AS is_billable")


def with_rates(df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Look up rates by `tariff_id`, to three decimal places. `problem` gives the reason for any unusable rates."""
    rates = tariffs.selectExpr(
        "tariff_id",
        f"try_cast(unit_rate_pence AS {_RATE_TYPE}) AS unit_rate",
        f"try_cast(standing_charge_pence_per_day AS {_RATE_TYPE}) AS standing_charge",
        "true AS _is_known",
    )
    joined = lookup_join(df, rates, "tariff_id", spread="account_id")
    return joined.withColumn("problem", first_matching_rule(_RATE_PROBLEMS)).drop(
        "_is_known"
    )


def account_rates(customers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return each account with the rates of its signup tariff."""
    return with_rates(customers.select("account_id", "tariff_id"), tariffs)


def attach_rates(
    usage: DataFrame, customers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Join billable months to `account_rates`, dropping unknown accounts."""
    return usage.filter("is_billable").join(
        account_rates(customers, tariffs), "account_id"
    )


def with_billing_periods(
    usage: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Add the period start, period end and invoice issue date for each `month`."""
    return usage.selectExpr(
        "*",
        "month AS period_start",
        "last_day(month) AS period_end",
        f"date_add(last_day(month), {terms.issue_lag_days}) AS issued_date",
    )


def price_usage(usage_with_rates: DataFrame) -> DataFrame:
    """Add `amount_pence`: unrounded energy times the unit rate, plus the full month's standing charge.

    The total is rounded once, half to even.
    """
    amount_sql = "total_kwh * unit_rate + standing_charge * day(last_day(month))"
    return usage_with_rates.selectExpr(
        "*", f"CAST(bround({amount_sql}, 0) AS bigint) AS amount_pence"
    )


def issue_invoices(
    usage_with_rates: DataFrame, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Create one invoice per account-month with valid rates, numbered without gaps by account, then month."""
    priced = with_billing_periods(
        price_usage(usage_with_rates.filter("problem IS NULL")), terms
    )
    return add_row_numbers(priced, "number", ["account_id", "month"]).selectExpr(
        f"concat('INV-', number + {terms.first_invoice_number - 1}) AS invoice_id",
        "account_id",
        "period_start",
        "period_end",
        "double(bround(total_kwh, 2)) AS total_kwh",
        "amount_pence",
        "issued_date",
    )


def unpriced_usage(usage_with_rates: DataFrame) -> DataFrame:
    """Return billable months that were not invoiced because their rates are missing or invalid."""
    unpriced = usage_with_rates.filter("problem IS NOT NULL")
    return unpriced.selectExpr(
        "account_id", "month", "double(total_kwh) AS total_kwh", "tariff_id", "problem"
    )


def unbilled_energy(
    readings: DataFrame,
    meters: DataFrame,
    customers: DataFrame,
    tariffs: DataFrame,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Aggregate clean readings by month and `outcome`: billed, or the first matching exclusion reason."""
    aggregations = {"read_count": "sum(read_count)", "total_kwh": "sum(total_kwh)"}
    month = utc_month("read_timestamp").alias("month")
    by_meter = aggregate_by(
        readings,
        ["meter_id", month, first_matching_rule(terms.exclusions).alias("exclusion")],
        read_count="count(*)",
        total_kwh="sum(consumption_kwh)",
    )
    by_account = aggregate_by(
        join_meters(by_meter, meters, "account_id"),
        ["account_id", "month", "exclusion"],
        **aggregations,
    )
    rates = account_rates(customers, tariffs).selectExpr(
        "account_id", "problem", "true AS is_customer"
    )
    account_rules = {
        "no_account": "is_customer IS NULL",
        "low_coverage": f"read_count < {terms.min_reads}",
        "no_rate": "problem IS NOT NULL",
    }
    outcome = coalesce("exclusion", first_matching_rule(account_rules, "billed")).alias(
        "outcome"
    )
    return aggregate_by(
        by_account.join(rates, "account_id", "left"), ["month", outcome], **aggregations
    )


def reconcile_invoices(invoices: DataFrame, usage_with_rates: DataFrame) -> DataFrame:
    """Compare the billing system's invoiced amounts with metered amounts, by account and month."""
    invoiced = aggregate_by(
        invoices.filter("account_id IS NOT NULL AND period_start IS NOT NULL"),
        ["account_id", expr("trunc(period_start, 'month') AS month")],
        invoice_count="count(*)",
        invoiced_pence="sum(amount_pence)",
    )
    priced = price_usage(usage_with_rates.filter("problem IS NULL"))
    metered = priced.selectExpr("account_id", "month", "amount_pence AS metered_pence")
    compared = invoiced.join(metered, ["account_id", "month"], "full").selectExpr(
        "account_id",
        "month",
        "coalesce(invoice_count, 0) AS invoice_count",
        "invoiced_pence",
        "metered_pence",
        "invoiced_pence - metered_pence AS difference_pence",
    )
    outcome_rules = {
        "not_invoiced": "invoice_count = 0",
        "not_metered": "metered_pence IS NULL",
        "equal": "difference_pence = 0",
    }
    return compared.withColumn("outcome", first_matching_rule(outcome_rules, "differs"))


def tariff_switch_adjustments(
    readings: DataFrame,
    meters: DataFrame,
    customers: DataFrame,
    versions: DataFrame,
    tariffs: DataFrame,
    terms: BillingTerms = STANDARD_TERMS,
) -> DataFrame:
    """Reprice, day by day, the invoiced months in which a different tariff was in effect.

    Invoices use the account's signup tariff. `adjustment_pence` is the amount to add to the invoice,
    or null if any day's tariff has missing or invalid rates.
    """
    daily = billable_usage(readings, meters, utc_day("read_timestamp"), terms)
    months = aggregate_by(
        daily,
        ["account_id", expr("trunc(period, 'month') AS month")],
        kwh_by_day="map_from_entries(collect_list(struct(period, total_kwh)))",
        **_USAGE_TOTALS,
    )
    invoiced = price_usage(
        attach_rates(with_billable_flag(months, terms), customers, tariffs).filter(
            "problem IS NULL"
        )
    )
    invoiced_days = invoiced.selectExpr(
        "*", "explode(sequence(month, last_day(month))) AS date"
    ).selectExpr(
        "account_id",
        "month",
        "date",
        "amount_pence",
        "tariff_id AS billed_tariff",
        "coalesce(kwh_by_day[date], 0) AS kwh",
    )
    daily_tariffs = point_in_time_join(
        invoiced_days, versions, "account_id", "date", ["tariff_id"], spread=None
    )
    repriced = aggregate_by(
        with_rates(
            daily_tariffs.withColumn(
                "tariff_id", coalesce("tariff_id", "billed_tariff")
            ),
            tariffs,
        ),
        ["account_id", "month"],
        switched_days="count_if(tariff_id != billed_tariff)",
        billed_pence="max(amount_pence)",
        repriced_pence="IF(count(problem) = 0, bigint(bround(sum(kwh * unit_rate + standing_charge), 0)), NULL)",
    )
    return repriced.filter("switched_days > 0").selectExpr(
        "*", "repriced_pence - billed_pence AS adjustment_pence"
    )
