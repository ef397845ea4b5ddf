"""Reports on the billing fact table. Invoices are attributed to the customer version valid at period end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join, point_in_time_join
from meterlake.operators.numbering import add_row_numbers


def summarise_invoices_by_status(billing: DataFrame) -> DataFrame:
    """Return the invoice count, account count and billed amount per status."""
    return aggregate_by(
        billing,
        ["status"],
        invoice_count="count(*)",
        account_count="count(DISTINCT account_id)",
        amount_pence="coalesce(sum(amount_pence), 0)",
    )


def _aggregate_period_totals(
    billing: DataFrame, versions: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate invoices per account and period, adding `attribute` from the version valid at period end."""
    totals = aggregate_by(
        billing,
        ["account_id", "period_end"],
        invoice_count="count(*)",
        total_kwh="coalesce(sum(total_kwh), 0)",
        amount_pence="coalesce(sum(amount_pence), 0)",
    )
    return point_in_time_join(
        totals, versions, "account_id", "period_end", [attribute], spread=None
    )


def revenue_by_tariff(
    billing: DataFrame, versions: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Aggregate billed energy and revenue per tariff. Invoices without a tariff are kept in a null group."""
    totals = aggregate_by(
        _aggregate_period_totals(billing, versions, "tariff_id"),
        ["tariff_id"],
        invoice_count="sum(invoice_count)",
        total_kwh="sum(total_kwh)",
        amount_pence="sum(amount_pence)",
    )
    enriched_totals = totals.join(
        tariffs.select("tariff_id", "tariff_name"), "tariff_id", "left"
    )
    return enriched_totals.selectExpr(
        "tariff_id", "tariff_name", "invoice_count", "total_kwh", "amount_pence"
    )


def revenue_by_segment(billing: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate revenue per customer segment. Invoices without a segment are kept in a null group."""
    return aggregate_by(
        _aggregate_period_totals(billing, versions, "segment"),
        ["segment"],
        invoice_count="sum(invoice_count)",
        account_count="count(DISTINCT account_id)",
        amount_pence="sum(amount_pence)",
    )


def build_billing_statements(
    billing: DataFrame, customers: DataFrame, versions: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Build numbered statement lines for every customer, each with its tariff and the account total."""
    customer_names = customers.select("account_id", "first_name", "last_name")
    lines = lookup_join(
        billing,
        customer_names,
        "account_id",
        spread="invoice_id",
        how="inner",
        lanes=LOW_SALT_FACTOR,
    )
    lines = point_in_time_join(
        lines, versions, "account_id", "period_end", ["tariff_id"], spread="invoice_id"
    )
    lines = lookup_join(
        lines,
        tariffs.select("tariff_id", "tariff_name"),
        "tariff_id",
        spread="invoice_id",
    )
    numbered_lines = add_row_numbers(
        lines.drop("date_key", "tariff_id"),
        "line_no",
        [asc_nulls_last("period_start"), "invoice_id"],
        within=["account_id"],
        totals={"account_total_pence": "amount_pence"},
    )
    return numbered_lines.selectExpr(
        "account_id",
        "int(line_no) AS line_no",
        "first_name",
        "last_name",
        "invoice_id",
        "period_start",
        "period_end",
        "total_kwh",
        "tariff_name",
        "amount_pence",
        "status",
        "account_total_pence",
    )
