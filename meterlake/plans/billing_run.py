"""The monthly billing run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.dataset import Dataset
from meterlake.operators import billing
from meterlake.operators.billing import STANDARD_TERMS, BillingTerms
from meterlake.session import materialize, scratch_scope
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.tables import BILLING_ERRORS, ISSUED_INVOICES


def build_rated_usage(
    dataset: Dataset, terms: BillingTerms = STANDARD_TERMS
) -> DataFrame:
    """Return billable monthly usage for known accounts, with its rates or the reason it cannot be priced."""
    usage = billing.monthly_usage(dataset.sound_readings, dataset.meters, terms)
    return billing.attach_rates(usage, dataset.customers, dataset.tariffs)


def run_billing(
    lake: Lakehouse, dataset: Dataset, terms: BillingTerms = STANDARD_TERMS
) -> None:
    """Overwrite the issued invoices. Months without valid rates are written to the error table instead."""
    with scratch_scope(lake.spark):
        rated_usage = materialize(build_rated_usage(dataset, terms), "rated-usage")
        invoices = billing.issue_invoices(rated_usage, terms)
        lake.replace_all(
            {
                ISSUED_INVOICES: invoices,
                BILLING_ERRORS: billing.unpriced_usage(rated_usage),
            }
        )
