"""Boundary tests for the billing rules."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from meterlake.dataset import Dataset
from meterlake.operators import billing
from meterlake.plans.billing_run import run_billing
from meterlake.queries.billing import payment_reconciliation
from meterlake.sources import tables
from tests.compare import assert_same_rows, run_sql, run_reference_sql, to_sorted_tuples
from tests.made_up import utc

READING_SCHEMA = tables.DAMAGED_READINGS.columns
RATED_USAGE_SCHEMA = (
    "account_id string, month date, total_kwh decimal(18, 4), unit_rate decimal(18, 3), "
    "standing_charge decimal(18, 3), problem string"
)
OCTOBER = date(2024, 10, 1)


def test_only_actual_readings_under_the_cap_are_billable(frame):
    cases = [
        (0.0, "A"),
        (49.9999, "A"),
        (50.0, "A"),
        (1.0, "E"),
        (1.0, "a"),
        (1.0, None),
        (-1.0, "A"),
        (None, "A"),
    ]
    readings_df = frame(
        READING_SCHEMA, [("R", "M", utc("2024-10-01"), *case) for case in cases]
    )
    assert to_sorted_tuples(
        billing.billable_readings(readings_df), "consumption_kwh"
    ) == [(0.0,), (49.9999,)]


def test_billable_month_requires_300_readings_across_account_meters(frame):
    reading_counts = {"M1": 299, "M2": 150, "M3": 150}
    rows = [
        ("R", meter_id, utc("2024-10-01") + timedelta(minutes=30 * slot), 0.00005, "A")
        for meter_id, count in reading_counts.items()
        for slot in range(count)
    ]
    meters_df = frame(
        "meter_id string, account_id string", [("M1", "A"), ("M2", "B"), ("M3", "B")]
    )
    assert to_sorted_tuples(
        billing.monthly_usage(frame(READING_SCHEMA, rows), meters_df)
    ) == [
        ("A", OCTOBER, Decimal("0.0299"), 299, False),
        ("B", OCTOBER, Decimal("0.0300"), 300, True),
    ]


def test_invoices_price_unrounded_energy_and_round_half_to_even(frame):
    usage_rows = [
        ("b", OCTOBER, "213.73", "24.5", "53"),
        ("B", OCTOBER, "328.756", "26.2", "58"),
        ("A", OCTOBER, "3", "24.5", "53"),
        ("A", date(2024, 2, 1), "0.125", "12", "10"),
    ]
    rated_df = frame(
        RATED_USAGE_SCHEMA,
        [
            (account_id, month, *map(Decimal, values), None)
            for account_id, month, *values in usage_rows
        ],
    )
    assert to_sorted_tuples(billing.issue_invoices(rated_df)) == [
        (
            "INV-500001",
            "A",
            date(2024, 2, 1),
            date(2024, 2, 29),
            0.12,
            292,
            date(2024, 3, 5),
        ),
        ("INV-500002", "A", OCTOBER, date(2024, 10, 31), 3.0, 1716, date(2024, 11, 5)),
        (
            "INV-500003",
            "B",
            OCTOBER,
            date(2024, 10, 31),
            328.76,
            10411,
            date(2024, 11, 5),
        ),
        (
            "INV-500004",
            "b",
            OCTOBER,
            date(2024, 10, 31),
            213.73,
            6879,
            date(2024, 11, 5),
        ),
    ]


@pytest.mark.parametrize(
    ("tariff", "problem"),
    [
        ("OK", None),
        (None, "no_tariff"),
        ("ok", "unknown_tariff"),
        ("U", "no_unit_rate"),
        ("S", "no_standing_charge"),
    ],
)
def test_account_rates_reports_tariff_errors(frame, tariff, problem):
    rates = [
        ("OK", "", "", 1.0, 0.0),
        ("U", "", "", None, 1.0),
        ("S", "", "", 1.0, None),
    ]
    customers_df = frame("account_id string, tariff_id string", [("A", tariff)])
    assert to_sorted_tuples(
        billing.account_rates(customers_df, frame(tables.TARIFFS.columns, rates)),
        "problem",
    ) == [(problem,)]


def test_rerun_overwrites_invoices_and_errors(spark, odd_dir, lake):
    for _ in range(2):
        run_billing(lake, Dataset(spark, odd_dir))
    assert lake.read(tables.ISSUED_INVOICES).count() > 0
    assert_same_rows(
        lake.read(tables.ISSUED_INVOICES),
        run_reference_sql("monthly_invoices", odd_dir),
    )
    assert to_sorted_tuples(
        lake.read(tables.BILLING_ERRORS), "account_id", "month", "problem"
    ) == [("ACC-3", OCTOBER, "no_unit_rate")]


def test_unmatched_payments_are_stored_without_duplicates(spark, odd_dir, lake):
    payment_reconciliation(spark, odd_dir, target=lake.root)
    unmatched_sql = "SELECT DISTINCT payment_id, invoice_id FROM payments ANTI JOIN invoices USING (invoice_id)"
    expected = run_sql(unmatched_sql, odd_dir)
    assert 0 < expected["invoice_id"].null_count < expected.num_rows
    assert_same_rows(
        lake.read(tables.UNMATCHED_PAYMENTS).select("payment_id", "invoice_id"),
        expected,
    )
