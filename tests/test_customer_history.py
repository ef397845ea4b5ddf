"""Tests for SCD Type 2 customer history, point-in-time joins and star schema integrity."""

from datetime import date

import pytest
from meterlake.operators import history, star
from meterlake.operators.integrity import check_star_integrity
from meterlake.operators.joins import point_in_time_join
from meterlake.sources import feeds, tables
from tests.compare import to_sorted_tuples
from tests.made_up import utc

START, END = date(2024, 9, 1), date(9999, 12, 31)
INTERVAL_COLUMNS = ("valid_from", "valid_to", "region")


@pytest.fixture
def customers(frame):
    rows = [
        (account_id, "First", "Last", "North", None, "T1", True, None)
        for account_id in "AB"
    ]
    return frame(tables.DIM_CUSTOMER_SNAPSHOT.columns, rows)


@pytest.fixture
def moves(frame):
    """Return a factory that builds region changes for account A from (change ID, date, region) tuples."""

    def build_changes(*rows):
        changes = [
            (change_id, "A", day, region, None, None, utc("2024-11-01"))
            for change_id, day, region in rows
        ]
        return frame(feeds.CUSTOMER_CHANGES.columns, changes)

    return build_changes


def test_each_effective_change_closes_current_version_and_opens_next(customers, moves):
    changes_df = moves(
        (9, "2024-08-30", "east"),
        (1, "2024-08-31", " WEST"),
        (2, "2024-10-15", "South"),
        (2, "2024-10-15", "South"),
        (3, "2024-10-20", "East"),
        (4, "2024-10-20", "south"),
        (5, "2024-11-01", "West"),
        (6, "2024-11-31", "East"),
    )
    versions_df = history.get_version_history(
        star.dim_customer(customers, changes_df, START), "A"
    )
    assert [
        tuple(row)
        for row in versions_df.select(*INTERVAL_COLUMNS, "is_current").collect()
    ] == [
        (START, date(2024, 10, 14), "West", False),
        (date(2024, 10, 15), date(2024, 10, 31), "South", False),
        (date(2024, 11, 1), END, "West", True),
    ]


def test_point_in_time_join_bounds_are_inclusive(frame, customers, moves):
    versions_df = star.dim_customer(customers, moves((1, "2024-10-15", "South")), START)
    days = [date(2024, 8, 31), START, date(2024, 10, 14), date(2024, 10, 15), None]
    facts_df = frame("account_id string, day date", [("A", day) for day in days])
    joined_df = point_in_time_join(
        facts_df, versions_df, "account_id", "day", ["region"], spread="day"
    )
    assert to_sorted_tuples(joined_df, "day", "region") == list(
        zip(days, [None, "North", "North", "South", None], strict=True)
    )


def test_star_integrity_check_reports_violations(shared_lake):
    read = shared_lake.read
    facts_df = read(tables.FACT_CONSUMPTION)
    versions_df = read(tables.DIM_CUSTOMER)
    meters_df = read(tables.DIM_METER)
    duplicated_df = versions_df.union(
        versions_df.filter("account_id = 'ACC-1' AND is_current")
    )
    findings_df = check_star_integrity(
        facts_df,
        read(tables.FACT_BILLING),
        duplicated_df.filter("account_id != 'ACC-3'"),
        meters_df.union(meters_df.limit(2)),
        read(tables.DIM_TARIFF),
    )
    assert dict(
        to_sorted_tuples(findings_df.filter("must_be_zero"), "finding", "violations")
    ) == {
        "stale_customer_keys": facts_df.filter(
            "account_id = 'ACC-3' AND customer_key IS NOT NULL"
        ).count(),
        "broken_histories": 1,
        "colliding_customer_keys": 1,
        "colliding_meter_keys": 2,
    }
