"""Test deduplication, validation, daily totals and gap detection on handwritten rows."""

from datetime import date, datetime

import pytest

from meterlake.operators.duplicates import collapse_duplicates, deduplicate
from meterlake.operators.gaps import find_gaps
from meterlake.operators.star import aggregate_daily_consumption
from meterlake.operators.validation import accepted_readings, validate_readings
from meterlake.sources.tables import DAMAGED_READINGS
from tests.compare import to_sorted_tuples
from tests.made_up import utc

READING_SCHEMA = DAMAGED_READINGS.columns
NOON = utc("2024-10-01 12:00")


@pytest.fixture
def meters(frame):
    return frame("meter_id string", [("M1",), ("M2",)])


@pytest.mark.parametrize("remove_duplicates", [deduplicate, collapse_duplicates])
def test_deduplication_keeps_lowest_id_then_kwh_then_type_with_nulls_last(
    frame, remove_duplicates
):
    rows = [
        ("R2", "M1", NOON, 0.1, "A"),
        ("R1", "M1", NOON, None, "A"),
        ("R3", "M2", NOON, None, "A"),
        ("R3", "M2", NOON, 0.9, None),
        ("R3", "M2", NOON, 0.9, "a"),
        ("R3", "M2", NOON, 0.9, "E"),
    ]
    deduped_df = remove_duplicates(frame(READING_SCHEMA, rows).repartition(3))
    assert to_sorted_tuples(
        deduped_df, "reading_id", "consumption_kwh", "read_type"
    ) == [("R1", None, "A"), ("R3", 0.9, "E")]


def test_deduplication_keeps_null_key_rows_and_counts_duplicates(frame):
    rows = (
        [("R1", "M1", None, 0.1, "A")] * 3
        + [("R2", None, NOON, 0.1, "A")] * 2
        + [("R3", "M1", NOON, 0.1, "A")] * 4
    )
    deduped_df = collapse_duplicates(frame(READING_SCHEMA, rows).repartition(2))
    assert to_sorted_tuples(deduped_df, "reading_id", "duplicates") == [
        ("R1", 0)
    ] * 3 + [("R2", 0)] * 2 + [("R3", 3)]


def test_reject_reason_is_first_failed_rule(frame, meters):
    expected_reasons = {
        ("R1", "m1", None, None, "A"): "orphan_meter",
        ("R2", None, NOON, 0.1, "A"): "orphan_meter",
        ("R3", "M1", None, None, "A"): "null_consumption",
        ("R4", "M1", None, -0.0001, "A"): "negative_consumption",
        ("R5", "M1", None, 0.0, "A"): "invalid_timestamp",
        ("R6", "M1", NOON, 0.0, "A"): None,
    }
    tagged_df = validate_readings(
        frame(READING_SCHEMA, list(expected_reasons)), meters.union(meters)
    )
    assert to_sorted_tuples(tagged_df, "reading_id", "reject_reason") == [
        (row[0], reason) for row, reason in expected_reasons.items()
    ]


def test_flagged_readings_are_accepted_and_included_in_daily_totals(frame, meters):
    rows = [
        ("R1", "M1", utc("2024-10-01 00:00"), 5.0, None),
        ("R2", "M1", utc("2024-10-01 12:00"), 2.0, "E"),
        ("R3", "M1", utc("2024-10-01 23:59:59"), 5.5, "e"),
        ("R4", "M1", utc("2024-10-02 00:00"), 1.0, None),
    ]
    accepted_df = accepted_readings(
        validate_readings(frame(READING_SCHEMA, rows), meters)
    )
    assert to_sorted_tuples(
        accepted_df, "reading_id", "is_estimated", "is_implausible"
    )[:3] == [
        ("R1", None, False),
        ("R2", True, False),
        ("R3", False, True),
    ]
    assert to_sorted_tuples(aggregate_daily_consumption(accepted_df)) == [
        ("M1", date(2024, 10, 1), 12.5, 3, 1, 1),
        ("M1", date(2024, 10, 2), 1.0, 1, 0, 0),
    ]


def test_gaps_span_midnight_and_ignore_readings_outside_date_range(frame, meters):
    timestamps = [
        "09-30 23:59",
        "10-01 01:00",
        "10-01 01:29",
        "10-01 23:30",
        "10-02 00:00",
        "10-03 22:45",
        "10-04 00:00",
    ]
    rows = [("R", "M1", utc(f"2024-{ts}"), None, "A") for ts in timestamps] + [
        ("R", "M9", NOON, 1.0, "A")
    ]
    gaps = find_gaps(
        frame(READING_SCHEMA, rows), meters, date(2024, 10, 1), date(2024, 10, 3)
    )
    assert to_sorted_tuples(gaps) == [
        ("M1", datetime(2024, 10, 1), datetime(2024, 10, 1, 0, 30), 2, "leading"),
        ("M1", datetime(2024, 10, 1, 1, 30), datetime(2024, 10, 1, 23), 44, "inner"),
        ("M1", datetime(2024, 10, 2, 0, 30), datetime(2024, 10, 3, 22), 92, "inner"),
        ("M1", datetime(2024, 10, 3, 23), datetime(2024, 10, 3, 23, 30), 2, "trailing"),
        ("M2", datetime(2024, 10, 1), datetime(2024, 10, 3, 23, 30), 144, "silent"),
    ]
