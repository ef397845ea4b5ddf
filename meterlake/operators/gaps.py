"""Detect gaps: half-hour slots in which an expected meter reading is missing.

To avoid materializing the full grid of expected slots, each meter-day is aggregated into a 48-bit mask
of the slots that have a reading. Gaps are derived from the boundaries of runs of set bits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterlake.functions.times import SLOTS_PER_DAY, slot_start
from meterlake.operators.consumption import with_day_and_slot
from meterlake.operators.frames import first_matching_rule, aggregate_by


def build_slot_masks(
    readings: DataFrame, first_day: date, last_day: date, **measures: str
) -> DataFrame:
    """Aggregate readings per meter and day into a `slots` bitmask, plus any additional SQL aggregates.

    `day_start` is the day's offset from `first_day` in slots, or null outside the date range.
    """
    daily_masks = aggregate_by(
        with_day_and_slot(readings),
        ["meter_id", "date"],
        slots="bit_or(shiftleft(1L, slot))",
        **measures,
    )
    in_window = f"slots IS NOT NULL AND date >= DATE '{first_day}' AND date <= DATE '{last_day}'"
    day_start = f"IF({in_window}, datediff(date, DATE '{first_day}') * {SLOTS_PER_DAY}L, NULL) AS day_start"
    return daily_masks.selectExpr("*", day_start)


def find_gaps(
    readings: DataFrame, meters: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each maximal run of missing slots per registered meter within the date range."""
    window_slots = ((last_day - first_day).days + 1) * SLOTS_PER_DAY
    masks = build_slot_masks(readings, first_day, last_day).filter("day_start >= 0")
    run_starts = _set_bit_positions_sql("slots & ~shiftleft(slots, 1)")
    run_ends = _set_bit_positions_sql("slots & ~shiftright(slots, 1)")
    runs = (
        masks.join(meters, "meter_id", "semi")
        .selectExpr(
            "meter_id",
            "day_start",
            f"inline(arrays_zip({run_starts}, {run_ends})) AS (first, last)",
        )
        .selectExpr(
            "meter_id", "day_start + first AS first", "day_start + last AS last"
        )
    )
    # A sentinel run just past the date range closes each trailing gap and covers meters with no readings.
    sentinel_runs = meters.selectExpr(
        "meter_id", f"{window_slots}L AS first", f"{window_slots}L AS last"
    )
    gaps = (
        runs.union(sentinel_runs)
        .selectExpr(
            "meter_id",
            "lag(last, 1, -1) OVER (PARTITION BY meter_id ORDER BY first) + 1 AS since",
            "first - 1 AS until",
        )
        .filter("since <= until")
    )
    at_window_end = f"until = {window_slots - 1}"
    gap_kind_rules = {
        "silent": f"since = 0 AND {at_window_end}",
        "leading": "since = 0",
        "trailing": at_window_end,
    }
    classified_gaps = gaps.withColumns(
        {
            "first_missing": slot_start(f"DATE '{first_day}'", "since"),
            "last_missing": slot_start(f"DATE '{first_day}'", "until"),
            "gap_kind": first_matching_rule(gap_kind_rules, "inner"),
        }
    )
    return classified_gaps.selectExpr(
        "meter_id",
        "first_missing",
        "last_missing",
        "until - since + 1 AS missing_slots",
        "gap_kind",
    )


def interior_missing_slots_sql() -> str:
    """Return SQL over a meter's `build_slot_masks` rows that counts slots missing between its first and last reading."""
    first_slot = "min(day_start + bit_count((slots & -slots) - 1))"
    end_slot_exclusive = "max(day_start + length(bin(slots)))"
    return f"{end_slot_exclusive} - {first_slot} - sum(bit_count(slots)) FILTER (WHERE day_start IS NOT NULL)"


def estimate_missing_energy(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each meter's consumption in missing slots by mean imputation.

    Only slots between the meter's first and last reading in the date range count. Each missing slot uses
    the meter's mean for that half hour of the day, or its overall mean if that half hour has no readings.
    """
    slot_readings = with_day_and_slot(readings).selectExpr(
        "meter_id",
        "slot",
        "consumption_kwh",
        f"datediff(date, DATE '{first_day}') AS day",
    )
    slot_totals = aggregate_by(
        slot_readings, ["meter_id", "day", "slot"], kwh="sum(consumption_kwh)"
    )
    slot_stats = aggregate_by(
        slot_totals.filter(f"day >= 0 AND day <= {(last_day - first_day).days}"),
        ["meter_id", "slot"],
        present="count(*)",
        kwh="sum(kwh)",
        first=f"min(day) * {SLOTS_PER_DAY} + slot",
        last=f"max(day) * {SLOTS_PER_DAY} + slot",
    )
    first_slot = "min(first) OVER (PARTITION BY meter_id)"
    last_slot = "max(last) OVER (PARTITION BY meter_id)"
    expected_count = f"floor(({last_slot} - slot) / {SLOTS_PER_DAY}) - ceil(({first_slot} - slot) / {SLOTS_PER_DAY}) + 1"
    slot_span = "(max(last) - min(first) + 1)"
    slot_mean_estimate = "sum((expected - present) * kwh / present)"
    overall_mean_estimate = f"({slot_span} - sum(expected)) * sum(kwh) / sum(present)"
    return aggregate_by(
        slot_stats.selectExpr("*", f"{expected_count} AS expected"),
        ["meter_id"],
        present_slots="sum(present)",
        missing_slots=f"{slot_span} - sum(present)",
        metered_kwh="sum(kwh)",
        missing_kwh=f"{slot_mean_estimate} + {overall_mean_estimate}",
    )


def _set_bit_positions_sql(mask: str) -> str:
    return f"filter(sequence(0, {SLOTS_PER_DAY - 1}), slot -> getbit({mask}, slot) = 1)"
