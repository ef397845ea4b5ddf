"""Column expressions for UTC dates and half-hour slots.

Values are derived from epoch seconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

DAY_SECONDS = 86_400
SLOT_SECONDS = 1_800
SLOTS_PER_DAY = DAY_SECONDS // SLOT_SECONDS


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def slot_of_day(timestamp: str) -> Column:
    """Return a timestamp's half-hour slot within the UTC day, from 0 to 47."""
    return expr(
        f"int(pmod(unix_seconds({timestamp}), {DAY_SECONDS}) DIV {SLOT_SECONDS})"
    )


def slot_start(day: str, slot: str) -> Column:
    """Return the start timestamp of a slot, counting slots from midnight UTC on `day`."""
    return expr(
        f"timestamp_seconds(unix_date({day}) * {DAY_SECONDS}L + ({slot}) * {SLOT_SECONDS}L)"
    )


def date_key(day: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def is_weekend(day: str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return expr(f"weekday({day}) >= 5")


def format_utc(timestamp: str, layout: str) -> Column:
    """Format a timestamp in UTC; `date_format` would use the session time zone."""
    options = f"map('timestampFormat', '{layout}', 'timeZone', 'UTC')"
    return expr(
        f"CASE WHEN {timestamp} IS NOT NULL THEN to_csv(struct({timestamp}), {options}) END"
    )
