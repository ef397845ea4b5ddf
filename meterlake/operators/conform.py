"""Cast raw text to typed columns and standardise values. No rows are dropped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from meterlake.functions.parsing import (
    DAY_FIRST_TIME,
    ISO_TIME,
    PARSERS,
    finite_or_null,
    parse_date,
    parse_number,
    parse_timestamp,
)
from meterlake.functions.text import email_address, normalise_text, place_name

READING_COLUMNS = (
    "reading_id",
    "meter_id",
    "read_timestamp",
    "consumption_kwh",
    "read_type",
)


@dataclass(frozen=True)
class FeedFormat:
    """A feed's timestamp column, timestamp format and energy column. Add an instance for each new variant."""

    feed: str
    time_column: str
    time_layout: str
    energy_column: str


MAIN_FORMAT = FeedFormat("main", "read_timestamp", ISO_TIME, "consumption_kwh")
DRIFT_FORMAT = FeedFormat("drift", "ts", DAY_FIRST_TIME, "kwh")


def conform_schema(raw_readings: DataFrame, feed_format: FeedFormat) -> DataFrame:
    """Convert one feed to the typed reading schema, with `batch_date` and the `feed` name."""
    typed = {
        "read_timestamp": parse_timestamp(
            feed_format.time_column, feed_format.time_layout
        ),
        "consumption_kwh": parse_number(feed_format.energy_column),
    }
    return raw_readings.withColumns(typed).selectExpr(
        *READING_COLUMNS, "batch_date", f"'{feed_format.feed}' AS feed"
    )


def conform_readings(main_feed: DataFrame, drift_feed: DataFrame) -> DataFrame:
    """Union both reading feeds into one schema, keeping duplicates."""
    return conform_schema(main_feed, MAIN_FORMAT).unionByName(
        conform_schema(drift_feed, DRIFT_FORMAT)
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to bigint, double, date or timestamp. Unparseable values become null."""
    return df.withColumns(
        {name: PARSERS[dtype](name) for name, dtype in column_types.items()}
    )


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Normalise region and email, parse the signup date and add a `has_email` flag."""
    email = email_address("email")
    return customers.withColumns(
        {
            "region": place_name("region"),
            "email": email,
            "signup_date": parse_date("signup_date"),
            "has_email": isnotnull(email),
        }
    )


def standardise_changes(changes: DataFrame) -> DataFrame:
    """Parse the effective date of customer changes and normalise region as in `standardise_customers`."""
    return changes.withColumns(
        {"region": place_name("region"), "effective_date": parse_date("effective_date")}
    )


def standardise_meters(meters: DataFrame) -> DataFrame:
    """Cast the meter register's columns. `supply_id` stays a string to preserve its leading zeros."""
    return cast_columns(meters, {"install_date": "date", "base_load_kw": "double"})


def standardise_tariffs(tariffs: DataFrame) -> DataFrame:
    """Cast tariff rates to double."""
    return cast_columns(
        tariffs,
        {"unit_rate_pence": "double", "standing_charge_pence_per_day": "double"},
    )


def standardise_invoices(invoices: DataFrame) -> DataFrame:
    """Parse invoice dates, replace non-finite energy values with null and normalise status."""
    typed = cast_columns(
        invoices, dict.fromkeys(("period_start", "period_end", "issued_date"), "date")
    )
    return typed.withColumns(
        {"total_kwh": finite_or_null("total_kwh"), "status": normalise_text("status")}
    )


def standardise_payments(payments: DataFrame) -> DataFrame:
    """Cast payment amounts and dates and normalise the payment method, keeping duplicates."""
    typed = cast_columns(payments, {"amount_pence": "bigint", "paid_date": "date"})
    return typed.withColumn("method", normalise_text("method"))
