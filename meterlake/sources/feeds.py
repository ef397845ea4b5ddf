"""The feeds that source systems deliver, with the columns that their files must have."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """One kind of delivered file.

    A daily feed comes in one delivery per `batch_date`. An optional one is empty until it first comes.
    `multiline` allows line breaks in quoted CSV values; without it, a large file is shared between tasks.
    """

    name: str
    file_columns: str
    file_format: str = "csv"
    daily: bool = False
    optional: bool = False
    multiline: bool = field(default=True, compare=False)

    @property
    def columns(self) -> str:
        """The file's columns and, for a daily feed, the day of the delivery."""
        return (
            f"{self.file_columns}, batch_date date" if self.daily else self.file_columns
        )


def string_schema(*names: str) -> str:
    """A schema in which every column is text."""
    return ", ".join(f"{name} string" for name in names)


READINGS = Feed(
    "readings",
    string_schema(
        "reading_id", "meter_id", "read_timestamp", "consumption_kwh", "read_type"
    ),
    daily=True,
)
READINGS_DRIFT = Feed(
    "readings_drift",
    string_schema("reading_id", "meter_id", "ts", "kwh", "read_type", "source_system"),
    daily=True,
    optional=True,
)
CUSTOMERS = Feed(
    "customers",
    "account_id string, first_name string, last_name string, email string, postcode string, "
    "region string, tariff_id string, segment string, signup_date string",
)
METERS = Feed(
    "meters",
    string_schema(
        "meter_id",
        "account_id",
        "meter_type",
        "supply_id",
        "install_date",
        "base_load_kw",
    ),
)
TARIFFS = Feed(
    "tariffs",
    "tariff_id string, tariff_name string, tariff_type string, unit_rate_pence string, "
    "standing_charge_pence_per_day string",
)
INVOICES = Feed(
    "invoices",
    "invoice_id string, account_id string, period_start string, period_end string, "
    "total_kwh double, amount_pence bigint, issued_date string, status string",
    file_format="json",
)
PAYMENTS = Feed(
    "payments",
    string_schema(
        "payment_id", "invoice_id", "account_id", "amount_pence", "paid_date", "method"
    ),
)

CUSTOMER_CHANGES = Feed(
    "customer_changes",
    "change_id bigint, account_id string, effective_date string, region string, tariff_id string, "
    "segment string, recorded_at timestamp",
    optional=True,
)
ERASURE_REQUESTS = Feed(
    "erasure_requests", "request_id bigint, account_id string, requested_at timestamp"
)
ACCESS_GRANTS = Feed(
    "access_grants", string_schema("principal", "grant_type", "grant_value")
)
FAULT_LABELS = Feed("fault_labels", "reading_id string, is_fault boolean")
FIELD_READINGS = Feed(
    "field_readings",
    "reading_id bigint, "
    + string_schema("meter_id", "read_timestamp", "consumption_kwh", "read_type"),
)
METER_VERDICTS = Feed(
    "meter_verdicts",
    "verdict_id bigint, meter_id string, decided_at timestamp, verdict string",
)
DQ_MANIFESTS = Feed("dq_manifests", "manifest_id bigint, body string")

# These make up the bronze layer.
CORE_FEEDS = (READINGS, READINGS_DRIFT, CUSTOMERS, METERS, TARIFFS, INVOICES, PAYMENTS)

# These serve single jobs, and are landed when they have been delivered.
SIDE_FEEDS = (
    ERASURE_REQUESTS,
    ACCESS_GRANTS,
    FAULT_LABELS,
    FIELD_READINGS,
    METER_VERDICTS,
)
