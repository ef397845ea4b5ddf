"""Definitions of all lakehouse tables.

Tables that contain personal data declare a `subject_key`. Erasure and suppression are driven by these
definitions, so a new table is covered as soon as it is declared here.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterlake.sources import feeds
from meterlake.sources.feeds import Feed

NUM_BUCKETS = 16


@dataclass(frozen=True)
class Table:
    """A Parquet table at `<root>/<layer>/<name>`.

    It can be partitioned by `partition_by`, whose values are never null, or by a hash bucket of
    `bucket_by`. A partition is the smallest unit rewritten when existing rows change.
    """

    layer: str
    name: str
    columns: str
    subject_key: str | None = None
    partition_by: str | None = None
    bucket_by: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.columns)
        }

    @property
    def folder_column(self) -> str | None:
        """The physical partition column, or None if the table is unpartitioned."""
        return "bucket" if self.bucket_by else self.partition_by

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, bucket int" if self.bucket_by else self.columns

    def with_folder_column(self, rows: DataFrame) -> DataFrame:
        return (
            rows.selectExpr(
                "*", f"pmod(hash({self.bucket_by}), {NUM_BUCKETS}) AS bucket"
            )
            if self.bucket_by
            else rows
        )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


ACCOUNT_ID = "account_id"
METER_ID = "meter_id"
STREAM_BATCH = "stream_batch"

_LINEAGE_SCHEMA = "_source_file string, _ingested_at timestamp"
_READING_SCHEMA = "reading_id string, meter_id string, read_timestamp timestamp, consumption_kwh double, read_type string"
_DAILY_TOTALS_SCHEMA = (
    "meter_id string, date date, total_kwh double, reading_count bigint, estimated_count bigint, "
    "implausible_count bigint"
)
_CUSTOMER_SCHEMA = (
    "account_id string, first_name string, last_name string, region string, segment string, "
    "tariff_id string, has_email boolean"
)
_METER_SCHEMA = "meter_id string, account_id string, meter_type string, supply_id string, install_date date"
_INVOICE_SCHEMA = (
    "invoice_id string, account_id string, period_start date, period_end date, total_kwh double, "
    "amount_pence bigint, issued_date date"
)
_LOADED_FILES_SCHEMA = "file_name string, size bigint, modified bigint"
_LEDGER_SCHEMA = (
    "defect string, reading_id string, meter_id string, read_timestamp timestamp"
)


def _define_landing_table(
    layer: str, feed: Feed, subject_key: str | None = None
) -> Table:
    partition_by = "batch_date" if feed.daily else None
    return Table(
        layer,
        feed.name,
        f"{feed.columns}, {_LINEAGE_SCHEMA}",
        subject_key,
        partition_by,
    )


def _define_streaming_table(
    name: str, columns: str, subject_key: str, partition_by: str
) -> Table:
    return Table(
        "live", name, f"{columns}, {STREAM_BATCH} bigint", subject_key, partition_by
    )


# Bronze: raw source data with lineage columns.
BRONZE_READINGS = _define_landing_table("bronze", feeds.READINGS, METER_ID)
BRONZE_READINGS_DRIFT = _define_landing_table("bronze", feeds.READINGS_DRIFT, METER_ID)
BRONZE_CUSTOMERS = _define_landing_table("bronze", feeds.CUSTOMERS, ACCOUNT_ID)
BRONZE_METERS = _define_landing_table("bronze", feeds.METERS, ACCOUNT_ID)
BRONZE_TARIFFS = _define_landing_table("bronze", feeds.TARIFFS)
BRONZE_INVOICES = _define_landing_table("bronze", feeds.INVOICES, ACCOUNT_ID)
BRONZE_PAYMENTS = _define_landing_table("bronze", feeds.PAYMENTS, ACCOUNT_ID)

# Silver: typed, deduplicated and validated. Readings are partitioned by consumption `date`, falling
# back to the batch date if the timestamp cannot be parsed.
READINGS = Table(
    "silver",
    "readings",
    f"{_READING_SCHEMA}, is_estimated boolean, is_implausible boolean, date date",
    METER_ID,
    "date",
)
QUARANTINE = Table(
    "silver",
    "readings_quarantine",
    f"{_READING_SCHEMA}, reject_reason string, date date",
    METER_ID,
    "date",
)
CUSTOMERS = Table(
    "silver",
    "customers",
    "account_id string, first_name string, last_name string, email string, postcode string, "
    "region string, tariff_id string, segment string, signup_date date, has_email boolean",
    ACCOUNT_ID,
)
METERS = Table("silver", "meters", f"{_METER_SCHEMA}, base_load_kw double", ACCOUNT_ID)
TARIFFS = Table(
    "silver",
    "tariffs",
    "tariff_id string, tariff_name string, tariff_type string, unit_rate_pence double, "
    "standing_charge_pence_per_day double",
)
INVOICES = Table("silver", "invoices", f"{_INVOICE_SCHEMA}, status string", ACCOUNT_ID)
PAYMENTS = Table(
    "silver",
    "payments",
    "payment_id string, invoice_id string, account_id string, amount_pence bigint, paid_date date, "
    "method string",
    ACCOUNT_ID,
)

# Gold: the star schema. The customer dimension is stored either as a snapshot or with SCD Type 2 history.
DIM_DATE = Table(
    "gold",
    "dim_date",
    "date date, date_key int, year int, month int, month_name string, day int, day_of_week string, "
    "is_weekend boolean",
)
DIM_METER = Table("gold", "dim_meter", f"{_METER_SCHEMA}, meter_key bigint", ACCOUNT_ID)
DIM_TARIFF = Table("gold", "dim_tariff", f"{TARIFFS.columns}, tariff_key bigint")
DIM_CUSTOMER_SNAPSHOT = Table(
    "gold", "dim_customer", f"{_CUSTOMER_SCHEMA}, signup_date date", ACCOUNT_ID
)
DIM_CUSTOMER = Table(
    "gold",
    "dim_customer",
    f"{_CUSTOMER_SCHEMA}, valid_from date, valid_to date, is_current boolean, customer_key bigint",
    ACCOUNT_ID,
    bucket_by=ACCOUNT_ID,
)
FACT_CONSUMPTION = Table(
    "gold",
    "fact_consumption",
    f"{_DAILY_TOTALS_SCHEMA}, account_id string, date_key int, customer_key bigint",
    ACCOUNT_ID,
    partition_by="date",
)
FACT_BILLING = Table(
    "gold",
    "fact_billing",
    "invoice_id string, account_id string, date_key int, period_start date, period_end date, "
    "total_kwh double, amount_pence bigint, status string",
    ACCOUNT_ID,
)

# Control: load tracking, plus inputs outside the medallion layers. Each load records one row per
# delivery and reading date in that delivery.
LOAD_LOG = Table(
    "control",
    "load_log",
    "run bigint, source string, layer string, finished_at timestamp",
)
LOADED_DELIVERIES = Table(
    "control",
    "loaded_deliveries",
    "feed string, batch_date date, date date, row_count bigint, meter_rows bigint",
)
LOADED_READING_FILES = Table("control", "readings_files", _LOADED_FILES_SCHEMA)
LOADED_DRIFT_FILES = Table("control", "readings_drift_files", _LOADED_FILES_SCHEMA)
LOADED_FILES_BY_FEED = {
    feeds.READINGS: LOADED_READING_FILES,
    feeds.READINGS_DRIFT: LOADED_DRIFT_FILES,
}
CHANGE_LOG = Table(
    "control", "customer_changes", feeds.CUSTOMER_CHANGES.columns, ACCOUNT_ID
)
DQ_MANIFESTS = Table("control", "dq_manifests", feeds.DQ_MANIFESTS.columns)
FAULT_LABELS = _define_landing_table("control", feeds.FAULT_LABELS)
FIELD_READINGS = _define_landing_table("control", feeds.FIELD_READINGS, METER_ID)
METER_VERDICTS = _define_landing_table("control", feeds.METER_VERDICTS, METER_ID)

# Results of the last replay, merge and restatement that changed data. Stored as tables so erasure covers them.
ADOPTED_READINGS = Table(
    "control", "adopted_readings", f"{_READING_SCHEMA}, outcome string", METER_ID
)
VERSION_CHANGES = Table(
    "control", "version_changes", f"{DIM_CUSTOMER.columns}, action string", ACCOUNT_ID
)
RESTATED_FACTS = Table(
    "control",
    "restated_facts",
    f"{FACT_CONSUMPTION.columns}, old_customer_key bigint",
    ACCOUNT_ID,
)

# Governance. Requests and keys intentionally retain erased subjects' IDs to suppress them in later loads.
ACCESS_GRANTS = _define_landing_table("governance", feeds.ACCESS_GRANTS)
ERASURE_REQUESTS = _define_landing_table("governance", feeds.ERASURE_REQUESTS)
ERASURE_KEYS = Table(
    "governance",
    "erasure_keys",
    "account_id string, meter_id string, request_count bigint, first_requested_at timestamp, "
    "is_customer boolean",
)
ERASURE_AUDIT = Table(
    "governance",
    "erasure_audit",
    "erasure_id string, layer string, table_name string, rows_before bigint, rows_removed bigint, "
    "rows_after bigint",
    partition_by="erasure_id",
)
ERASURE_FINDINGS = Table(
    "governance",
    "erasure_findings",
    "layer string, table_name string, file_path string, subject_rows bigint",
)

# Billing.
ISSUED_INVOICES = Table("billing", "issued_invoices", _INVOICE_SCHEMA, ACCOUNT_ID)
BILLING_ERRORS = Table(
    "billing",
    "unpriced_usage",
    "account_id string, month date, total_kwh double, tariff_id string, problem string",
    ACCOUNT_ID,
)
UNMATCHED_PAYMENTS = Table(
    "billing", "unmatched_payments", PAYMENTS.columns, ACCOUNT_ID
)

# Insights: aggregates and model output.
DAILY_CONSUMPTION = Table(
    "insights", "daily_consumption", _DAILY_TOTALS_SCHEMA, METER_ID, "date"
)
METER_SKETCHES = Table(
    "insights", "meter_sketches", "date date, row_count bigint, sketch binary"
)
METER_FORECASTS = Table(
    "insights",
    "meter_forecasts",
    "meter_id string, date date, forecast_kwh double, baseline_kwh double, actual_kwh double",
    METER_ID,
)
REGIONAL_FORECASTS = Table(
    "insights",
    "regional_forecasts",
    "region string, slot_start timestamp, forecast_kwh double, baseline_kwh double, actual_kwh double",
)
LOAD_SHAPES = Table(
    "insights",
    "load_shapes",
    "cluster int, meter_count bigint, mean_shape array<double>",
)
SUSPECT_METERS = Table(
    "insights",
    "suspect_meters",
    "suspicion_rank bigint, meter_id string, account_id string, reading_count bigint, score double, "
    "main_signal string, signal_value double, peer_value double",
    METER_ID,
)

# Drill: readings with injected defects, plus the ground truth, for testing data quality rules.
SAMPLED_READINGS = Table("drill", "sampled_readings", _READING_SCHEMA, METER_ID)
DAMAGED_READINGS = Table("drill", "damaged_readings", _READING_SCHEMA, METER_ID)
GAP_LEDGER = Table(
    "drill",
    "gap_ledger",
    "reading_id string, meter_id string, read_timestamp timestamp, is_dropped boolean",
    METER_ID,
)
DEFECT_LEDGER = Table("drill", "defect_ledger", _LEDGER_SCHEMA, METER_ID)
MISSED_DEFECTS = Table("drill", "missed_defects", _LEDGER_SCHEMA, METER_ID)

# Live: tables maintained by the streaming jobs. Appended rows include their micro-batch ID.
_ARRIVED_READING_SCHEMA = f"{_READING_SCHEMA}, batch_date date"
LIVE_BRONZE_READINGS = _define_streaming_table(
    "bronze_readings", BRONZE_READINGS.columns, METER_ID, "batch_date"
)
LIVE_UNIQUE_READINGS = _define_streaming_table(
    "unique_readings", f"{_READING_SCHEMA}, date date", METER_ID, "date"
)
LIVE_SKIPPED_READINGS = _define_streaming_table(
    "set_aside_readings", _ARRIVED_READING_SCHEMA, METER_ID, "batch_date"
)
LIVE_ACCEPTED = _define_streaming_table(
    "accepted_readings", _ARRIVED_READING_SCHEMA, METER_ID, "batch_date"
)
LIVE_QUARANTINE = _define_streaming_table(
    "quarantine",
    f"{_ARRIVED_READING_SCHEMA}, reject_reason string",
    METER_ID,
    "batch_date",
)
LIVE_INVOICES = _define_streaming_table(
    "invoices",
    "invoice_id string, account_id string, amount_pence bigint, issued_date date",
    ACCOUNT_ID,
    "issued_date",
)
LIVE_PAYMENTS = _define_streaming_table(
    "payments",
    "payment_id string, invoice_id string, account_id string, amount_pence bigint, paid_date date",
    ACCOUNT_ID,
    "paid_date",
)
LIVE_MATCHES = _define_streaming_table(
    "payment_matches",
    "payment_id string, invoice_id string, account_id string, invoice_pence bigint, paid_pence bigint, "
    "days_to_pay int, paid_date date",
    ACCOUNT_ID,
    "paid_date",
)
METER_STATUS = Table(
    "live",
    "meter_status",
    "meter_id string, first_timestamp timestamp, last_timestamp timestamp, last_reading_id string, "
    "last_kwh double, is_silent boolean",
    METER_ID,
    bucket_by=METER_ID,
)

ALL_TABLES = tuple(
    value
    for value in list(globals().values())
    if isinstance(value, Table) and value != DIM_CUSTOMER_SNAPSHOT
)

LAYERS = ("bronze", "silver", "gold")


def get_tables_in_layers(*layers: str) -> list[Table]:
    """Return the tables declared in the given layers."""
    return [table for table in ALL_TABLES if table.layer in layers]


def landing_table(feed: Feed) -> Table:
    """Return the table that stores a feed's raw rows."""
    return next(
        table
        for table in get_tables_in_layers("bronze", "control", "governance")
        if table.name == feed.name
    )


def get_stream_commit_table(stream_name: str) -> Table:
    """Return a stream's commit log table, which has one partition per committed micro-batch."""
    return Table(
        "control",
        f"{stream_name}_batches",
        "applied_at timestamp, batch string",
        partition_by="batch",
    )
