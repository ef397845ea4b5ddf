"""Reconciliation checks and data quality reports for the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.operators import duplicates, integrity, profiling, quality, star
from meterlake.operators.frames import union_all
from meterlake.operators.gaps import find_gaps
from meterlake.periods import WINDOW_END, WINDOW_START
from meterlake.sources import feeds, manifests

# Foreign keys between feeds, as (child feed, join key, parent feed).
_FOREIGN_KEYS = (
    (feeds.READINGS, "meter_id", feeds.METERS),
    (feeds.READINGS_DRIFT, "meter_id", feeds.METERS),
    (feeds.METERS, "account_id", feeds.CUSTOMERS),
    (feeds.INVOICES, "account_id", feeds.CUSTOMERS),
    (feeds.PAYMENTS, "account_id", feeds.CUSTOMERS),
    (feeds.CUSTOMERS, "tariff_id", feeds.TARIFFS),
    (feeds.PAYMENTS, "invoice_id", feeds.INVOICES),
)

# Columns whose values should come from a small set of codes.
_CATEGORICAL_COLUMNS = (
    (feeds.READINGS, "read_type"),
    (feeds.READINGS_DRIFT, "read_type"),
    (feeds.READINGS_DRIFT, "source_system"),
    (feeds.METERS, "meter_type"),
    (feeds.CUSTOMERS, "segment"),
    (feeds.INVOICES, "status"),
    (feeds.PAYMENTS, "method"),
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each of the seven core feeds."""
    dataset = open_dataset(spark, data_dir)
    return profiling.row_counts(
        {feed.name: dataset.raw(feed) for feed in feeds.CORE_FEEDS}
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of each categorical column, to help detect new or misspelt codes."""
    dataset = open_dataset(spark, data_dir)
    return union_all(
        profiling.value_counts(dataset.raw(feed), column).selectExpr(
            f"'{feed.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS value",
            "row_count",
        )
        for feed, column in _CATEGORICAL_COLUMNS
    )


def reconcile_row_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw reading counts against the duplicate, clean and quarantined counts."""
    dataset = open_dataset(spark, data_dir)
    main_df = dataset.raw(feeds.READINGS)
    drift_df = dataset.raw(feeds.READINGS_DRIFT)
    return quality.reconcile_row_flow(
        main_df, drift_df, dataset.conformed, dataset.cleaning_counts
    )


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per defect declared in the manifests."""
    return manifests.parse_manifest_entries(
        open_dataset(spark, data_dir).raw(feeds.DQ_MANIFESTS)
    )


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quarantined reading counts against the counts declared in the manifests."""
    return quality.reconcile_manifest(
        open_dataset(spark, data_dir).reason_counts, manifest_entries(spark, data_dir)
    )


def defect_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = WINDOW_START,
    last_day: date = WINDOW_END,
) -> DataFrame:
    """Compare detected and declared counts for all eleven defect types."""
    dataset = open_dataset(spark, data_dir)
    customers_df = dataset.raw(feeds.CUSTOMERS)
    entries_df = manifest_entries(spark, data_dir)
    return quality.build_defect_scorecard(
        dataset.conformed, dataset.meters, customers_df, entries_df, first_day, last_day
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated (meter, timestamp) keys and the rows that deduplication removes."""
    return duplicates.count_duplicates(open_dataset(spark, data_dir).conformed)


def explain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each duplicated (meter, timestamp) key into exact duplicates and conflicting readings."""
    return duplicates.classify_duplicates(open_dataset(spark, data_dir).conformed)


def reading_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = WINDOW_START,
    last_day: date = WINDOW_END,
) -> DataFrame:
    """Find runs of consecutive half-hour intervals in which a registered meter has no readings."""
    dataset = open_dataset(spark, data_dir)
    return find_gaps(dataset.conformed, dataset.meters, first_day, last_day)


def late_readings(
    spark: SparkSession, data_dir: str, *, first_day: date = WINDOW_START
) -> DataFrame:
    """Find readings timestamped before their delivery date, and flag key collisions with other readings."""
    return quality.find_late_arrivals(
        open_dataset(spark, data_dir).conformed, first_day
    )


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily delivery's volume and quality metrics with the preceding week."""
    return quality.compute_delivery_metrics(open_dataset(spark, data_dir).conformed)


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each foreign key between feeds for null and unmatched values."""
    dataset = open_dataset(spark, data_dir)
    return union_all(
        quality.audit_foreign_key(
            dataset.raw(child), dataset.raw(parent), join_key
        ).selectExpr(
            f"'{child.name}' AS child_table", f"'{join_key}' AS child_column", "*"
        )
        for child, join_key, parent in _FOREIGN_KEYS
    )


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per normalised region and report the raw spellings that map to it."""
    return quality.summarise_region_spellings(
        open_dataset(spark, data_dir).raw(feeds.CUSTOMERS)
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each string column in the CSV feeds, count the values that parse as each type and infer a common type."""
    dataset = open_dataset(spark, data_dir)
    csv_feeds = (feed for feed in feeds.CORE_FEEDS if feed.file_format == "csv")
    return profiling.by_table(
        {
            feed.name: profiling.infer_column_types(dataset.raw(feed))
            for feed in csv_feeds
        }
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for orphaned facts, invalid customer histories and surrogate key collisions."""
    dataset = open_dataset(spark, data_dir)
    return integrity.check_star_integrity(
        dataset.fact_consumption,
        dataset.fact_billing,
        dataset.customer_versions,
        star.dim_meter(dataset.meters),
        dataset.tariffs,
    )
