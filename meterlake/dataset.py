"""Access to the supplier's data at each processing stage, either stored or computed on demand."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import conform, quality, star, validation
from meterlake.operators.cleaning import deduplicate_by_day, with_partition_date
from meterlake.operators.consumption import enrich_meter_days
from meterlake.operators.frames import aggregate_by
from meterlake.periods import HISTORY_START
from meterlake.session import materialize_bulk
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import LINEAGE_COLUMNS
from meterlake.sources.feeds import Feed
from meterlake.sources.lakehouse import Lakehouse


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open a loaded lakehouse, or a folder containing each raw feed as `<feed>.parquet`."""
    lake = Lakehouse(spark, folder)
    return (
        StoredDataset(lake)
        if lake.exists(tables.BRONZE_READINGS)
        else Dataset(spark, folder)
    )


class Dataset:
    """A dataset backed by raw Parquet feeds. Derived tables are lazy query plans and are not persisted."""

    def __init__(
        self, spark: SparkSession, folder: str, history_start: date = HISTORY_START
    ):
        self.spark = spark
        self.folder = folder
        self.history_start = history_start

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows."""
        return self.spark.read.schema(feed.columns).parquet(
            f"{self.folder}/{feed.name}.parquet"
        )

    @cached_property
    def conformed(self) -> DataFrame:
        """Typed readings from both feeds, before deduplication and validation."""
        return conform.conform_readings(
            self.raw(feeds.READINGS), self.raw(feeds.READINGS_DRIFT)
        )

    @cached_property
    def sound_readings(self) -> DataFrame:
        """Clean readings that may still include unregistered meters; join to `meters` to exclude them."""
        return validation.sound_readings(self.conformed)

    @cached_property
    def clean_readings(self) -> DataFrame:
        return validation.filter_to_registered_meters(
            self.sound_readings, self.raw(feeds.METERS)
        )

    def clean_readings_by_day(self) -> DataFrame:
        """Return `clean_readings` clustered by day for writing. A pre-scan avoids all but one shuffle."""
        dated_df = with_partition_date(self.conformed).drop("batch_date", "feed")
        validate = validation.validator(dated_df, self.raw(feeds.METERS))
        return validation.accepted_readings(
            deduplicate_by_day(validate(dated_df))
        ).drop("date")

    def stored_clean_readings(self) -> DataFrame:
        """Materialise `clean_readings_by_day` for jobs that read it multiple times."""
        return materialize_bulk(self.clean_readings_by_day(), "clean-readings")

    @cached_property
    def reason_counts(self) -> DataFrame:
        """The `row_count` of deduplicated readings per `reject_reason`."""
        return validation.count_outcomes(self.conformed, self.raw(feeds.METERS))

    @cached_property
    def cleaning_counts(self) -> DataFrame:
        """Counts of removed duplicates, clean readings and quarantined readings."""
        return quality.cleaning_counts(self.reason_counts)

    @cached_property
    def daily_totals(self) -> DataFrame:
        """`sound_readings` aggregated by meter and day; join to `meters` to exclude unregistered meters."""
        return star.aggregate_daily_consumption(self.sound_readings)

    @cached_property
    def meter_days(self) -> DataFrame:
        """Clean daily totals enriched with the account, meter type and region as of that day."""
        return enrich_meter_days(self.daily_totals, self.meters, self.customer_versions)

    @cached_property
    def customers(self) -> DataFrame:
        return conform.standardise_customers(self.raw(feeds.CUSTOMERS))

    @cached_property
    def meters(self) -> DataFrame:
        return conform.standardise_meters(self.raw(feeds.METERS))

    @cached_property
    def tariffs(self) -> DataFrame:
        return conform.standardise_tariffs(self.raw(feeds.TARIFFS))

    @cached_property
    def invoices(self) -> DataFrame:
        return conform.standardise_invoices(self.raw(feeds.INVOICES))

    @cached_property
    def payments(self) -> DataFrame:
        return conform.standardise_payments(self.raw(feeds.PAYMENTS))

    @cached_property
    def customer_versions(self) -> DataFrame:
        return star.dim_customer(
            self.customers, self.raw(feeds.CUSTOMER_CHANGES), self.history_start
        )

    @cached_property
    def fact_consumption(self) -> DataFrame:
        return star.fact_consumption(
            self.daily_totals, self.meters, self.customer_versions
        )

    @cached_property
    def fact_billing(self) -> DataFrame:
        return star.fact_billing(self.invoices)


def _table_property(table: tables.Table, *drop_columns: str) -> property:
    return property(lambda self: self.lake.read(table).drop(*drop_columns))


class StoredDataset(Dataset):
    """A dataset backed by a lakehouse. Stored tables replace the lazy plans and are reread on each access."""

    def __init__(self, lake: Lakehouse):
        super().__init__(lake.spark, lake.root)
        self.lake = lake

    def raw(self, feed: Feed) -> DataFrame:
        return self.lake.read(tables.landing_table(feed)).drop(*LINEAGE_COLUMNS)

    def clean_readings_by_day(self) -> DataFrame:
        return self.clean_readings

    def stored_clean_readings(self) -> DataFrame:
        return self.clean_readings

    @property
    def reason_counts(self) -> DataFrame:
        return aggregate_by(self.quarantine, ["reject_reason"], row_count="count(*)")

    @property
    def cleaning_counts(self) -> DataFrame:
        return quality.get_stored_cleaning_counts(
            self.conformed, self.clean_readings, self.quarantine
        )

    sound_readings = _table_property(tables.READINGS, "date")
    clean_readings = _table_property(tables.READINGS, "date")
    quarantine = _table_property(tables.QUARANTINE, "date")
    daily_totals = _table_property(
        tables.FACT_CONSUMPTION, "account_id", "date_key", "customer_key"
    )
    customers = _table_property(tables.CUSTOMERS)
    meters = _table_property(tables.METERS)
    tariffs = _table_property(tables.TARIFFS)
    invoices = _table_property(tables.INVOICES)
    payments = _table_property(tables.PAYMENTS)
    customer_versions = _table_property(tables.DIM_CUSTOMER)
    fact_consumption = _table_property(tables.FACT_CONSUMPTION)
    fact_billing = _table_property(tables.FACT_BILLING)
