"""The dimensions and facts of the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.functions.hashing import surrogate_key
from meterlake.functions.times import date_key, is_weekend, utc_day
from meterlake.operators.conform import standardise_changes
from meterlake.operators.frames import aggregate_by
from meterlake.operators.history import apply_scd2_changes, initialize_scd2
from meterlake.operators.joins import point_in_time_join

# Contact details are deliberately excluded because every analyst can read the star schema.
CUSTOMER_COLUMNS = (
    "account_id",
    "first_name",
    "last_name",
    "region",
    "segment",
    "tariff_id",
    "has_email",
)

# A change to any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_COLUMNS = ("region", "segment", "tariff_id")


def dim_date(dates: DataFrame, start: date, end: date) -> DataFrame:
    """Build one row per day from `start` to `end`, extending the range to cover every `date` in `dates`."""
    date_range_expr = f"sequence(least(min(date), DATE '{start}'), greatest(max(date), DATE '{end}')) AS span"
    calendar = dates.selectExpr(date_range_expr).selectExpr("explode(span) AS date")
    return calendar.withColumns(
        {"date_key": date_key("date"), "is_weekend": is_weekend("date")}
    ).selectExpr(
        "date",
        "date_key",
        "year(date) AS year",
        "month(date) AS month",
        "date_format(date, 'MMMM') AS month_name",
        "day(date) AS day",
        "date_format(date, 'EEEE') AS day_of_week",
        "is_weekend",
    )


def get_fact_dates(consumption: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the consumption dates and invoice issue dates that the date dimension must cover."""
    return consumption.select("date").union(invoices.select("issued_date"))


def dim_meter(meters: DataFrame) -> DataFrame:
    """Build the meter dimension from the meter register, adding a surrogate key."""
    attributes = meters.selectExpr(
        "meter_id", "account_id", "meter_type", "supply_id", "install_date"
    )
    return attributes.withColumn("meter_key", surrogate_key("meter_id"))


def dim_tariff(tariffs: DataFrame) -> DataFrame:
    """Build the tariff dimension by adding a surrogate key."""
    return tariffs.withColumn("tariff_key", surrogate_key("tariff_id"))


def build_dim_customer_snapshot(customers: DataFrame) -> DataFrame:
    """Build the customer dimension without history, with one row per account."""
    return customers.selectExpr(*CUSTOMER_COLUMNS, "signup_date")


def dim_customer(
    customers: DataFrame, changes: DataFrame | None, start: date
) -> DataFrame:
    """Build the SCD Type 2 customer dimension from `start` onwards, given the full change history."""
    accounts = customers.selectExpr(*CUSTOMER_COLUMNS)
    if changes is None:
        versions = initialize_scd2(accounts, start)
    else:
        versions = apply_scd2_changes(
            accounts, standardise_changes(changes), "account_id", TRACKED_COLUMNS, start
        )
    return versions.withColumn(
        "customer_key", surrogate_key("account_id", "valid_from")
    )


def aggregate_daily_consumption(readings: DataFrame) -> DataFrame:
    """Aggregate consumption and reading counts per meter and UTC day. Totals include flagged readings."""
    return aggregate_by(
        readings,
        ["meter_id", utc_day("read_timestamp").alias("date")],
        total_kwh="sum(consumption_kwh)",
        reading_count="count(*)",
        estimated_count="count_if(is_estimated)",
        implausible_count="count_if(is_implausible)",
    )


def join_meters(totals: DataFrame, meters: DataFrame, *columns: str) -> DataFrame:
    """Filter `totals` to registered meters, adding the given columns from `meters`.

    Totals have at most a few rows per meter, so a plain join cannot be skewed.
    """
    return totals.join(
        meters.selectExpr("meter_id", *columns),
        "meter_id",
        "inner" if columns else "semi",
    )


def join_customer_versions(
    df: DataFrame, dim_customer: DataFrame, *columns: str
) -> DataFrame:
    """Add customer columns with a point-in-time join on `account_id`, as of each row's `date`."""
    return point_in_time_join(
        df, dim_customer, "account_id", "date", columns, spread="meter_id, date"
    )


def fact_consumption(
    daily_totals: DataFrame, meters: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build daily meter facts, keyed to the date dimension and the customer version valid on that date."""
    facts = join_meters(daily_totals, meters, "account_id").withColumn(
        "date_key", date_key("date")
    )
    return join_customer_versions(facts, dim_customer, "customer_key")


def rekey_facts(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Look up `customer_key` again, keeping the previous value as `old_customer_key`."""
    renamed = facts.withColumnRenamed("customer_key", "old_customer_key")
    rekeyed = join_customer_versions(renamed, dim_customer, "customer_key")
    return rekeyed.withColumn(
        "is_restated", expr("NOT customer_key <=> old_customer_key")
    )


def describe_restatement(
    restated: DataFrame, old_dim_customer: DataFrame, new_dim_customer: DataFrame
) -> DataFrame:
    """Return the restated facts with their old and new customer key and region."""
    restated = join_customer_versions(
        restated, old_dim_customer, "region AS old_region"
    )
    return join_customer_versions(
        restated, new_dim_customer, "region AS new_region"
    ).selectExpr(
        "meter_id",
        "date",
        "account_id",
        "total_kwh",
        "old_customer_key",
        "customer_key AS new_customer_key",
        "old_region",
        "new_region",
    )


def fact_billing(invoices: DataFrame) -> DataFrame:
    """Build one fact row per invoice, keyed to the date dimension by issue date."""
    return invoices.withColumn("date_key", date_key("issued_date")).selectExpr(
        "invoice_id",
        "account_id",
        "date_key",
        "period_start",
        "period_end",
        "total_kwh",
        "amount_pence",
        "status",
    )
