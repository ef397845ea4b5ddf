"""Data governance queries: column masking, row-level security and erasure subject lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.operators.access import masked_view, expand_by_principal
from meterlake.operators.consumption import regional_totals
from meterlake.operators.profiling import by_table
from meterlake.plans.catalog import publish_masked_customers, publish_regional_views
from meterlake.plans.erasure import store_subject_keys
from meterlake.queries.output import get_output_lakehouse
from meterlake.sources import feeds


def _register_temp_views(**dfs: DataFrame) -> list[str]:
    """Register DataFrames as temp views for the published views to reference, and return the view names."""
    for name, df in dfs.items():
        df.createOrReplaceTempView(f"meterlake_{name}")
    return [f"meterlake_{name}" for name in dfs]


def masked_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    readers: tuple[str, ...] = ("privacy_officer", "analyst_01"),
) -> DataFrame:
    """Publish the session-scoped masking view and return the customers as masked for each principal in `readers`."""
    dataset = open_dataset(spark, data_dir)
    grants_df = dataset.raw(feeds.ACCESS_GRANTS)
    publish_masked_customers(
        spark, *_register_temp_views(customers=dataset.customers, grants=grants_df)
    )
    masked_df = by_table(
        {
            principal: masked_view(dataset.customers, grants_df, principal)
            for principal in readers
        },
        "principal",
    )
    return masked_df.selectExpr(
        "principal", "account_id", "email", "postcode", "region"
    )


def region_secured_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the session-scoped regional views and return the consumption totals visible to each principal."""
    dataset = open_dataset(spark, data_dir)
    grants_df = dataset.raw(feeds.ACCESS_GRANTS)
    view_names = _register_temp_views(
        versions=dataset.customer_versions,
        facts=dataset.fact_consumption,
        grants=grants_df,
    )
    publish_regional_views(spark, *view_names)
    totals_df = regional_totals(dataset.meter_days).selectExpr(
        "region", "meter_days", "account_count", "total_kwh"
    )
    return expand_by_principal(totals_df, grants_df)


def erasure_subject_keys(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Resolve erasure requests to account and meter keys, and write the keys before anything is deleted."""
    dataset = open_dataset(spark, data_dir)
    requests_df = dataset.raw(feeds.ERASURE_REQUESTS)
    return store_subject_keys(
        get_output_lakehouse(spark, target),
        requests_df,
        dataset.customers,
        dataset.meters,
    )
