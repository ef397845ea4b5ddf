"""SQL catalog for the lakehouse: one schema per layer, plus views with per-user column masking and row filters.

The views protect data only if users are denied access to the underlying tables and files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterlake.functions.masks import register_mask_functions
from meterlake.operators.access import (
    CURRENT_READER,
    masked_customers_sql,
    regional_facts_sql,
    regional_rows_sql,
)
from meterlake.sources import tables
from meterlake.sources.lakehouse import Lakehouse


def register_tables(lake: Lakehouse, prefix: str = "") -> None:
    """Register the stored tables in the catalog as `<prefix><layer>.<name>`. Rerun this after each load."""
    spark = lake.spark
    for table in lake.layer_tables():
        table_name = f"{prefix}{table}"
        partition_column = table.partition_by
        # Recursive file lookup prevents bucket directories from being inferred as a partition column.
        layout_clause = (
            f"PARTITIONED BY ({partition_column})"
            if partition_column
            else "OPTIONS (recursiveFileLookup true)"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{table.layer}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.columns}) USING parquet {layout_clause} LOCATION :location",
            {"location": lake.folders.qualified(lake.path(table))},
        )
        if partition_column:
            spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(table_name)


def publish_masked_customers(
    spark: SparkSession,
    customers_table: str,
    grants_table: str,
    schema: str | None = None,
) -> None:
    """Publish the mask functions and the `masked_customers` view over the given customer and grant tables.

    They are created in `schema`, or as session-scoped temporary objects if no schema is given.
    """
    register_mask_functions(spark, schema)
    query = masked_customers_sql(
        customers_table, grants_table, CURRENT_READER, f"{schema}." if schema else ""
    )
    _create_view(spark, schema, "masked_customers", query)


def publish_regional_views(
    spark: SparkSession,
    dim_customer_table: str,
    fact_table: str,
    grants_table: str,
    schema: str | None = None,
) -> None:
    """Publish `regional_customers` and `regional_consumption`, which show a reader's regions only."""
    customers_view = _create_view(
        spark,
        schema,
        "regional_customers",
        regional_rows_sql(dim_customer_table, grants_table, CURRENT_READER),
    )
    _create_view(
        spark,
        schema,
        "regional_consumption",
        regional_facts_sql(fact_table, customers_view),
    )


def publish_catalog(lake: Lakehouse, prefix: str = "") -> None:
    """Register a lakehouse's tables in the catalog and publish all three views in `<prefix>governance`."""
    register_tables(lake, prefix)
    schema = f"{prefix}governance"
    grants_table = f"{prefix}{tables.ACCESS_GRANTS}"
    publish_masked_customers(
        lake.spark, f"{prefix}{tables.CUSTOMERS}", grants_table, schema
    )
    dim_customer_table = f"{prefix}{tables.DIM_CUSTOMER}"
    fact_table = f"{prefix}{tables.FACT_CONSUMPTION}"
    publish_regional_views(
        lake.spark, dim_customer_table, fact_table, grants_table, schema
    )


def _create_view(spark: SparkSession, schema: str | None, name: str, query: str) -> str:
    view_type, full_name = (
        ("VIEW", f"{schema}.{name}") if schema else ("TEMPORARY VIEW", name)
    )
    spark.sql(f"CREATE OR REPLACE {view_type} {full_name} AS {query}")
    return full_name
