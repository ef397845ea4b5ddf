"""Tests for column masking and row-level security in published views. All principals are synthetic."""

from contextlib import contextmanager

import pytest

from meterlake.operators.access import region_row_filter
from meterlake.plans.catalog import publish_catalog
from meterlake.queries import governance
from meterlake.sources import tables
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples


@contextmanager
def signed_in(spark, reader):
    """Make `current_user()` return `reader` within the block to simulate a multi-user deployment."""
    user_context = (
        spark._jvm.org.apache.spark.sql.catalyst.CurrentUserContext.CURRENT_USER()
    )
    user_context.set(reader)
    try:
        yield
    finally:
        user_context.remove()


@pytest.fixture(scope="module", autouse=True)
def catalog(shared_lake):
    for _ in range(2):
        publish_catalog(shared_lake, "access_")


def get_visible_rows(reader, query_name, data_dir):
    rows = run_reference_sql(query_name, data_dir)
    return rows.filter(
        [principal == reader for principal in rows["principal"].to_pylist()]
    ).drop_columns("principal")


@pytest.mark.parametrize(
    "view", ["access_governance.masked_customers", "masked_customers"]
)
def test_view_masks_columns_per_reader_without_changing_stored_data(
    spark, odd_dir, view
):
    governance.masked_customers(spark, odd_dir)
    for reader in ("privacy_officer", "analyst_01"):
        expected = get_visible_rows(reader, "masked_customers", odd_dir)
        with signed_in(spark, reader):
            assert_same_rows(spark.table(view).select(expected.column_names), expected)
    assert_same_rows(
        spark.table("access_silver.customers"),
        run_reference_sql("silver_customers", odd_dir),
    )


@pytest.mark.parametrize(
    "reader",
    ["analyst_01", "analyst_02", "analyst_03", "privacy_officer", "x' OR 'a'='a"],
)
def test_row_filter_limits_readers_to_granted_regions(
    spark, shared_lake, odd_dir, reader
):
    totals_sql = """
        SELECT region, count(*) AS meter_days, count(DISTINCT f.account_id) AS account_count,
               sum(total_kwh) AS total_kwh
        FROM access_governance.regional_consumption f LEFT JOIN access_gold.dim_customer USING (customer_key)
        GROUP BY region"""
    expected_df = region_row_filter(
        shared_lake.read(tables.DIM_CUSTOMER),
        shared_lake.read(tables.ACCESS_GRANTS),
        reader,
    )
    with signed_in(spark, reader):
        assert_same_rows(
            spark.sql(totals_sql),
            get_visible_rows(reader, "region_secured_consumption", odd_dir),
        )
        assert_same_rows(
            spark.table("access_governance.regional_customers"), expected_df
        )


def test_every_layer_is_registered_as_a_schema(spark):
    for layer in tables.LAYERS:
        actual = to_sorted_tuples(
            spark.sql(f"SHOW TABLES IN access_{layer}").filter("NOT isTemporary"),
            "tableName",
        )
        assert actual == sorted(
            (table.name,) for table in tables.get_tables_in_layers(layer)
        )
