"""Compare every query that can be expressed in SQL with its reference SQL, row by row."""

import pyarrow as pa
import pytest

from meterlake import queries
from meterlake.queries import consumption, layers, sql
from tests.compare import (
    as_arrow,
    assert_same_rows,
    signed_xxh64,
    run_reference_sql,
    with_customer_key,
)

QUERIES = queries.get_query_registry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.mark.parametrize(
    "name",
    ["consumption_subtotals", "monthly_invoices", "reconcile_row_flow", "aged_debt"],
)
def test_query_matches_sql_on_loaded_lakehouse(spark, shared_lake, odd_dir, name):
    assert_same_rows(
        QUERIES[name](spark, shared_lake.root), run_reference_sql(name, odd_dir)
    )


def test_regions_are_sorted_by_consumption_descending(spark, small_dir):
    totals = [
        row.total_kwh
        for row in consumption.consumption_by_region(spark, small_dir).collect()
    ]
    assert len(totals) > 2
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize(
    ("query", "statement", "subject"),
    [
        (layers.dim_meter, "silver_meters", "meter"),
        (layers.dim_tariff, "silver_tariffs", "tariff"),
    ],
)
def test_surrogate_keys_hash_the_natural_key(spark, odd_dir, query, statement, subject):
    actual = as_arrow(query(spark, odd_dir))
    expected = run_reference_sql(statement, odd_dir)
    surrogate_keys = pa.array(
        [
            signed_xxh64(natural_key)
            for natural_key in expected[f"{subject}_id"].to_pylist()
        ]
    )
    assert_same_rows(
        actual,
        expected.append_column(f"{subject}_key", surrogate_keys).select(
            actual.column_names
        ),
    )


def test_dim_customer_history_matches_sql(harsh_spark, odd_dir):
    versions = with_customer_key(run_reference_sql("customer_versions", odd_dir))
    valid_to_index = versions.column_names.index("valid_to")
    versions = versions.set_column(
        valid_to_index, "valid_to", versions["valid_to"].cast(pa.string())
    )
    assert_same_rows(layers.dim_customer_history(harsh_spark, odd_dir), versions)


def test_fact_consumption_matches_sql(harsh_spark, odd_dir):
    actual = as_arrow(layers.fact_consumption(harsh_spark, odd_dir))
    expected = with_customer_key(run_reference_sql("meter_days", odd_dir))
    date_keys = pa.array(
        [int(f"{day:%Y%m%d}") for day in expected["date"].to_pylist()], pa.int32()
    )
    assert 0 < actual["customer_key"].null_count < actual.num_rows
    assert_same_rows(
        actual,
        expected.append_column("date_key", date_keys).select(actual.column_names),
    )
