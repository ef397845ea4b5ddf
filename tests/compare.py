"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from meterlake.queries import sql
from meterlake.sources import feeds

ALL_FEEDS = (
    *feeds.CORE_FEEDS,
    *feeds.SIDE_FEEDS,
    feeds.CUSTOMER_CHANGES,
    feeds.DQ_MANIFESTS,
)


def run_sql(text: str, data_dir: str | Path, **filters: str) -> pa.Table:
    """Run DuckDB SQL over a directory of raw feeds; `filters` maps feed names to SQL predicates."""
    with duckdb.connect() as connection:
        for feed in ALL_FEEDS:
            view_query = f"FROM '{data_dir}/{feed.name}.parquet' WHERE {filters.get(feed.name, 'true')}"
            connection.execute(f"CREATE VIEW {feed.name} AS {view_query}")
        return as_arrow(pa.table(connection.sql(text)))


def as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    """Convert rows to an Arrow table with nullable columns and timezone-naive UTC timestamps."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates, with a 1e-9 tolerance for floats."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = actual[name], expected[name]
        if name in float_columns:
            assert pc.is_null(actual_values).equals(
                pc.is_null(expected_values)
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_values.equals(expected_values):
            mismatch_index = next(
                index
                for index in range(len(actual_values))
                if actual_values[index] != expected_values[index]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} is not {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows, or SQL expressions over them, as sorted tuples with nulls last and timestamps in UTC."""
    table = as_arrow(rows.selectExpr(*columns) if columns else rows)
    records = zip(*(column.to_pylist() for column in table), strict=True)
    return sorted(
        records,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def executed_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def signed_xxh64(text: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode(), seed=42), "big", signed=True
    )


def with_customer_key(
    versions: pa.Table,
    key_column: str = "customer_key",
    start_column: str = "valid_from",
) -> pa.Table:
    """Add a surrogate key hashed from the account ID and start date, or null if the start date is null."""
    pairs = zip(
        versions["account_id"].to_pylist(),
        versions[start_column].to_pylist(),
        strict=True,
    )
    keys = [
        None if start_date is None else signed_xxh64(f"{account_id}|{start_date}")
        for account_id, start_date in pairs
    ]
    return versions.append_column(key_column, pa.array(keys, pa.int64()))


def run_reference_sql(name: str, data_dir: str | Path, **filters: str) -> pa.Table:
    """Run one of the library's reference SQL statements in DuckDB."""
    return run_sql(sql.load_statement(name), data_dir, **filters)
