"""Helpers for creating, combining and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. `fill_missing` fills missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows, e.g. categories a report must show even without data."""
    # Use named parameters because Spark 4.1 binds long lists of positional parameters out of order.
    row_params = [
        {f"cell_{r}_{c}": value for c, value in enumerate(row)}
        for r, row in enumerate(rows)
    ]
    values_sql = ", ".join(
        f"({', '.join(f':{name}' for name in row)})" for row in row_params
    )
    params = {name: value for row in row_params for name, value in row.items()}
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS labels({', '.join(columns)})", params
    )


def first_matching_rule(
    rules: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Build a CASE expression that returns the name of the first rule whose SQL condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return expr(f"CASE {branches} ELSE {fallback} END")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str | Column], **measures: str
) -> DataFrame:
    """Group by `keys` and compute SQL aggregates, each aliased to its keyword."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def collect_distinct_dates(rows: DataFrame, column: str = "date") -> list[date]:
    """Collect the sorted distinct dates of a non-null column. At most one row per day reaches the driver."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
