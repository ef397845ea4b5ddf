"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from meterlake.sizes import can_broadcast

# Salt buckets per join key; must be powers of two. Readings outnumber their lookup rows about 100:1,
# so replicating the lookup table is cheap. Replication is costly when the tables are of similar size.
HIGH_SALT_FACTOR = 16
LOW_SALT_FACTOR = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread: str | None,
    how: str = "left",
    where: str = "true",
    lanes: int = HIGH_SALT_FACTOR,
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_key` and the SQL condition `where` (left, inner, semi or anti).

    A small lookup table is broadcast. If both sides are large, the join is salted: the lookup table is
    replicated `lanes` times and `df` is salted with a hash of `spread`, columns that vary within a key.
    The salt is part of the join key, so both sides get a dedicated shuffle, which also lets adaptive query
    execution split partitions that remain skewed. Pass `spread=None` if there are already few rows per key.
    """
    right_df = lookup_df.withColumnRenamed(join_key, "_key")
    condition = f"{join_key} = _key AND ({where})"
    if can_broadcast(right_df):
        right_df = broadcast(right_df)
    elif spread and not can_broadcast(df):
        df = df.withColumn("_lane", expr(f"hash({spread}) & {lanes - 1}"))
        right_df = right_df.withColumn(
            "_lane_copy", expr(f"explode(sequence(0, {lanes - 1}))")
        )
        condition += " AND _lane = _lane_copy"
    return df.join(right_df, expr(condition), how).drop("_key", "_lane", "_lane_copy")


def flag_matching_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    flag_col: str,
    *,
    spread: str | None,
) -> DataFrame:
    """Add `flag_col`, true when the row's key exists in `lookup_df`. Null keys never match."""
    lookup_keys = lookup_df.select(join_key).distinct().withColumn("_listed", lit(True))
    joined_df = lookup_join(df, lookup_keys, join_key, spread=spread)
    return joined_df.withColumn(flag_col, expr("_listed IS NOT NULL")).drop("_listed")


def flag_orphans(
    child: DataFrame, parent: DataFrame, join_key: str, *, spread: str | None
) -> DataFrame:
    """Add `is_orphan`, true when the key is null or missing from `parent`. The row count is preserved."""
    flagged_df = flag_matching_keys(
        child, parent, join_key, "_has_parent", spread=spread
    )
    return flagged_df.selectExpr(
        "* EXCEPT (_has_parent)", "NOT _has_parent AS is_orphan"
    )


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    as_of_col: str,
    columns: Sequence[str],
    *,
    spread: str | None,
) -> DataFrame:
    """Add `columns` from the version whose inclusive validity interval contains the date in `as_of_col`.

    Rows without a matching version are kept, with nulls in the added columns.
    """
    intervals = versions.selectExpr(
        join_key, "valid_from AS _from", "valid_to AS _to", *columns
    )
    in_interval = f"{as_of_col} >= _from AND {as_of_col} <= _to"
    return lookup_join(
        df, intervals, join_key, spread=spread, where=in_interval, lanes=LOW_SALT_FACTOR
    ).drop("_from", "_to")
