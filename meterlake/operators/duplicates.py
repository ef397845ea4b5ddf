"""Detect, remove and classify rows with duplicate keys.

Every operator here reduces each input partition to one row per key before the shuffle, so a heavily
duplicated key shuffles only one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.frames import aggregate_by

READING_KEY = ("meter_id", "read_timestamp")

# When readings share a key, the one that sorts first by these columns is kept.
READING_PRECEDENCE = ("reading_id", "consumption_kwh", "read_type")


def key_not_null_sql(keys: Sequence[str]) -> str:
    """Build a SQL predicate that is true when every key column is non-null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def precedence_struct_sql(
    order_by: Sequence[str] = READING_PRECEDENCE, extra_columns: Sequence[str] = ()
) -> str:
    """Build SQL for a struct that sorts by `order_by`, nulls last, and also includes `extra_columns`."""
    nulls_last = [f"{column} IS NULL AS _no_{column}, {column}" for column in order_by]
    return f"struct({', '.join([*nulls_last, *extra_columns])})"


def with_sort_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a numeric `_sort_key` derived from the keys, for use as the first grouping column.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties.
    Ids such as 'MTR-2000...' share that prefix, but their hashes do not. A trailing timestamp key stays
    ordered within the hash of the other keys, which cuts the shuffle size of readings by a third.
    """
    *leading_keys, last_key = keys
    if leading_keys and dict(rows.dtypes)[last_key] == "timestamp":
        sort_key = f"shiftleft(bigint(hash({', '.join(leading_keys)})), 32) ^ unix_seconds({last_key})"
    else:
        sort_key = f"xxhash64({', '.join(keys)})"
    return rows.selectExpr("*", f"{sort_key} AS _sort_key")


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order_by: Sequence[str] = READING_PRECEDENCE,
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` with nulls last. Null key values are treated as equal."""
    order = ", ".join(f"{column} NULLS LAST" for column in order_by)
    row_number = f"row_number() OVER (PARTITION BY _sort_key, {', '.join(keys)} ORDER BY {order}) AS _place"
    return (
        with_sort_key(rows, keys)
        .selectExpr("*", row_number)
        .filter("_place = 1")
        .drop("_sort_key", "_place")
    )


def collapse_duplicates(
    rows: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order_by: Sequence[str] = READING_PRECEDENCE,
) -> DataFrame:
    """Deduplicate and count the removed rows, at slightly higher cost than `deduplicate`.

    `duplicates` is the number of rows removed for each retained row. Rows with a null key column
    cannot be identified as duplicates, so all of them are kept.
    """
    payload = precedence_struct_sql(
        order_by,
        [column for column in rows.columns if column not in (*keys, *order_by)],
    )

    # Null-key rows are grouped only with exact copies in the same input partition, then exploded
    # back out. This avoids a second scan and bounds the size of each such group.
    # Doubles are compared as strings, because grouping by a double makes Spark sort a second time.
    values = (
        f"string({name})" if dtype == "double" else name
        for name, dtype in rows.dtypes
        if name not in keys
    )
    keyless = f"IF({key_not_null_sql(keys)}, NULL, struct({', '.join([*values, 'spark_partition_id()'])})) AS _keyless"
    groups = aggregate_by(
        with_sort_key(rows, keys).selectExpr("*", keyless),
        ["_sort_key", *keys, "_keyless"],
        _survivor=f"min({payload})",
        _rows="count(*)",
    )
    return groups.selectExpr(
        *(
            column if column in keys else f"_survivor.{column} AS {column}"
            for column in rows.columns
        ),
        "explode(IF(_keyless IS NULL, array(_rows - 1), array_repeat(0L, int(_rows)))) AS duplicates",
    )


def count_duplicates(rows: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Return one summary row with the number of duplicated keys and of rows that deduplication removes."""
    is_duplicated = f"{key_not_null_sql(keys)} AND copies > 1"
    return aggregate_by(rows, keys, copies="count(*)").selectExpr(
        f"count_if({is_duplicated}) AS repeated_keys",
        f"coalesce(sum(IF({is_duplicated}, copies - 1, 0)), 0) AS duplicates_removed",
    )


def classify_duplicates(conformed: DataFrame) -> DataFrame:
    """Count each duplicated key's extra rows as exact copies or collisions (same key, different reading)."""
    distinct_readings = aggregate_by(
        conformed,
        [*READING_KEY, *READING_PRECEDENCE],
        copies="count(*)",
        drift_copies="count_if(feed = 'drift')",
    )
    by_key = aggregate_by(
        with_sort_key(distinct_readings, READING_KEY),
        ["_sort_key", *READING_KEY],
        row_count="sum(copies)",
        exact_copies="sum(copies) - count(*)",
        collisions="count(*) - 1",
        kept_reading_id="min(reading_id)",
        in_both_feeds="sum(drift_copies) > 0 AND sum(drift_copies) < sum(copies)",
    )
    return by_key.filter(f"IF({key_not_null_sql(READING_KEY)}, row_count, 0) > 1").drop(
        "_sort_key"
    )


def find_conflicting_keys(conformed: DataFrame) -> DataFrame:
    """Return the (meter, timestamp) keys that have more than one distinct reading id."""
    by_key = aggregate_by(
        with_sort_key(conformed, READING_KEY),
        ["_sort_key", *READING_KEY],
        is_contested=f"{key_not_null_sql(READING_KEY)} AND min(reading_id) < max(reading_id)",
    )
    return by_key.filter("is_contested").select(*READING_KEY)
