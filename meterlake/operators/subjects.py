"""Identify and filter out the rows of data subjects who requested erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import lookup_join, flag_matching_keys
from meterlake.operators.screening import (
    nullify_bloom_misses,
    bloom_anti_join,
    bloom_semi_join,
)
from meterlake.sizes import can_broadcast


def resolve_subject_keys(
    requests: DataFrame, customers: DataFrame, meters: DataFrame
) -> DataFrame:
    """Return one row per requested account and meter. Accounts without meters get a null `meter_id`."""
    subjects = aggregate_by(
        requests.filter("account_id IS NOT NULL"),
        ["account_id"],
        request_count="count(*)",
        first_requested_at="min(requested_at)",
    )
    joined = subjects.join(
        customers.selectExpr("account_id", "true AS is_customer"), "account_id", "left"
    )
    accounts = joined.fillna({"is_customer": False})
    # Use two joins instead of one outer join so that a skewed account with many meters can be split.
    account_meters = meters.select("account_id", "meter_id")
    with_meters = lookup_join(
        account_meters, accounts, "account_id", spread="meter_id", how="inner"
    )
    without_meters = accounts.join(
        account_meters.select("account_id").distinct(), "account_id", "anti"
    )
    return with_meters.unionByName(without_meters, allowMissingColumns=True)


def flag_subjects(rows: DataFrame, keys: DataFrame, key_column: str) -> DataFrame:
    """Add `is_subject`, which is true if the row's `key_column` matches a subject key."""
    return flag_matching_keys(rows, keys, key_column, "is_subject", spread="*")


def without_subjects(
    rows: DataFrame, keys: DataFrame, key_column: str, rebalance_by: str | None = None
) -> DataFrame:
    """Drop subject rows and return the rest unchanged, including duplicates and null keys.

    A broadcast anti join avoids a shuffle. If the keys are too large to broadcast, only rows that pass
    a Bloom filter are shuffled, and the few false positives are rebalanced by the `rebalance_by` column.
    """
    subject_ids = keys.select(key_column)
    if can_broadcast(subject_ids):
        # Duplicate ids do not affect an anti join, so skip the shuffle needed to deduplicate them.
        return lookup_join(rows, subject_ids, key_column, spread=None, how="anti")
    candidates = flag_subjects(
        bloom_semi_join(rows, keys, [key_column]), keys, key_column
    )
    false_positives = (
        candidates.filter("NOT is_subject")
        .drop("is_subject")
        .hint("rebalance", *filter(None, [rebalance_by]))
    )
    return bloom_anti_join(rows, keys, [key_column]).unionByName(false_positives)


def count_subjects(rows: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `row_count` and `subject_rows` per group. The input may combine rows from many tables.

    Each row has a `key` and a `key_name` that identifies it as an account_id or a meter_id. Rows are
    pre-aggregated before the single exact join: Bloom filter hits per key, and misses as one count per group.
    """
    subject_expr = "concat(key_name, '=', key) AS subject"
    subject_keys = keys.unpivot(
        [], ["account_id", "meter_id"], "key_name", "key"
    ).selectExpr(subject_expr)
    nullified = nullify_bloom_misses(
        rows.selectExpr(*by, subject_expr), subject_keys, "subject"
    )
    flagged = flag_subjects(
        aggregate_by(nullified, [*by, "subject"], row_count="count(*)"),
        subject_keys,
        "subject",
    )
    return aggregate_by(
        flagged,
        by,
        row_count="sum(row_count)",
        subject_rows="sum(IF(is_subject, row_count, 0))",
    )
