"""Type 2 slowly changing dimensions (SCD2).

A version is valid from `valid_from` to `valid_to`, inclusive. Changes are aggregated to one row per
key and day before any window function runs, so window partition size is bounded by the number of
days rather than the number of changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterlake.operators.frames import first_matching_rule, aggregate_by

SCD2_HIGH_DATE = "DATE '9999-12-31'"


def initialize_scd2(snapshot: DataFrame, start_date: date) -> DataFrame:
    """Create an open-ended current version of each row, valid from `start_date`."""
    return snapshot.selectExpr(
        "*",
        f"DATE '{start_date}' AS valid_from",
        f"{SCD2_HIGH_DATE} AS valid_to",
        "true AS is_current",
    )


def apply_scd2_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    start_date: date,
    effective_col: str = "effective_date",
    sequence_col: str = "change_id",
) -> DataFrame:
    """Build the full SCD2 history by applying `changes` to the initial `snapshot`.

    Changes are ordered by `effective_col`, then `sequence_col`, and set their non-null `tracked_cols`.
    Changes on or before `start_date` merge into the first version. A day with no net change creates no
    version. Changes with a null date or an unknown key are ignored, and duplicates have no effect.
    """
    untracked_cols = [
        column for column in snapshot.columns if column not in (key, *tracked_cols)
    ]
    latest_value_aggs = {
        column: f"max_by({column}, IF({column} IS NULL, NULL, struct({effective_col}, {sequence_col})))"
        for column in tracked_cols
    }
    valid_from = expr(f"greatest({effective_col}, DATE '{start_date}') AS valid_from")
    daily_changes = aggregate_by(
        changes.where(f"{effective_col} IS NOT NULL"),
        [key, valid_from],
        **latest_value_aggs,
    )
    initial_states = snapshot.selectExpr(
        "*", f"DATE '{start_date}' AS valid_from", "true AS _is_origin"
    )

    change_window = (
        f"OVER (PARTITION BY {key} ORDER BY valid_from, _is_origin NULLS LAST)"
    )
    states = initial_states.unionByName(
        daily_changes, allowMissingColumns=True
    ).selectExpr(
        key,
        "valid_from",
        *(
            f"last({column}) IGNORE NULLS {change_window} AS {column}"
            for column in (*untracked_cols, *tracked_cols)
        ),
        f"first(_is_origin) {change_window} AS _is_known",
        f"lead(valid_from) {change_window} <=> valid_from AS _is_superseded",
    )

    version_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    return (
        states.where("_is_known AND NOT _is_superseded")
        .selectExpr(
            "*",
            f"lag({tracked_struct}) {version_window} <=> {tracked_struct} AS _is_unchanged",
        )
        .where("NOT _is_unchanged")
        .selectExpr(
            *snapshot.columns,
            "valid_from",
            f"coalesce(date_sub(lead(valid_from) {version_window}, 1), {SCD2_HIGH_DATE}) AS valid_to",
            f"lead(valid_from) {version_window} IS NULL AS is_current",
        )
    )


def diff_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the versions that differ, with `action` set to 'inserted', 'updated' or 'deleted'.

    Deleted versions have their old values; inserted and updated versions have their new values.
    """
    join_keys = [key, "valid_from"]
    value_struct = f"struct({', '.join(column for column in before.columns if column not in join_keys)})"
    old = before.selectExpr(*join_keys, f"{value_struct} AS _old")
    new = after.selectExpr(*join_keys, f"{value_struct} AS _new")
    action = first_matching_rule(
        {"inserted": "_old IS NULL", "deleted": "_new IS NULL"}, "updated"
    )
    return (
        old.join(new, join_keys, "full")
        .where("NOT _old <=> _new")
        .withColumns({"action": action, "_values": expr("coalesce(_new, _old)")})
        .selectExpr(*join_keys, "action", "_values.*")
    )


def apply_diff(versions: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply the inserts, updates and deletes from `diff_versions` to `versions`."""
    unchanged_versions = versions.join(diff, [key, "valid_from"], "anti")
    return unchanged_versions.unionByName(
        diff.where("action != 'deleted'").drop("action")
    )


def broken_histories(versions: DataFrame, key: str) -> DataFrame:
    """Return keys that do not have exactly one current version, or whose versions overlap or have gaps."""
    next_valid_from = f"lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from)"
    continuity_checks = versions.selectExpr(
        key,
        "is_current",
        f"valid_to <=> coalesce(date_sub({next_valid_from}, 1), {SCD2_HIGH_DATE}) AS is_linked",
    )
    counts = aggregate_by(
        continuity_checks,
        [key],
        current_versions="count_if(is_current)",
        breaks="count_if(NOT is_linked)",
    )
    return counts.where("current_versions != 1 OR breaks > 0")


def build_version_log(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add `version_no`, `previous_<column>` for each tracked column, and the `changed` column names."""
    version_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    changed_cols_sql = ", ".join(
        f"IF({column} <=> previous_{column}, NULL, '{column}')"
        for column in tracked_cols
    )
    return versions.selectExpr(
        "*",
        f"row_number() {version_window} AS version_no",
        *(
            f"lag({column}) {version_window} AS previous_{column}"
            for column in tracked_cols
        ),
    ).selectExpr(
        "*", f"IF(version_no > 1, concat_ws(',', {changed_cols_sql}), NULL) AS changed"
    )


def get_version_history(
    versions: DataFrame, key_value: str, key: str = "account_id"
) -> DataFrame:
    """Return all versions of one key, oldest first."""
    return versions.where(col(key) == key_value).orderBy("valid_from")


def cast_valid_to_as_string(versions: DataFrame) -> DataFrame:
    """Cast `valid_to` to a string for tools such as pandas whose timestamps cannot represent year 9999."""
    return versions.withColumn("valid_to", expr("string(valid_to)"))
