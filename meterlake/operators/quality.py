"""Data quality metrics for the source feeds: volumes, defects and reconciliation against manifests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, expr

from meterlake.functions.text import email_address, place_name
from meterlake.functions.times import utc_day
from meterlake.operators.duplicates import find_conflicting_keys, count_duplicates
from meterlake.operators.frames import create_literal_df, aggregate_by, union_all
from meterlake.operators.gaps import interior_missing_slots_sql, build_slot_masks
from meterlake.operators.joins import lookup_join
from meterlake.operators.validation import (
    READ_TYPE_ESTIMATED,
    MAX_PLAUSIBLE_KWH,
    VALUE_RULES,
)

# Maps each reject reason to the defect name used in manifests.
REASON_TO_DEFECT = {
    "orphan_meter": "orphan_readings",
    "null_consumption": "null_consumption",
    "negative_consumption": "negative_consumption",
}


def build_row_rules(window_start: date) -> dict[str, str]:
    """Return SQL conditions that detect row-level defects in readings."""
    return {
        "estimated_reads": f"read_type = '{READ_TYPE_ESTIMATED}'",
        "null_consumption": VALUE_RULES["null_consumption"],
        "negative_consumption": VALUE_RULES["negative_consumption"],
        "outlier_spikes": f"consumption_kwh > {MAX_PLAUSIBLE_KWH}",
        "late_arrivals": f"read_timestamp < TIMESTAMP '{window_start} 00:00:00Z'",
    }


def cleaning_counts(reason_counts: DataFrame) -> DataFrame:
    """Compute duplicate, clean and quarantined row totals from the counts per reject reason."""
    return reason_counts.selectExpr(
        "coalesce(sum(duplicates), 0) AS duplicates_removed",
        "coalesce(sum(row_count) FILTER (WHERE reject_reason IS NULL), 0) AS clean_rows",
        "coalesce(sum(row_count) FILTER (WHERE reject_reason IS NOT NULL), 0) AS quarantined_rows",
    )


def get_stored_cleaning_counts(
    conformed: DataFrame, clean: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Compute the `cleaning_counts` metrics from the stored tables, with one row per metric."""
    counts = [
        count_duplicates(conformed).select("duplicates_removed"),
        clean.selectExpr("count(*) AS clean_rows"),
        quarantine.selectExpr("count(*) AS quarantined_rows"),
    ]
    return union_all(counts, fill_missing=True)


def reconcile_row_flow(
    main: DataFrame, drift: DataFrame, conformed: DataFrame, cleaning_totals: DataFrame
) -> DataFrame:
    """Reconcile independent row counts from each stage in a single row to detect lost readings."""
    stage_counts = [
        main.selectExpr("count(*) AS main_rows"),
        drift.selectExpr("count(*) AS drift_rows"),
        conformed.selectExpr("count(*) AS conformed_rows"),
        cleaning_totals,
    ]
    counts = union_all(stage_counts, fill_missing=True)
    return counts.selectExpr(
        *(f"max({name}) AS {name}" for name in counts.columns)
    ).selectExpr(
        "*",
        "main_rows + drift_rows = conformed_rows"
        " AND conformed_rows = duplicates_removed + clean_rows + quarantined_rows AS is_balanced",
    )


def _sum_declared_counts(manifest_entries: DataFrame) -> DataFrame:
    return aggregate_by(manifest_entries, ["defect"], declared="sum(declared_count)")


def reconcile_manifest(
    reason_counts: DataFrame, manifest_entries: DataFrame
) -> DataFrame:
    """Compare the quarantined `row_count` per reject reason with the count declared in manifests."""
    reasons = create_literal_df(
        manifest_entries.sparkSession,
        ["reject_reason", "defect"],
        REASON_TO_DEFECT.items(),
    )
    quarantine_counts = reason_counts.selectExpr("reject_reason", "row_count AS caught")
    comparison = reasons.join(quarantine_counts, "reject_reason", "left").join(
        _sum_declared_counts(manifest_entries), "defect", "left"
    )
    return comparison.fillna({"caught": 0, "declared": 0}).selectExpr(
        "reject_reason", "caught", "declared", "caught - declared AS difference"
    )


def build_defect_scorecard(
    conformed: DataFrame,
    meters: DataFrame,
    raw_customers: DataFrame,
    manifest_entries: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compare detected and declared counts for all eleven defect types, evaluating each rule independently."""
    rules = {**build_row_rules(first_day), "schema_drift_batch": "feed = 'drift'"}
    count_aggs = {defect: f"count_if({rule})" for defect, rule in rules.items()}
    sum_aggs = {defect: f"sum({defect})" for defect in rules}
    by_day = build_slot_masks(
        conformed, first_day, last_day, row_count="count(*)", **count_aggs
    )
    by_meter = aggregate_by(
        by_day,
        ["meter_id"],
        row_count="sum(row_count)",
        missing=interior_missing_slots_sql(),
        **sum_aggs,
    )
    reading_defects = aggregate_by(
        by_meter.join(
            meters.selectExpr("meter_id", "true AS is_registered"), "meter_id", "left"
        ),
        [],
        orphan_readings="sum(row_count) FILTER (WHERE is_registered IS NULL)",
        dropped_intervals="sum(missing) FILTER (WHERE is_registered)",
        **sum_aggs,
    )
    duplicate_counts = count_duplicates(conformed).selectExpr(
        "duplicates_removed AS exact_duplicates"
    )
    customer_defects = raw_customers.agg(
        count_if(email_address("email").isNull()).alias("missing_email"),
        count_if(place_name("region") != col("region")).alias("region_casing"),
    )
    detected = union_all(
        df.unpivot([], df.columns, "defect", "detected")
        for df in (reading_defects, duplicate_counts, customer_defects)
    )
    comparison = detected.fillna({"detected": 0}).join(
        _sum_declared_counts(manifest_entries), "defect", "left"
    )
    return comparison.selectExpr("*", "detected - declared AS difference")


def with_days_late(conformed: DataFrame) -> DataFrame:
    """Add `days_late`, the number of days from a reading's UTC date to its batch date."""
    return conformed.withColumn(
        "days_late", datediff("batch_date", utc_day("read_timestamp"))
    )


def find_late_arrivals(conformed: DataFrame, window_start: date) -> DataFrame:
    """Return readings timestamped before their batch date, flagging key conflicts with other readings."""
    reading_key = "struct(meter_id, read_timestamp) AS reading_key"
    late_readings = (
        with_days_late(conformed).filter("days_late > 0").selectExpr("*", reading_key)
    )
    conflicting_keys = find_conflicting_keys(conformed).selectExpr(
        reading_key, "true AS collides"
    )
    return lookup_join(
        late_readings, conflicting_keys, "reading_key", spread="reading_id, batch_date"
    ).selectExpr(
        "reading_id",
        "meter_id",
        "read_timestamp",
        "batch_date",
        "days_late",
        f"{build_row_rules(window_start)['late_arrivals']} AS before_window",
        "collides IS NOT NULL AS collides",
    )


def compute_delivery_metrics(conformed: DataFrame) -> DataFrame:
    """Compute volume and quality metrics per batch, including volume relative to the prior 7-day average."""
    by_meter = aggregate_by(
        with_days_late(conformed),
        ["batch_date", "meter_id"],
        row_count="count(*)",
        null_energy="count_if(consumption_kwh IS NULL)",
        estimated=f"count_if(read_type = '{READ_TYPE_ESTIMATED}')",
        late="count_if(days_late > 0)",
    )
    share_aggs = {
        f"{name}_share": f"sum({name}) / sum(row_count)"
        for name in ("null_energy", "estimated", "late")
    }
    batch_metrics = aggregate_by(
        by_meter,
        ["batch_date"],
        row_count="sum(row_count)",
        meter_count="count(meter_id)",
        **share_aggs,
    )
    prior_week_window = "OVER (ORDER BY unix_date(batch_date) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    return batch_metrics.selectExpr(
        "*", f"row_count / avg(row_count) {prior_week_window} AS volume_ratio"
    )


def audit_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting null and orphaned foreign keys in `child`. The parent key must be unique."""
    key_counts = aggregate_by(child, [key], row_count="count(*)")
    joined_df = key_counts.join(
        parent.selectExpr(key, "true AS has_parent"), key, "left"
    )
    is_orphan = f"{key} IS NOT NULL AND has_parent IS NULL"
    return joined_df.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count",
        f"coalesce(sum(row_count) FILTER (WHERE {key} IS NULL), 0) AS null_rows",
        f"coalesce(sum(row_count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def summarise_region_spellings(raw_customers: DataFrame) -> DataFrame:
    """Count customers and raw spellings per normalised region, and report the most common spelling."""
    spellings = aggregate_by(
        raw_customers, [expr("region AS spelling")], customer_count="count(*)"
    )
    return aggregate_by(
        spellings,
        [place_name("spelling").alias("region")],
        customer_count="sum(customer_count)",
        spelling_count="count(spelling)",
        commonest_spelling="min_by(spelling, struct(-customer_count, spelling))",
    )
