"""Tests for exact sampling, defect injection and the recorded ground truth, validated against pandas."""

import json
import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from meterlake.operators import faults
from meterlake.operators.conform import READING_COLUMNS, conform_readings
from meterlake.operators.duplicates import READING_PRECEDENCE
from meterlake.operators.sampling import flag_samples, sample_exact, compute_sample_size
from meterlake.queries import drills
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import scan_feed
from meterlake.sources.manifests import parse_manifest_entries, scan_manifest
from tests.compare import (
    as_arrow,
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
)

KEY_COLUMNS = ["meter_id", "read_timestamp"]


def to_sorted_pandas(data, sort_columns=KEY_COLUMNS):
    return as_arrow(data).to_pandas().sort_values(sort_columns, ignore_index=True)


@pytest.fixture(scope="module")
def clean_table(small_dir):
    return run_reference_sql("silver_readings", small_dir).select(READING_COLUMNS)


@pytest.fixture(scope="module")
def clean(clean_table):
    return to_sorted_pandas(clean_table)


@pytest.fixture(scope="module")
def sizes(clean):
    rates_per_10k = (500, 30, 10, 8, 100, 20, 40, 15)
    return {
        defect: len(clean) * rate // 10_000
        for defect, rate in zip(faults.DEFECT_TYPES, rates_per_10k, strict=True)
    }


def test_sample_size_avoids_floating_point_error():
    assert math.floor(100 * 0.29) == 28
    assert compute_sample_size(100, 0.29) == 29
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_sample_size(100, 1.5)


def test_samples_have_exact_requested_sizes(spark):
    sample_sizes = {f"take_{size}": size for size in (0, 1, 2, 777, 199_999, 200_000)}
    flagged_df = flag_samples(spark.range(200_000), ["id"], sample_sizes, seed=1)
    assert to_sorted_tuples(
        flagged_df, *(f"count_if({flag})" for flag in sample_sizes)
    ) == [tuple(sample_sizes.values())]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return to_sorted_tuples(
            sample_exact(df, ["id"], 0.05, seed).where("is_sampled")
        )

    df = spark.range(5_000)
    assert (
        collect_sample(df, 42)
        == collect_sample(df.repartition(3), 42)
        != collect_sample(df, -7)
    )


@pytest.mark.parametrize(("size", "complaint"), [(1, "equal keys"), (3, "larger than")])
def test_infeasible_sample_size_raises(frame, size, complaint):
    with pytest.raises(ValueError, match=complaint):
        flag_samples(frame("id int", [(1,), (1,)]), ["id"], {"hit": size}, seed=1)


def test_readings_sample_is_uniform_and_written_to_table(
    spark, small_dir, lake, clean_table
):
    flagged_df = drills.sample_exact(spark, small_dir, target=lake.root)
    assert_same_rows(flagged_df.drop("is_sampled"), clean_table)
    assert_same_rows(
        lake.read(tables.SAMPLED_READINGS),
        flagged_df.where("is_sampled").drop("is_sampled"),
    )
    meter_counts = (
        to_sorted_pandas(flagged_df).groupby("meter_id").is_sampled.agg(["size", "sum"])
    )
    assert meter_counts["sum"].sum() == clean_table.num_rows // 20
    assert (
        abs(meter_counts["sum"] - meter_counts["size"] / 20)
        <= 1 + 4 * np.sqrt(meter_counts["size"] / 20)
    ).all()


def test_value_faults_affect_exactly_the_flagged_rows(spark, small_dir, clean, sizes):
    pdf = to_sorted_pandas(drills.inject_value_faults(spark, small_dir))
    flags = pdf[["hit_estimated", "hit_null", "hit_negative", "hit_spike"]]
    assert flags.sum().tolist() == [
        sizes[defect] for defect in faults.VALUE_DEFECT_TYPES
    ]
    assert pdf.original_kwh.equals(clean.consumption_kwh)
    assert pdf.read_type.equals(clean.read_type.mask(pdf.hit_estimated, "E"))
    assert pdf.consumption_kwh.isna().equals(pdf.hit_null)
    is_unaffected = ~(pdf.hit_null | pdf.hit_negative | pdf.hit_spike)
    assert pdf.consumption_kwh[is_unaffected].equals(
        clean.consumption_kwh[is_unaffected]
    )


def test_value_faults_apply_in_order(frame):
    flag_schema = ", ".join(f"{defect} boolean" for defect in faults.VALUE_DEFECT_TYPES)
    flag_values = [
        (False, True, True, True),
        (False, False, True, False),
        (False, False, True, True),
    ]
    rows = [
        ("R", f"M{i}", None, 0.9, "A", *flags) for i, flags in enumerate(flag_values)
    ]
    corrupted_df = faults.inject_value_faults(
        frame(f"{tables.DAMAGED_READINGS.columns}, {flag_schema}", rows)
    )
    (_, null_kwh), (_, negative_kwh), (_, spike_kwh) = to_sorted_tuples(
        corrupted_df, "meter_id", "consumption_kwh"
    )
    assert (null_kwh, negative_kwh) == (None, -1.0)
    assert 15 <= spike_kwh <= 45


def test_gap_injection_preserves_remaining_rows(spark, small_dir, lake, clean, sizes):
    ledger_pdf = to_sorted_pandas(
        drills.inject_gaps(spark, small_dir, target=lake.root)
    )
    assert ledger_pdf.is_dropped.sum() == sizes["dropped_intervals"]
    assert to_sorted_pandas(lake.read(tables.DAMAGED_READINGS)).equals(
        clean[~ledger_pdf.is_dropped].reset_index(drop=True)
    )


def test_late_arrivals_shift_72_hours_across_dst_transition(
    harsh_spark, small_dir, clean, sizes
):
    pdf = to_sorted_pandas(
        drills.inject_late(harsh_spark, small_dir), ["meter_id", "original_timestamp"]
    )
    assert pdf.is_moved.sum() == sizes["late_arrivals"]
    assert pdf.original_timestamp.equals(clean.read_timestamp)
    assert (
        pdf.original_timestamp - pdf.read_timestamp
        == pdf.is_moved * timedelta(hours=72)
    ).all()
    assert pdf.collides.any()
    assert pdf.collides.equals(pdf.duplicated(KEY_COLUMNS, keep=False))


def test_duplicates_are_exact_copies(spark, small_dir, lake, clean_table, sizes):
    report_df = drills.inject_duplicates(spark, small_dir, target=lake.root)
    stored_counts = Counter(to_sorted_tuples(lake.read(tables.DAMAGED_READINGS)))
    assert stored_counts == {row[:-1]: row[-1] for row in to_sorted_tuples(report_df)}
    assert stored_counts.total() == clean_table.num_rows + sizes["exact_duplicates"]
    assert_same_rows(report_df.drop("copies"), clean_table)


def test_orphans_copy_source_rows_with_new_ids(spark, small_dir, lake, clean, sizes):
    orphans_pdf = to_sorted_pandas(
        drills.inject_orphans(spark, small_dir, target=lake.root), ["reading_id"]
    )
    assert orphans_pdf.reading_id.tolist() == [
        f"RD-ORPHAN-{i:06}" for i in range(sizes["orphan_readings"])
    ]
    assert orphans_pdf.meter_id.is_unique
    source_pdf = orphans_pdf.drop(columns=["reading_id", "meter_id"]).rename(
        columns={"source_meter_id": "meter_id"}
    )
    assert len(source_pdf.drop_duplicates().merge(clean)) == len(orphans_pdf)
    assert lake.read(tables.DAMAGED_READINGS).count() == len(clean) + len(orphans_pdf)


def test_orphan_meter_ids_do_not_collide_with_existing_ids(frame):
    flagged_df = frame(
        f"{tables.DAMAGED_READINGS.columns}, orphan_readings boolean",
        [("R", "M", None, 1.0, "A", True)],
    )
    meters_df = frame(
        "meter_id string",
        [("MTR-9000000",), ("MTR-90000000",), ("a much longer kind of id",)],
    )
    assert to_sorted_tuples(
        faults.build_orphan_copies(flagged_df, meters_df), "meter_id"
    ) == [("MTR-900000000",)]


def test_schema_drift_files_round_trip_at_minute_precision(
    harsh_spark, odd_dir, tmp_path
):
    drills.inject_schema_drift(harsh_spark, odd_dir, target=str(tmp_path))
    feed_dfs = (
        scan_feed(harsh_spark, f"{tmp_path}/drill/deliveries", feed)
        for feed in feeds.CORE_FEEDS[:2]
    )
    actual_pdf = to_sorted_pandas(conform_readings(*feed_dfs), list(READING_COLUMNS))
    expected_pdf = (
        run_reference_sql("silver_readings", odd_dir)
        .select(READING_COLUMNS)
        .to_pandas()
    )
    is_drifted = expected_pdf.read_timestamp.dt.day == 31
    expected_pdf.loc[is_drifted, "read_timestamp"] = (
        expected_pdf.read_timestamp.dt.floor("min")
    )
    assert (actual_pdf.feed == "drift").sum() == is_drifted.sum()
    assert actual_pdf[list(READING_COLUMNS)].equals(
        expected_pdf.sort_values(list(READING_COLUMNS), ignore_index=True)
    )


def test_attribute_noise_matches_configured_rates(spark):
    num_rows = 20_000
    customers_df = spark.range(num_rows).selectExpr(
        "string(id) AS account_id", "'e' AS email", "'North Vale' AS region"
    )
    pdf = to_sorted_pandas(faults.inject_attribute_noise(customers_df), ["account_id"])
    flagged_pdf = pdf[pdf.region_hit]
    counts_and_rates = [
        (pdf.email_hit.sum(), 0.08),
        (flagged_pdf.email_hit.sum(), 0.02),
    ]
    counts_and_rates += [
        ((flagged_pdf.region == variant).sum(), 0.25 / 3)
        for variant in ("NORTH VALE", "north vale", "North Vale")
    ]
    assert all(
        abs(count - num_rows * rate) < 5 * math.sqrt(num_rows * rate)
        for count, rate in counts_and_rates
    )
    assert pdf.email.isna().equals(pdf.email_hit)
    assert (pdf.region[~pdf.region_hit] == "North Vale").all()


def test_attribute_noise_preserves_ground_truth(spark, medium_dir):
    noisy_df = drills.inject_attribute_noise(spark, medium_dir)
    original_df = noisy_df.selectExpr(
        "account_id", "original_email AS email", "original_region AS region"
    )
    assert_same_rows(
        original_df,
        run_reference_sql("silver_customers", medium_dir).select(original_df.columns),
    )
    invariants = (
        "email <=> IF(email_hit, NULL, original_email)",
        "lower(region) <=> lower(original_region)",
    )
    assert set(
        to_sorted_tuples(
            noisy_df, *invariants, "region_hit OR region <=> original_region"
        )
    ) == {(True, True, True)}
    assert (
        0
        < noisy_df.where("email_hit").count()
        < noisy_df.where("region != original_region").count()
    )


def test_manifest_matches_injected_defects(spark, small_dir, lake, clean, sizes):
    manifest = drills.defect_manifest(spark, small_dir, target=lake.root).collect()
    ledger_pdf = to_sorted_pandas(lake.read(tables.DEFECT_LEDGER))
    corrupted_pdf = to_sorted_pandas(lake.read(tables.DAMAGED_READINGS))
    assert (
        {row.defect: row.injected_count for row in manifest}
        == sizes
        == Counter(ledger_pdf.defect)
    )
    num_added = sizes["exact_duplicates"] + sizes["orphan_readings"]
    assert len(corrupted_pdf) == len(clean) - sizes["dropped_intervals"] + num_added
    assert corrupted_pdf.duplicated().sum() == sizes["exact_duplicates"]
    for row in manifest:
        assert (
            row.sample_ids
            == sorted(ledger_pdf.reading_id[ledger_pdf.defect == row.defect])[:20]
        )
    unaffected_pdfs = [
        pdf[~pdf.reading_id.isin(ledger_pdf.reading_id)].reset_index(drop=True)
        for pdf in (corrupted_pdf, clean)
    ]
    pd.testing.assert_frame_equal(*unaffected_pdfs)

    (manifest_file,) = Path(lake.root, "drill/manifest").glob("part-*")
    assert json.loads(manifest_file.read_text())["total_clean_readings"] == len(clean)
    entries_df = parse_manifest_entries(scan_manifest(spark, str(manifest_file.parent)))
    assert dict(to_sorted_tuples(entries_df, "defect", "declared_count")) == sizes


def test_rule_recall_reflects_actual_effect_of_defects(spark, odd_dir):
    clean_df = spark.createDataFrame(
        run_reference_sql("silver_readings", odd_dir).select(READING_COLUMNS)
    )
    flagged_df = faults.sample_defects(
        clean_df, faults.DEFECT_TYPES, faults.DefectRates(*[0.3] * 8)
    )
    meters_df = spark.read.parquet(f"{odd_dir}/meters.parquet")
    evaluated_df = faults.evaluate_detection_rules(
        flagged_df, meters_df, pd.Timestamp("2024-10-28").date()
    )

    pdf = to_sorted_pandas(flagged_df)
    spiked_df = faults.inject_value_faults(
        flagged_df.replace(True, False, ["null_consumption", "negative_consumption"])
    )
    is_interval_empty = pdf.groupby(
        ["meter_id", pdf.read_timestamp.dt.floor("30min")]
    ).dropped_intervals.transform("all")
    num_injected = int(len(pdf) * 0.3)
    expected = dict.fromkeys(faults.DEFECT_TYPES, num_injected) | {
        "dropped_intervals": is_interval_empty.sum(),
        "late_arrivals": (
            pdf.late_arrivals & (pdf.read_timestamp < "2024-10-31")
        ).sum(),
        "outlier_spikes": spiked_df.where(
            "outlier_spikes AND consumption_kwh > 5"
        ).count(),
    }
    assert (
        sum(0 < num_detected < num_injected for num_detected in expected.values()) == 3
    )
    assert to_sorted_tuples(faults.compute_rule_recall(evaluated_df)) == sorted(
        (
            defect,
            num_injected,
            num_detected,
            num_injected - num_detected,
            num_detected / num_injected,
        )
        for defect, num_detected in expected.items()
    )


def test_missed_defects_are_written_to_table(spark, small_dir, lake, sizes):
    scores = drills.score_quality_rules(spark, small_dir, target=lake.root).collect()
    missed_counts = Counter(to_sorted_pandas(lake.read(tables.MISSED_DEFECTS)).defect)
    assert {row.defect: row.injected_count for row in scores} == sizes
    assert {
        row.defect: row.missed_count for row in scores if row.missed_count
    } == missed_counts


def test_every_injected_defect_is_traced_to_its_outcome(spark, small_dir, clean_table):
    meters_df = spark.read.parquet(f"{small_dir}/meters.parquet")
    flagged_df = faults.inject_all_defects(
        spark.createDataFrame(clean_table), meters_df, faults.DefectRates(*[0.1] * 8)
    )
    pdf = to_sorted_pandas(
        flagged_df,
        ["dropped_intervals", *KEY_COLUMNS, *READING_PRECEDENCE, "exact_duplicates"],
    )
    rules = {
        "dropped": pdf.dropped_intervals,
        "duplicate": pdf.duplicated(KEY_COLUMNS),
        "orphan_meter": pdf.orphan_readings,
        "null_consumption": pdf.consumption_kwh.isna(),
        "negative_consumption": pdf.consumption_kwh < 0,
    }
    outcomes = np.select(list(rules.values()), list(rules), "clean")
    expected = Counter(
        (defect, outcome)
        for defect in faults.DEFECT_TYPES
        for outcome in outcomes[pdf[defect]]
    )
    assert (
        expected["negative_consumption", "null_consumption"]
        > 0
        < expected["late_arrivals", "duplicate"]
    )
    assert {
        (defect, outcome): count
        for defect, outcome, count in to_sorted_tuples(
            faults.trace_defects(flagged_df, meters_df)
        )
    } == expected


def test_trace_accounts_for_every_injected_row(spark, small_dir, sizes):
    outcomes = to_sorted_tuples(drills.trace_injected_defects(spark, small_dir))
    assert {
        defect: sum(count for name, _, count in outcomes if name == defect)
        for defect in sizes
    } == sizes
    assert {
        outcome for defect, outcome, _ in outcomes if defect == "dropped_intervals"
    } == {"dropped"}
