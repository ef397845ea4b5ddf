"""Test approximate summaries against exact results, and models against holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from meterlake.models import fault_classifier, forecasts, load_shapes, suspects
from meterlake.operators import summaries
from meterlake.operators.plausibility import compute_plausibility_limits
from meterlake.queries import insights
from meterlake.sources import feeds, tables
from tests.compare import (
    as_arrow,
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.made_up import generate_edge_case_feeds, table, write_parquet

READING_SCHEMA = "reading_id string, meter_id string, read_timestamp timestamp, consumption_kwh double"


def as_pandas(df):
    return as_arrow(df).to_pandas(date_as_object=False)


@pytest.fixture(scope="module")
def clean(medium_dir):
    readings = run_reference_sql("silver_readings", medium_dir).to_pandas()
    meters = run_reference_sql("silver_meters", medium_dir).to_pandas()
    time = readings.read_timestamp.dt
    return readings.assign(
        date=time.floor("D"), slot=time.hour * 2 + time.minute // 30
    ).merge(meters)


def test_daily_sketches_merge_into_longer_periods(spark):
    readings = spark.range(300_000).selectExpr(
        "IF(id = 0, '', string(id % 120000)) AS meter_id",
        "timestampadd(DAY, id DIV 100000, TIMESTAMP '2024-10-30 23:59:59') AS read_timestamp",
    )
    null_key_df = spark.sql("VALUES (NULL, TIMESTAMP '2024-10-01'), ('M', NULL)")
    actual = to_sorted_tuples(
        summaries.estimate_active_meters(
            summaries.build_daily_meter_sketches(readings.union(null_key_df))
        )
    )
    expected = [
        ("all", date(2024, 10, 30), 300_000, 120_001),
        *(
            ("day", date(2024, 10, 30) + timedelta(days), 100_000, 100_000)
            for days in range(3)
        ),
        ("month", date(2024, 10, 1), 200_000, 120_001),
        ("month", date(2024, 11, 1), 100_000, 100_000),
    ]
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in expected]


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir, clean):
    quantiles = insights.approx_energy_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == 6 * clean.meter_type.nunique(dropna=False)
    for row in quantiles:
        values = np.sort(
            clean.consumption_kwh[clean.meter_type.fillna("") == (row.meter_type or "")]
        )
        min_rank = math.floor((row.per_mille - 0.5) / 1000 * len(values))
        max_rank = math.ceil((row.per_mille + 0.5) / 1000 * len(values))
        assert row.read_count == len(values)
        assert row.kwh in values[max(min_rank - 1, 0) : max_rank]


def compute_expected_limit(meter_id, values):
    """Compute the reference plausibility limit by trimming outliers until convergence, for at most 10 rounds."""
    inliers, rounds = np.array(values), 0
    while (
        inliers.max() > (limit := inliers.mean() + 4 * inliers.std() + 0.000001)
        and rounds < 10
    ):
        inliers = inliers[inliers <= limit]
        rounds = rounds + 1
    return (
        meter_id,
        rounds,
        len(inliers),
        len(values) - len(inliers),
        inliers.mean(),
        limit,
        bool(inliers.max() <= limit),
    )


LIMITS_SCHEMA = (
    "meter_id string, rounds int, kept_count bigint, dropped_count bigint, mean_kwh double, limit_kwh double, "
    "converged boolean"
)


def test_plausibility_limits_for_edge_case_meters(frame):
    rng = np.random.default_rng(3)
    kwh_by_meter = {
        "single": [0.3],
        "zeros": [0.0] * 50,
        "constant": [1000.1] * 50,
        "one band": [1.0] * 200 + [1.001, 1.01, 1.05],
        "endless": [0.1] * 300 + [10.0**power for power in range(14)],
        "just ten": [0.1] * 300 + [10.0**power for power in range(10)],
        "two levels": [0.1] * 500 + [9.0] * 40 + [500.0],
        **{
            f"heavy {n}": (rng.pareto(1 + n / 10, 400).round(2)).tolist()
            for n in range(15)
        },
    }
    rows = [
        (meter_id, value)
        for meter_id, values in kwh_by_meter.items()
        for value in values
    ]
    readings = frame("meter_id string, consumption_kwh double", rows)
    expected = [
        compute_expected_limit(meter_id, values)
        for meter_id, values in kwh_by_meter.items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        compute_plausibility_limits(readings), table(LIMITS_SCHEMA, expected)
    )


def test_plausibility_limits_for_typical_meters(harsh_spark, medium_dir, clean):
    expected = [
        compute_expected_limit(meter_id, values)
        for meter_id, values in clean.groupby("meter_id").consumption_kwh
    ]
    assert_same_rows(
        insights.meter_plausibility_limits(harsh_spark, medium_dir),
        table(LIMITS_SCHEMA, expected),
    )


def test_meter_forecasts_outperform_mean_baseline(spark, medium_dir, clean):
    result = as_pandas(
        insights.forecast_meter_consumption(spark, medium_dir)
    ).set_index(["meter_id", "date"])
    daily_kwh = clean.groupby(["meter_id", "date"]).consumption_kwh.sum()
    train_stats = (
        daily_kwh[daily_kwh.index.get_level_values("date") < "2024-11-24"]
        .groupby("meter_id")
        .agg(["size", "mean"])
    )
    assert result.groupby("meter_id").size().to_dict() == dict.fromkeys(
        train_stats.index[train_stats["size"] >= 14], 7
    )
    np.testing.assert_allclose(
        result.baseline_kwh, train_stats["mean"].reindex(result.index, level="meter_id")
    )
    np.testing.assert_allclose(result.actual_kwh, daily_kwh.reindex(result.index))
    assert (result.forecast_kwh >= 0).all()
    errors = (
        result[["forecast_kwh", "baseline_kwh"]]
        .sub(result.actual_kwh, axis=0)
        .abs()
        .median()
    )
    assert errors.forecast_kwh < 0.6 * errors.baseline_kwh


def test_regional_forecasts_outperform_mean_baseline(spark, medium_dir, clean):
    result = as_pandas(insights.forecast_regional_load(spark, medium_dir)).set_index(
        ["region", "slot_start"]
    )
    customers = run_reference_sql("silver_customers", medium_dir).to_pandas()
    enriched = clean[~clean.is_implausible & (clean.date >= "2024-10-01")].merge(
        customers, on="account_id"
    )
    slot_kwh = enriched.groupby(
        ["region", enriched.read_timestamp.dt.floor("30min")]
    ).consumption_kwh.sum()
    train_means = (
        slot_kwh[slot_kwh.index.get_level_values(1) < "2024-11-24"]
        .groupby("region")
        .mean()
    )
    assert result.groupby("region").size().to_dict() == dict.fromkeys(
        train_means.index, 336
    )
    np.testing.assert_allclose(
        result.baseline_kwh, train_means.reindex(result.index, level="region")
    )
    np.testing.assert_allclose(result.actual_kwh, slot_kwh.reindex(result.index))
    assert (result.forecast_kwh >= 0).all()
    errors = (
        result[["forecast_kwh", "baseline_kwh"]]
        .sub(result.actual_kwh, axis=0)
        .abs()
        .mean()
    )
    assert errors.forecast_kwh < 0.6 * errors.baseline_kwh


def test_forecasts_avoid_data_leakage_and_handle_clock_resets(frame):
    start = date(2024, 11, 24)

    def run_forecasts(future_kwh):
        days = [
            (start + timedelta(t), future_kwh if t >= 0 else float(-t))
            for t in range(-20, 7)
        ]
        weekdays = [day for day in days if day[0].weekday() < 5] + [
            (date(1900, 1, 6), 1.0)
        ]
        rows = [("M", *day) for day in days] + [("weekdays", *day) for day in weekdays]
        daily_df = frame("meter_id string, date date, total_kwh double", rows)
        regional_df = daily_df.selectExpr(
            "meter_id AS region", "date", "7 AS slot", "total_kwh AS kwh"
        )
        results = forecasts.forecast_meters(
            daily_df, start
        ), forecasts.forecast_regions(regional_df, date.min, start)
        return [to_sorted_tuples(df, "round(forecast_kwh, 9)") for df in results]

    baseline = run_forecasts(0.0)
    assert baseline == run_forecasts(1000.0)
    assert all(kwh >= 0 for rows in baseline for (kwh,) in rows)


def test_load_shape_clusters_are_compact_and_converged(spark, medium_dir, lake, clean):
    clustered_df = insights.load_shape_clusters(spark, medium_dir, target=lake.root)
    result = as_pandas(clustered_df).set_index("meter_id").sort_index()
    slot_means = (
        clean[~clean.is_implausible]
        .pivot_table("consumption_kwh", "meter_id", "slot")
        .dropna()
    )
    shapes = slot_means.div(slot_means.sum(axis=1), axis=0)
    centroids = shapes.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(result.daily_kwh, slot_means.sum(axis=1))
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    assert (result.distance**2).sum() < 0.2 * (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum()
    stored_clusters = to_sorted_tuples(lake.read(tables.LOAD_SHAPES))
    assert {
        cluster: size for cluster, size, _ in stored_clusters
    } == result.cluster.value_counts().to_dict()
    np.testing.assert_allclose([shape for *_, shape in stored_clusters], centroids)


def test_clusters_do_not_depend_on_partitioning(frame):
    rng = np.random.default_rng(5)
    shapes = frame(
        "meter_id string, shape array<double>",
        [(f"M{n}", rng.random(3).tolist()) for n in range(30)],
    )
    results = [
        to_sorted_tuples(
            load_shapes.cluster_shapes(shapes.repartition(n)), "meter_id", "cluster"
        )
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    assert to_sorted_tuples(load_shapes.cluster_shapes(shapes.limit(1)), "cluster") == [
        (0,)
    ]


def test_fault_classifier_outperforms_fixed_threshold_on_holdout(
    spark, medium_dir, lake, clean
):
    predictions = as_pandas(
        insights.fault_classifier(spark, medium_dir, target=lake.root)
    )
    assert len(predictions) == (clean.date >= "2024-11-16").sum()
    assert predictions.fault_probability.between(0, 1).all()
    labelled = predictions[predictions.is_fault.notna()]
    y_true = labelled.is_fault.astype(bool)

    def f1_score(y_pred):
        return 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum())

    assert y_true.sum() >= 30
    assert f1_score(labelled.predicted_fault) > max(
        0.85, f1_score(labelled.consumption_kwh > 5)
    )
    assert (
        fault_classifier.load_latest(
            spark, f"{lake.root}/models/fault_classifier"
        ).numFeatures
        == 4
    )


@pytest.mark.parametrize(
    "verdicts", [[], [(f"RD-{i:04}", False) for i in range(100)]], ids=["none", "alike"]
)
def test_fault_classifier_logs_fallback_to_fixed_threshold_without_both_classes(
    spark, tmp_path, caplog, verdicts
):
    data_dir = write_parquet(
        generate_edge_case_feeds() | {feeds.FAULT_LABELS: verdicts}, tmp_path
    )
    predictions = insights.fault_classifier(spark, data_dir, start=date(2024, 11, 1))
    assert set(
        to_sorted_tuples(predictions, "consumption_kwh > 5", "predicted_fault")
    ) == {(False, False), (True, True)}
    assert "no verdicts of both kinds" in caplog.text


def test_meter_forecasts_use_full_history(frame):
    start = date(2024, 11, 24)
    weekdays = [
        day for t in range(1, 30) if (day := start - timedelta(t)).weekday() < 5
    ]
    rows = [("M", day, 1.0) for day in weekdays] + [("M", date(1900, 1, 6), 9.0)]
    forecast = forecasts.forecast_meters(
        frame("meter_id string, date date, total_kwh double", rows), start
    )
    assert (
        to_sorted_tuples(forecast, "round(forecast_kwh, 6)")
        == [(1.0,)] * 5 + [(9.0,)] * 2
    )


def test_each_day_is_stored_as_a_small_sketch(spark, medium_dir, lake):
    estimates = as_pandas(
        insights.approx_active_meters(spark, medium_dir, target=lake.root)
    )
    readings = (
        run_reference_sql("conform_readings", medium_dir)
        .to_pandas()
        .dropna(subset=["meter_id", "read_timestamp"])
    )
    exact_counts = readings.groupby(readings.read_timestamp.dt.floor("D")).meter_id.agg(
        ["size", "nunique"]
    )
    daily_estimates = estimates[estimates.iloc[:, 0] == "day"].sort_values(
        estimates.columns[1]
    )
    np.testing.assert_allclose(daily_estimates.iloc[:, 2:], exact_counts, rtol=0.03)
    sketch_sizes = to_sorted_tuples(lake.read(tables.METER_SKETCHES), "length(sketch)")
    assert len(sketch_sizes) == len(exact_counts) and max(sketch_sizes) < (100_000,)


def test_every_reporting_meter_is_ranked_and_stored(spark, medium_dir, lake, clean):
    insights.unlabelled_anomaly_model(spark, medium_dir, target=lake.root)
    ranking = as_pandas(lake.read(tables.SUSPECT_METERS)).sort_values("suspicion_rank")
    assert ranking.suspicion_rank.tolist() == list(range(1, len(ranking) + 1))
    assert ranking.score.is_monotonic_decreasing
    assert (
        dict(zip(ranking.meter_id, ranking.reading_count, strict=True))
        == clean.meter_id.value_counts().to_dict()
    )


def test_top_suspects_match_field_confirmed_faults(spark, medium_dir):
    ranking = as_pandas(insights.field_meter_ranking(spark, medium_dir)).sort_values(
        "suspicion_rank"
    )
    is_faulty = (
        ranking.verdict[ranking.verdict.isin(["sound", "tampered", "stuck", "failing"])]
        != "sound"
    )
    assert is_faulty.mean() < 0.5 and is_faulty.head(is_faulty.sum()).mean() >= 0.8


def test_injected_faults_and_tampering_rank_highest(spark, frame):
    rng = np.random.default_rng(8)
    timestamps = pd.date_range("2024-10-01", periods=21 * 48, freq="30min", tz="UTC")
    base_kwh = {f"M{n}": rng.uniform(0.3, 2) for n in range(30)}
    usage = {
        meter_id: kwh * rng.lognormal(0, 0.2, len(timestamps))
        for meter_id, kwh in base_kwh.items()
    }
    usage["M1"][::40] *= 30
    usage["M2"][-7 * 48 :] *= 0.4
    usage["M3"][: 10 * 48] = base_kwh["M3"]
    usage["M4"] *= 0.1
    meter_dfs = (
        pd.DataFrame(
            {"meter_id": m, "read_timestamp": timestamps, "consumption_kwh": kwh}
        )
        for m, kwh in usage.items()
    )
    readings = spark.createDataFrame(
        table(
            READING_SCHEMA,
            [("R", *row) for row in pd.concat(meter_dfs).itertuples(index=False)],
        )
    )
    meters = frame(
        "meter_id string, account_id string, meter_type string, base_load_kw double",
        [
            (meter_id, "A" if meter_id != "M9" else None, "gas", 2 * kwh)
            for meter_id, kwh in base_kwh.items()
        ],
    )
    customers = frame("account_id string, segment string", [("A", "residential")])

    ranking = suspects.rank_suspects(
        readings.selectExpr("*", "false AS is_estimated"), meters, customers
    )
    actual = to_sorted_tuples(ranking, "suspicion_rank", "meter_id", "main_signal")
    assert [rank for rank, *_ in actual] == list(range(1, 31))
    expected_signals = {
        "M1": "spikes",
        "M2": "recent_drop",
        "M3": "stuck_days",
        "M4": "below_rating",
    }
    assert {meter_id: signal for _, meter_id, signal in actual[:4]} == expected_signals
