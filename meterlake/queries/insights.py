"""Summary statistics, anomaly detection, forecasts and machine learning models."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.models import fault_classifier as classifier
from meterlake.models import forecasts, load_shapes, suspects
from meterlake.operators import anomalies, plausibility, summaries
from meterlake.operators.conform import cast_columns
from meterlake.operators.star import join_meters
from meterlake.operators.validation import filter_to_registered_meters, sound_readings
from meterlake.periods import FORECAST_START, SCORING_START, WINDOW_START
from meterlake.queries.output import get_output_lakehouse
from meterlake.sources import feeds, tables

log = logging.getLogger(__name__)


def approx_active_meters(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct active meters per day, per month and overall."""
    sketches_df = summaries.build_daily_meter_sketches(
        open_dataset(spark, data_dir).conformed
    )
    return summaries.estimate_active_meters(
        get_output_lakehouse(spark, target).store(tables.METER_SKETCHES, sketches_df)
    )


def approx_energy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of consumption per reading by meter type, for assessing the plausibility limit."""
    dataset = open_dataset(spark, data_dir)
    readings_df = filter_to_registered_meters(
        dataset.sound_readings, dataset.meters, "meter_type"
    )
    return summaries.estimate_energy_quantiles(readings_df, "meter_type")


def heavy_meters(spark: SparkSession, data_dir: str, *, percent: int = 1) -> DataFrame:
    """Find the heavy-hitter meter IDs in the reading feeds."""
    heavy_hitters_df = summaries.find_heavy_hitters(
        open_dataset(spark, data_dir).conformed, "meter_id", percent
    )
    return heavy_hitters_df.withColumnRenamed("row_count", "row_estimate")


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect meter-days whose consumption deviates sharply from the meter's recent baseline."""
    dataset = open_dataset(spark, data_dir)
    return anomalies.detect_daily_anomalies(
        join_meters(dataset.daily_totals, dataset.meters)
    )


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings far above the baseline for their meter and time of day, even if below the fixed limit."""
    return anomalies.detect_reading_spikes(
        open_dataset(spark, data_dir).stored_clean_readings()
    )


def meter_plausibility_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a plausibility limit for each meter by iteratively trimming its spikes."""
    return plausibility.compute_plausibility_limits(
        open_dataset(spark, data_dir).clean_readings
    )


def forecast_meter_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    target: str | None = None,
) -> DataFrame:
    """Write and return each meter's daily consumption forecast for the week from `start`."""
    dataset = open_dataset(spark, data_dir)
    forecast_df = forecasts.forecast_meters(
        join_meters(dataset.daily_totals, dataset.meters), start
    )
    return get_output_lakehouse(spark, target).store(
        tables.METER_FORECASTS, forecast_df
    )


def forecast_regional_load(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = WINDOW_START,
    start: date = FORECAST_START,
    target: str | None = None,
) -> DataFrame:
    """Write and return each region's half-hourly load forecast for the week from `start`."""
    dataset = open_dataset(spark, data_dir)
    load_df = forecasts.regional_load(
        dataset.sound_readings, dataset.meters, dataset.customers
    )
    forecast_df = forecasts.forecast_regions(load_df, first_day, start)
    return get_output_lakehouse(spark, target).store(
        tables.REGIONAL_FORECASTS, forecast_df
    )


def load_shape_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, target: str | None = None
) -> DataFrame:
    """Cluster meters by daily load shape, and write each cluster's size and centroid."""
    shapes_df = load_shapes.load_shapes(open_dataset(spark, data_dir).clean_readings)
    clustered_df = load_shapes.cluster_shapes(shapes_df, clusters)
    centroids_df = get_output_lakehouse(spark, target).store(
        tables.LOAD_SHAPES, load_shapes.mean_shapes(clustered_df)
    )
    return load_shapes.distances_to_mean(clustered_df, centroids_df)


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SCORING_START,
    target: str | None = None,
) -> DataFrame:
    """Train a fault classifier on labelled readings before `start`, save it, and score readings from `start` on.

    Training requires labels from both classes; otherwise a warning is logged and scoring uses the fixed limit.
    """
    dataset = open_dataset(spark, data_dir)
    labels_df = dataset.raw(feeds.FAULT_LABELS)
    readings_df = dataset.stored_clean_readings().selectExpr(
        "reading_id", "meter_id", "read_timestamp", "consumption_kwh"
    )
    in_training_period = f"read_timestamp < TIMESTAMP '{start} 00:00:00Z'"
    scoring_df = classifier.with_labels(
        readings_df.filter(f"NOT {in_training_period}"), labels_df
    )
    # A reading ID can appear on both sides of `start`; exclude its label from training to prevent leakage.
    holdout_ids_df = (
        scoring_df.filter("is_fault IS NOT NULL").select("reading_id").distinct()
    )
    model = classifier.train(
        readings_df.filter(in_training_period),
        labels_df.join(holdout_ids_df, "reading_id", "anti"),
    )
    if model is None:
        log.warning(
            "There are no verdicts of both kinds before %s; scoring by the plausibility limit.",
            start,
        )
        return classifier.score_by_threshold(scoring_df)

    model_dir = f"{get_output_lakehouse(spark, target).root}/models/fault_classifier"
    classifier.save_version(model, model_dir)
    return classifier.score(classifier.load_latest(spark, model_dir), scoring_df)


def unlabelled_anomaly_model(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write and return every reporting meter, ranked by suspected fault or tampering."""
    dataset = open_dataset(spark, data_dir)
    ranked_df = suspects.rank_suspects(
        dataset.sound_readings, dataset.meters, dataset.customers
    )
    return get_output_lakehouse(spark, target).store(tables.SUSPECT_METERS, ranked_df)


def field_meter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meters read on site visits with the unsupervised anomaly model, and join the testers' latest verdicts.

    The verdicts are not an input to the ranking; they are only used to evaluate it.
    """
    dataset = open_dataset(spark, data_dir)
    typed_df = cast_columns(
        dataset.raw(feeds.FIELD_READINGS),
        {"read_timestamp": "timestamp", "consumption_kwh": "double"},
    )
    ranked_df = suspects.rank_suspects(
        sound_readings(typed_df), dataset.meters, dataset.customers
    )
    return ranked_df.join(
        suspects.get_latest_verdicts(dataset.raw(feeds.METER_VERDICTS)),
        "meter_id",
        "left",
    )
