"""Meter fault classifier trained on readings labeled by engineers.

A fault shows up as an isolated spike, whereas real high consumption ramps up and down gradually.
All features come from the reading's own meter-day, so a new day can be scored without any history,
and each window partition holds at most one row per second of the day.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions.times import utc_day
from meterlake.models.training import repartition_deterministically
from meterlake.operators.duplicates import READING_KEY, with_sort_key
from meterlake.operators.joins import lookup_join
from meterlake.operators.validation import MAX_PLAUSIBLE_KWH
from meterlake.session import materialize
from meterlake.sources.folders import HadoopFileSystem

# Offset added before the log transform to avoid ln(0).
FLOOR_KWH = 0.01

REGULARISATION = 0.001


def with_features(readings: DataFrame) -> DataFrame:
    """Add the `signals` feature array: log consumption and its excess over the daily mean and each adjacent reading."""
    keyed = with_sort_key(
        readings.withColumn("_day", utc_day("read_timestamp")), ["meter_id", "_day"]
    )
    day_window = "PARTITION BY _sort_key, meter_id, _day ORDER BY read_timestamp"
    windowed = keyed.selectExpr(
        "*", f"ln(consumption_kwh + {FLOOR_KWH}) AS _size"
    ).selectExpr(
        "*",
        f"avg(_size) OVER ({day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _level",
        f"lag(_size) OVER ({day_window}) AS _before",
        f"lead(_size) OVER ({day_window}) AS _after",
    )
    excess_exprs = (
        f"greatest(_size - {base}, 0)"
        for base in ("_level", "greatest(_before, _after)", "least(_before, _after)")
    )
    return windowed.selectExpr(
        *readings.columns, f"array(_size, {', '.join(excess_exprs)}) AS signals"
    )


def with_labels(readings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the `is_fault` label, which is null for unreviewed readings."""
    return lookup_join(
        readings, verdicts, "reading_id", spread="meter_id, read_timestamp"
    )


def train(readings: DataFrame, verdicts: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model to the clean readings that have a verdict. There is none without verdicts of both kinds."""
    with_date = readings.withColumn("date", utc_day("read_timestamp"))
    labeled = with_labels(with_date, verdicts).filter("is_fault IS NOT NULL")
    labeled = materialize(labeled.select(*READING_KEY, "date", "is_fault"), "reviewed")
    if labeled.select("is_fault").distinct().count() < 2:
        return None
    features_df = with_features(
        with_date.join(labeled.select("meter_id", "date"), ["meter_id", "date"], "semi")
    )
    examples = features_df.join(labeled, list(READING_KEY)).selectExpr(
        "signals", "double(is_fault) AS label"
    )
    examples = materialize(examples, "fault-examples")
    train_df = repartition_deterministically(examples, examples.columns).withColumn(
        "features", array_to_vector("signals")
    )
    return LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(train_df)


def score(model: LogisticRegressionModel, readings: DataFrame) -> DataFrame:
    """Add `fault_probability` and `predicted_fault`. Expects complete days of cleaned readings."""
    scored = model.transform(
        with_features(readings).withColumn("features", array_to_vector("signals"))
    )
    probability = vector_to_array(col("probability"))[1].alias("fault_probability")
    return scored.select(*readings.columns, probability).selectExpr(
        "*", "fault_probability >= 0.5 AS predicted_fault"
    )


def score_by_threshold(readings: DataFrame) -> DataFrame:
    """Flag readings above the plausibility limit, as a fallback for `score` with the same output columns."""
    exceeds_limit = f"consumption_kwh > {MAX_PLAUSIBLE_KWH}"
    return readings.selectExpr(
        "*",
        f"double({exceeds_limit}) AS fault_probability",
        f"{exceeds_limit} AS predicted_fault",
    )


def save_version(model: LogisticRegressionModel, model_dir: str) -> None:
    """Save the model as a new timestamped version under `model_dir`, retaining earlier versions."""
    model.save(f"{model_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")


def load_latest(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
    """Load the latest fully written model version from `model_dir`."""
    success_markers = HadoopFileSystem(spark, model_dir).matches(
        model_dir, "*/data/_SUCCESS"
    )
    if not success_markers:
        raise FileNotFoundError(f"{model_dir} holds no fault model.")
    return LogisticRegressionModel.load(
        max(success_markers).removesuffix("/data/_SUCCESS")
    )
