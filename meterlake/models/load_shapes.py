"""Cluster meters into peer groups by daily load shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from meterlake.functions.times import SLOTS_PER_DAY, slot_of_day
from meterlake.models.training import repartition_deterministically
from meterlake.operators.frames import aggregate_by
from meterlake.operators.sampling import DEFAULT_SEED
from meterlake.session import materialize

MAX_ITERATIONS = 200


def _collect_by_slot_sql(value_expr: str) -> str:
    """Build a SQL aggregate that collects one value per slot into an array ordered by slot."""
    return f"sort_array(collect_list(struct(slot, {value_expr} AS value))).value"


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean daily consumption and its `shape`, the share in each half-hour slot.

    Only meters with plausible readings in every slot and positive total consumption are included.
    """
    slot_means = aggregate_by(
        readings.filter("NOT is_implausible"),
        ["meter_id", slot_of_day("read_timestamp").alias("slot")],
        kwh="avg(consumption_kwh)",
    )
    profiles = aggregate_by(
        slot_means,
        ["meter_id"],
        daily_kwh="sum(kwh)",
        means=_collect_by_slot_sql("kwh"),
    )
    complete_profiles = profiles.filter(
        f"size(means) = {SLOTS_PER_DAY} AND daily_kwh > 0"
    )
    return complete_profiles.selectExpr(
        "meter_id", "daily_kwh", "transform(means, kwh -> kwh / daily_kwh) AS shape"
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each meter a `cluster` by running k-means to convergence."""
    materialized = materialize(shapes, "load-shapes")
    if len(materialized.select("shape").distinct().take(2)) < 2:
        return materialized.withColumn("cluster", lit(0))
    features_df = materialized.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-12,
        predictionCol="cluster",
    )
    return (
        kmeans.fit(repartition_deterministically(features_df, ["meter_id"]))
        .transform(features_df)
        .drop("features")
    )


def mean_shapes(clustered: DataFrame) -> DataFrame:
    """Compute the meter count and centroid (mean shape) of each cluster."""
    shares = clustered.selectExpr("cluster", "posexplode(shape) AS (slot, share)")
    slot_means = aggregate_by(
        shares, ["cluster", "slot"], meter_count="count(*)", share="avg(share)"
    )
    return aggregate_by(
        slot_means,
        ["cluster"],
        meter_count="max(meter_count)",
        mean_shape=_collect_by_slot_sql("share"),
    )


def distances_to_mean(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each meter's load shape to its cluster centroid."""
    squared_diffs = "zip_with(shape, mean_shape, (own, mean) -> pow(own - mean, 2))"
    # `centroids` has one row per cluster, so it is safe to broadcast.
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        "meter_id",
        "daily_kwh",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, next) -> sum + next)) AS distance",
    )
