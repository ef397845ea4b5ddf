"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`doc_id`, `other_id`), label each linked `doc_id` with its smallest reachable id, `component_id`.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Iterations alternate
    between ranking by id, which collapses a star in one step, and by a new hash, which shrinks any graph by a
    constant fraction, so even a chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.filter("doc_id != other_id"), "links")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        rank = (
            xxhash64("other_id", lit(len(mappings)))
            if len(mappings) % 2
            else col("other_id")
        )
        endpoints = explode(array("doc_id", "other_id"))
        candidates = edges.withColumn("node", endpoints).select(
            "node", endpoints.alias("other_id")
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(min_by("other_id", rank).alias("root")),
                "step",
            )
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, mappings[-1], "doc_id", "other_id"),
            mappings[-1],
            "other_id",
            "doc_id",
        )
        edges = materialize(contracted.filter("doc_id != other_id").distinct(), "links")
    if not mappings:
        return edges.toDF("doc_id", "component_id")

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(
            _replace_with_roots(mapping, roots, "root", "node"), "roots"
        )
    min_ids = roots.groupBy(col("root").alias("node")).agg(F.min("node").alias("root"))
    return _replace_with_roots(roots, min_ids, "root", "node").toDF(
        "doc_id", "component_id"
    )


def _replace_with_roots(
    df: DataFrame, mapping: DataFrame, column: str, salt_column: str
) -> DataFrame:
    """Replace the nodes in `column` with their roots from `mapping`, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(
        df,
        mapping.toDF(column, "_root"),
        column,
        spread=salt_column,
        lanes=LOW_SALT_FACTOR,
    )
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")
