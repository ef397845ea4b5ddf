"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Every vector is ranked on each curve by a range-partitioned sort. A query scans the blocks of ranks around
its own in half precision; the shortlists of all curves are merged and reranked on the original vectors.

The scan radius is calibrated to the target recall using the exact neighbours of a sample of queries.
Clustered vectors need a small radius; unstructured vectors need a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    xxhash64,
)

from meterlake.llm.batches import iter_sorted_groups
from meterlake.llm.frames import with_running_total
from meterlake.llm.hilbert import HilbertCurves
from meterlake.operators.frames import aggregate_by
from meterlake.session import materialize

MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 8, 8192
QUERIES_PER_MATMUL = 256
# Half precision can misorder close candidates, so rerank this many candidates per returned neighbour.
SHORTLIST_FACTOR = 3

_ROLE_COLUMNS = ["vec_id", "is_query", "candidate"]
_SCORED_SCHEMA = "query_id long, vec_id long, score double"
_VALID_VECTOR_SQL = """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. Grids are fitted on `sample_rows` vectors, and the radius on `sample_queries` queries.

    Setting `radius` (the number of ranks on either side of a query) skips calibration.
    """

    curves: int = 12
    target_recall: float = 0.95
    radius: int | None = None
    sample_rows: int = 4096
    sample_queries: int = 200
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `k` approximate nearest neighbours of each `is_query` row: `query_id`, `rank`, `vec_id`, `score`.

    The score is the double-precision cosine similarity of the original vectors; ties go to the smaller id.
    Self-matches and null ids are excluded, as are vectors that are null, empty, zero, or contain a null or
    non-finite value. Shorter vectors are zero-padded. For duplicate ids, the smallest vector is used.
    Other columns are ignored, and input without queries returns an empty result.
    """
    rows = vectors.select(
        vectors[id_column].cast("long"),
        vectors[vector_column],
        is_query.eqNullSafe(True),
    )
    valid_rows = rows.toDF("vec_id", "vector", "is_query").filter(_VALID_VECTOR_SQL)
    points = materialize(
        aggregate_by(
            valid_rows, ["vec_id"], vector="min(vector)", is_query="max(is_query)"
        ),
        "vectors",
    )
    dimensions, n_queries = points.selectExpr(
        "max(size(vector))", "count_if(is_query)"
    ).first()
    if not n_queries:
        return _select_top_k(
            points.selectExpr("vec_id AS query_id", "vec_id", "0D AS score").limit(0), k
        )

    points = materialize(_with_candidates(points, k), "candidates")
    sample = _sample(points, config.sample_rows, config.seed)
    curves = HilbertCurves.fit(
        _normalise_vectors(sample["vector"], dimensions), config.curves, config.seed
    )
    indexed = materialize(_build_index(points, curves, dimensions), "index")
    curve_ranks = materialize(_rank_on_curves(indexed, curves), "places")

    radius = max(
        k + 1,
        config.radius or _estimate_radius(points, curve_ranks, k, config, dimensions),
    )
    matches = _scan_windows(
        curve_ranks.join(indexed.select("vec_id", "unit"), "vec_id"),
        radius,
        SHORTLIST_FACTOR * k,
    )
    merged = aggregate_by(matches, ["query_id", "vec_id"], score="max(score)")
    return _select_top_k(
        _rerank(_select_top_k(merged, SHORTLIST_FACTOR * k), points, dimensions), k
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _sample(points: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    sampled = (
        points.orderBy(xxhash64("vec_id", lit(seed)))
        .limit(size)
        .select("vec_id", "vector")
    )
    return sampled.toArrow().combine_chunks().to_batches()[0]


def _normalise_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with L2-normalised rows."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return query and candidate rows. Among identical vectors, only the first `k` + 1 by id are candidates."""
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("vec_id")
    )
    candidates = (
        points.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    combined = candidates.selectExpr("*", "1 AS candidate").union(
        points.filter("is_query").selectExpr("*", "0")
    )
    return aggregate_by(
        combined,
        ["vec_id", "is_query"],
        vector="first(vector)",
        candidate="max(candidate)",
    )


def _build_index(
    points: DataFrame, curves: HilbertCurves, dimensions: int
) -> DataFrame:
    """Replace each vector with its Hilbert curve `keys` and its half-precision `unit` vector."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalise_vectors(batch["vector"], dimensions)
            keys, fp16_bytes = (
                [row.tobytes() for row in rows]
                for rows in (curves.keys(unit_vectors), unit_vectors.astype(np.float16))
            )
            yield pa.record_batch(
                {name: batch[name] for name in _ROLE_COLUMNS}
                | {"keys": keys, "unit": fp16_bytes}
            )

    return points.mapInArrow(
        index_batches,
        "vec_id long, is_query boolean, candidate int, keys binary, unit binary",
    )


def _rank_on_curves(indexed: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Rank rows on each `curve`, with `place` counting the preceding candidates. Identical vectors sort together."""
    entries = indexed.selectExpr(
        "*", f"explode(sequence(0, {len(curves.shifts) - 1})) AS curve"
    ).selectExpr(
        *_ROLE_COLUMNS,
        "curve",
        f"substr(keys, curve * {curves.key_bytes} + 1, {curves.key_bytes}) AS key",
        "hash(unit, curve) AS lot",
    )
    return with_running_total(
        entries, "place", "candidate", ["curve"], ["key", "lot", "vec_id"]
    ).drop("key", "lot")


def _estimate_radius(
    points: DataFrame,
    curve_ranks: DataFrame,
    k: int,
    config: CurveSearchConfig,
    dimensions: int,
) -> int:
    """Estimate the radius for the target recall from each true neighbour's minimum rank distance across curves."""
    sample = _sample(points.filter("is_query"), config.sample_queries, config.seed)
    query_ids = sample["vec_id"].to_numpy()
    queries = _normalise_vectors(sample["vector"], dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.select(["vec_id", "vector"]).sort_by("vec_id").columns
            yield from _shortlist(
                query_ids,
                queries,
                ids.to_numpy(),
                _normalise_vectors(vectors, dimensions),
                k,
            )

    # Safe to broadcast: these tables have at most one row per sampled query, neighbour and curve.
    ground_truth = broadcast(
        _select_top_k(
            points.filter("candidate = 1").mapInArrow(
                search_brute_force, _SCORED_SCHEMA
            ),
            k,
        )
    )
    query_ranks = broadcast(
        curve_ranks.selectExpr("vec_id AS query_id", "curve", "place AS origin").join(
            ground_truth, "query_id"
        )
    )
    distances = aggregate_by(
        curve_ranks.join(query_ranks, ["vec_id", "curve"]),
        ["query_id", "vec_id"],
        gap="min(abs(place - origin))",
    )
    return (
        distances.selectExpr(f"ceil(percentile(gap, {config.target_recall}))").first()[
            0
        ]
        or 0
    )


def _scan_windows(entries: DataFrame, radius: int, keep: int) -> DataFrame:
    """Replicate each query to the blocks its rank windows overlap, and return its top `keep` matches per block."""
    block_size = min(max(radius // 2, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    candidates = entries.filter("candidate = 1").selectExpr(
        "curve", f"place DIV {block_size} block", "0 asks", "vec_id", "unit"
    )
    blocks_sql = f"sequence(greatest(place - {radius}, 0) DIV {block_size}, (place + {radius}) DIV {block_size})"
    queries = entries.filter("is_query").selectExpr(
        "curve", f"explode({blocks_sql})", "1", "vec_id", "unit"
    )
    blocks = candidates.union(queries).repartition("curve", "block")
    return blocks.sortWithinPartitions("curve", "block", "asks", "vec_id").mapInArrow(
        partial(_scan, keep), _SCORED_SCHEMA
    )


def _scan(keep: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer one block's candidates at a time and score its queries batch by batch. Candidates must sort first."""

    def decode_vectors(
        rows: pa.RecordBatch | pa.Table,
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = (
            np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float16)
            .reshape(len(rows), -1)
            .astype(np.float64)
        )
        return rows["vec_id"].to_numpy(), vectors / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )

    for block in iter_sorted_groups(batches, ["curve", "block"]):
        candidates = []
        for batch in block:
            query_start = int(np.searchsorted(batch["asks"].to_numpy(), 1))
            if query_start:
                candidates.append(batch[:query_start])
            if candidates and query_start < len(batch):
                yield from _shortlist(
                    *decode_vectors(batch[query_start:]),
                    *decode_vectors(pa.Table.from_batches(candidates)),
                    keep,
                )


def _shortlist(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    keep: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `keep` matches, excluding itself. Candidates must be unit vectors sorted by id."""
    keep = min(keep, len(candidate_ids))
    for start in range(0, len(queries), QUERIES_PER_MATMUL):
        batch_query_ids = query_ids[start : start + QUERIES_PER_MATMUL]
        # Round away floating-point differences from summation order, so that identical vectors tie.
        scores = np.round(
            queries[start : start + QUERIES_PER_MATMUL] @ candidates.T, 12
        )
        scores[batch_query_ids[:, None] == candidate_ids] = -np.inf
        cutoff = np.partition(scores, -keep, axis=1)[:, [-keep]]
        is_above = scores > cutoff
        is_tied = (scores == cutoff) & np.isfinite(cutoff)
        rows, columns = np.nonzero(
            is_above
            | is_tied
            & (is_tied.cumsum(axis=1) + is_above.sum(axis=1, keepdims=True) <= keep)
        )
        yield pa.record_batch(
            {
                "query_id": batch_query_ids[rows],
                "vec_id": candidate_ids[columns],
                "score": scores[rows, columns],
            }
        )


def _rerank(pairs: DataFrame, points: DataFrame, dimensions: int) -> DataFrame:
    """Score pairs by the cosine similarity of their original vectors."""

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                _normalise_vectors(left, dimensions)
                * _normalise_vectors(right, dimensions)
            ).sum(axis=1)
        )

    queries = points.filter("is_query").selectExpr(
        "vec_id AS query_id", "vector AS asked"
    )
    vector_pairs = pairs.join(points.select("vec_id", "vector"), "vec_id").join(
        queries, "query_id"
    )
    return vector_pairs.select(
        "query_id", "vec_id", cosine_similarity("asked", "vector").alias("score")
    )
