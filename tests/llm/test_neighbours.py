"""Tests for approximate nearest neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterlake.llm import queries
from meterlake.llm.hilbert import hilbert_keys
from meterlake.llm.neighbours import CurveSearchConfig, nearest_neighbours
from tests.compare import to_sorted_tuples
from tests.llm.made_up import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(
    neighbours_df, rows: list[tuple], query_stride: int, k: int
) -> float:
    """Return recall@k, asserting that ranks and cosine scores are correct. Vector IDs must be sequential from 0."""
    vectors = np.array([vector for _, vector in rows], np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = to_sorted_tuples(neighbours_df)
    hits = []
    for query_id in range(0, len(rows), query_stride):
        scores = unit_vectors @ unit_vectors[query_id]
        scores[query_id] = -2
        _, ranks, neighbour_ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and list(actual_scores) == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(scores[list(neighbour_ids)], abs=1e-14)
        hits.extend(np.isin(np.argsort(-scores)[:k], neighbour_ids))
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 6), (4, 3), (7, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = np.array(
        [
            int.from_bytes(key.tobytes()) >> (-axes * bits % 8)
            for key in hilbert_keys(cells, bits)
        ]
    )
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_small_radius_gives_high_recall_on_clustered_vectors(frame):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 32))[rng.permutation(3000) % 300] + rng.normal(
        0, 0.2, (3000, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        frame(VECTOR_SCHEMA, rows),
        col("vec_id") % 20 == 0,
        5,
        CurveSearchConfig(radius=8),
    )
    assert compute_recall(neighbours_df, rows, 20, 5) > 0.97


def test_calibrated_radius_generalizes_to_unsampled_queries(frame):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(3000, 24)).tolist()))
    neighbours_df = nearest_neighbours(
        frame(VECTOR_SCHEMA, rows),
        col("vec_id") % 10 == 0,
        5,
        CurveSearchConfig(sample_queries=60),
    )
    assert compute_recall(neighbours_df, rows, 10, 5) >= 0.9


def test_recall_on_real_embeddings(spark, medium_dir):
    rows = to_sorted_tuples(
        queries.read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    assert (
        compute_recall(queries.embedding_neighbours(spark, medium_dir), rows, 50, 5)
        >= 0.9
    )


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 3e38]),
        (1, [-1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(
            VECTOR_SCHEMA,
            rows + [(10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)],
        )
    )
    neighbours_df = nearest_neighbours(vectors_df, col("vec_id") % 10 == 0, 5)
    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]


def test_large_duplicate_group_returns_lowest_ids_with_small_radius(frame):
    random_vectors = np.random.default_rng(2).normal(size=(900, 8))
    rows = [
        (n, (random_vectors[n] if n % 3 else random_vectors[0]).tolist())
        for n in range(900)
    ]
    neighbours_df = nearest_neighbours(
        frame(VECTOR_SCHEMA, rows),
        col("vec_id") % 30 == 0,
        5,
        CurveSearchConfig(radius=1),
    )
    expected = [
        (query_id, 3 * (n + (query_id == 0)))
        for query_id in range(0, 900, 30)
        for n in range(5)
    ]
    assert to_sorted_tuples(neighbours_df, "query_id", "vec_id") == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_neighbours_returns_empty_result_with_expected_schema(frame, rows):
    neighbours_df = nearest_neighbours(frame(VECTOR_SCHEMA, rows), lit(True), 5)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.collect() == []
