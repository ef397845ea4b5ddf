"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from meterlake.llm import hyperminhash, near_duplicates, queries, sql
from meterlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.made_up import (
    TEXT_SCHEMA,
    replace_random_words,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.made_up import create_dataframe as frame_in

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def deduplicate_brute_force(texts: list[str], config: SimilarityConfig) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(rb"\S+", text.encode().lower())
        shingle_size = config.shingle_words
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets, component_ids = [extract_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(config.threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def generate_borderline_corpus() -> list[str]:
    """Generate clusters straddling the similarity threshold, a chain of edits, and texts sharing boilerplate."""
    texts = [
        replace_random_words(generate_text(1, 140), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    texts += [
        generate_text(2, 200),
        *(replace_random_words(generate_text(2, 200), seed, 4) for seed in range(30)),
    ]
    chain = [generate_text(3, 120)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts += (
        chain[::2]
        + chain[1::2]
        + [
            f"{generate_text(4, 40)} {generate_text(seed, 1 + seed % 9)}"
            for seed in range(100, 140)
        ]
    )
    return texts + [
        texts[5].upper(),
        texts[5].replace(" ", "\n "),
        "a b",
        "A  b",
        "a",
        "É b",
        "é b",
        "",
        " ",
    ]


@pytest.mark.parametrize(
    ("likeness", "block_documents"),
    [(SimilarityConfig(3, 0.85), 6), (SimilarityConfig(), 500)],
)
def test_groups_match_brute_force(harsh_spark, likeness, block_documents):
    texts = generate_borderline_corpus()
    docs_df = frame_in(harsh_spark, TEXT_SCHEMA, list(enumerate(texts)))
    result_df = find_near_duplicates(docs_df, likeness, block_documents=block_documents)
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == deduplicate_brute_force(
        texts, likeness
    )


def test_large_clusters_and_shared_boilerplate_resolve_without_block_pairs(
    frame, monkeypatch
):
    template = generate_text(1, 170)
    pair_counts = []
    original_block_pairs = near_duplicates._block_pairs
    originals = [f"{template} {generate_text(seed, 30)}" for seed in (2, 3)]
    texts = [
        replace_random_words(originals[seed % 2], seed, 2 if seed % 9 else 8)
        for seed in range(120)
    ]
    texts += originals + [
        f"{template} {generate_text(seed, 45)}" for seed in range(10, 50)
    ]

    def spy_block_pairs(*args):
        pair_counts.append(original_block_pairs(*args).count())
        return original_block_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    result_df = find_near_duplicates(
        frame(TEXT_SCHEMA, list(enumerate(texts))), block_documents=10
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == deduplicate_brute_force(
        texts, SimilarityConfig()
    )
    assert pair_counts == [0]


def test_similarity_threshold_is_inclusive(frame):
    words = [f"w{index}" for index in range(41)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:37])
    ]
    result_df = find_near_duplicates(
        frame(TEXT_SCHEMA, list(enumerate(texts))), SimilarityConfig(1, 0.85)
    )
    assert to_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("size", [30, 3000, 300_000])
def test_sketches_estimate_jaccard_across_cardinalities(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    registers = hyperminhash.build_sketches(
        [np.sort(hashes[offset : offset + size]) for offset in (0, 0, size // 3, size)]
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.full(3, size)
    )
    assert estimates == pytest.approx([1, 0.5, 0], abs=0.1)


def test_expected_collisions_match_observed_for_random_sets():
    rng = np.random.default_rng(0)
    registers = hyperminhash.build_sketches(
        [np.sort(rng.integers(0, 2**64, 4000, np.uint64)) for _ in range(300)]
    )
    observed = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    assert hyperminhash.expected_collisions(4000, np.array([4000]))[0] == pytest.approx(
        observed, rel=0.1
    )


def test_handles_edge_case_rows(frame):
    text = generate_text(1, 50)
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (None, text),
        (4, text),
        (4, text),
        (5, text),
        (6, long_text),
        (7, f"x {long_text}"),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 6),
        (None, None),
    ]
    assert (
        to_sorted_tuples(find_near_duplicates(docs_df), "doc_id", "component_id")
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduplicated_df, "doc_id", "row_key") == [
        (doc_id, "mine") for doc_id in (1, 2, 3, 4, 6, None)
    ]


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicates(frame(TEXT_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS_SQL, medium_dir, "documents")
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)
