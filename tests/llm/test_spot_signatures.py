"""Tests for SpotSigs fingerprints against a pure-Python reference implementation."""

import re
from random import Random

import pytest

from meterlake.llm.spot_signatures import (
    ANCHORS,
    SpotSigs,
    compare_versions,
    find_matches,
)
from tests.compare import executed_plan, to_sorted_tuples
from tests.llm.made_up import (
    TEXT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

TEXT_VERSIONS_SCHEMA = f"{TEXT_SCHEMA}, later string"


def compute_expected_signatures(text: str, method: SpotSigs) -> set[tuple]:
    def build_chain(anchor, following_words):
        content_words = [word for word in following_words if word not in method.anchors]
        return (
            anchor,
            *content_words[method.distance - 1 :: method.distance][
                : method.chain_words
            ],
        )

    words = re.findall(r"[^\W_]+", text.lower())
    anchored = {
        build_chain(word, words[index + 1 :])
        for index, word in enumerate(words)
        if word in method.anchors
    }
    signatures = anchored or {
        build_chain(word, words[index + 1 :]) for index, word in enumerate(words)
    }
    return signatures and signatures | {build_chain("", words)}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_article(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        rng.choice(ANCHORS) if rng.random() < 0.35 else word
        for word in generate_text(seed, num_words).split()
    )


@pytest.mark.parametrize("method", [SpotSigs(), SpotSigs(chain_words=3, distance=2)])
def test_similarity_matches_jaccard_of_reference_signatures(frame, method):
    pairs = [
        (
            generate_article(seed, 80),
            replace_random_words(generate_article(seed, 80), seed, seed),
        )
        for seed in range(12)
    ]
    pairs += [("The end of the", "THE END, of: the!"), ("x y z", "x y w")]
    pairs += [("", "?"), ("the", ""), ("für Öl", "Für öl")]
    versions_df = frame(
        TEXT_VERSIONS_SCHEMA, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    result_df = compare_versions(versions_df, "text", {"new": "later"}, method=method)
    assert not re.search("Python|Pandas|Arrow|Exchange", executed_plan(result_df))
    signature_pairs = [
        (
            compute_expected_signatures(text, method),
            compute_expected_signatures(new_text, method),
        )
        for text, new_text in pairs
    ]
    columns = (
        "document.doc_id",
        "length(fingerprint) / 16",
        "new.likeness",
        "fingerprint = new.fingerprint",
    )
    assert to_sorted_tuples(result_df, *columns, "new.near") == [
        (doc_id, len(a), jaccard(a, b), a == b, jaccard(a, b) >= 0.8)
        for doc_id, (a, b) in enumerate(signature_pairs)
    ]


def test_trailing_navigation_menu_does_not_affect_similarity(frame):
    text = f"{generate_article(1, 100)} final words"
    result_df = compare_versions(
        frame(TEXT_VERSIONS_SCHEMA, [(1, text, f"{text}\nHome | News | Login")]),
        "text",
        {"new": "later"},
    )
    assert to_sorted_tuples(result_df, "new.likeness") == [(1.0,)]


def test_handles_edge_cases_and_empty_input(frame):
    long_text = generate_article(2, 200_000)
    versions_df = with_conflicting_columns(
        frame(
            TEXT_VERSIONS_SCHEMA,
            [(None, None, ""), (1, "", None), (1, "", None), (2, long_text, long_text)],
        )
    )
    result_df = compare_versions(versions_df, "text", {"new": "later"})
    expected = [(1, True, 1.0), (1, True, 1.0), (2, False, 1.0), (None, True, 1.0)]
    assert (
        to_sorted_tuples(
            result_df, "document.doc_id", "fingerprint = ''", "new.likeness"
        )
        == expected
    )
    assert (
        compare_versions(
            frame(TEXT_VERSIONS_SCHEMA, []), "text", {"new": "later"}
        ).collect()
        == []
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(frame, threshold):
    texts = [
        replace_random_words(
            generate_article(seed % 3, 30 + 3 * (seed % 11)), seed, seed % 4
        )
        for seed in range(60)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (70, ""), (71, None)]
    corpus_df = with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    signatures = {
        doc_id: compute_expected_signatures(text, SpotSigs())
        for doc_id, text in rows
        if text
    }
    scored_pairs = {
        (a, b, jaccard(signatures[a], signatures[b]))
        for a in signatures
        if a is not None and a % 5 < 2
        for b in signatures
    }
    actual = to_sorted_tuples(
        find_matches(corpus_df.where("doc_id % 5 < 2"), corpus_df, threshold=threshold)
    )
    assert len(actual) == len(set(actual))
    assert set(actual) == {match for match in scored_pairs if match[2] >= threshold}
