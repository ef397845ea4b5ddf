"""Tests for line and passage deduplication against a brute-force reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from meterlake.llm import queries
from meterlake.llm.repeated_text import cut_spans, remove_repeated_text
from tests.compare import to_sorted_tuples
from tests.llm.made_up import TEXT_SCHEMA, generate_text, with_conflicting_columns
from tests.made_up import create_dataframe as frame_in


def compute_retained_words(
    texts: list[str], min_words: int, passage_words: int
) -> list[list[str]]:
    seen_lines = set()
    seen_windows = set()
    retained_words = []
    line_counts = Counter(
        tuple(line.split()) for text in texts for line in text.lower().split("\n")
    )
    for text in texts:
        words, removed_indices, start = text.lower().split(), set(), 0
        for line in (tuple(line.split()) for line in text.lower().split("\n")):
            if len(line) * line_counts[line] >= min_words and line in seen_lines:
                removed_indices.update(range(start, start + len(line)))
            seen_lines.add(line)
            start += len(line)
        windows = [
            hash(tuple(words[start : start + passage_words]))
            for start in range(len(words) - passage_words + 1)
        ]
        first_offsets = {}
        for start, window in enumerate(windows):
            if (
                window in seen_windows
                or first_offsets.setdefault(window, start) + passage_words <= start
            ):
                removed_indices.update(range(start, start + passage_words))
        seen_windows.update(windows)
        retained_words.append(
            [
                word
                for index, word in enumerate(text.split())
                if index not in removed_indices
            ]
        )
    return retained_words


def remove_spans(text: str, spans) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize("passage_words", [3, 12])
def test_removes_all_but_first_occurrence(harsh_spark, passage_words):
    rng = Random(passage_words)
    passages = [
        generate_text(seed, rng.randint(1, 30), "lake") for seed in range(25)
    ] + ["la " * 30, "LA li " * 9]
    texts = [
        "".join(
            rng.choice([*passages, *[generate_text(rng.random(), 7)] * 9])
            + rng.choice(" \n")
            for _ in range(8)
        )
        for _ in range(40)
    ]
    docs_df = frame_in(harsh_spark, TEXT_SCHEMA, list(enumerate(texts)))
    actual = sorted(
        remove_repeated_text(
            docs_df, min_words=2, passage_words=passage_words
        ).collect()
    )
    assert [row.text.split() for row in actual] == compute_retained_words(
        texts, 2, passage_words
    )
    assert all(
        remove_spans(row.document.text, row.removed) == row.text for row in actual
    )


def test_query_matches_reference_on_real_documents(spark, small_dir):
    texts = [
        text
        for _, text in to_sorted_tuples(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    ]
    actual = sorted(queries.texts_without_repeats(spark, small_dir).collect())
    expected = compute_retained_words(texts, 20, 50)
    assert [row.text.split() for row in actual] == expected
    assert [
        len(text) - len(row.text) for text, row in zip(texts, actual, strict=True)
    ] == [row[2] for row in actual]
    long_span_doc_count = 0
    for text, words, row in zip(texts, expected, actual, strict=True):
        assert (row.text == text) == (words == text.split())
        long_span_doc_count += any(
            len(text[start:end].split()) >= 20 for start, end in row.removed_spans
        )
    assert 0 < long_span_doc_count < len(actual) / 4


@pytest.mark.parametrize(
    ("words", "uses"), [(1, 20), (2, 10), (9, 3), (10, 2), (19, 2)]
)
def test_removes_short_lines_only_when_frequent(frame, words, uses):
    footer = generate_text(1, words, "lake")
    rare_line = generate_text(2, words, "steppe")
    bodies = [
        generate_text(0, 5),
        *(f"{rare_line}\n{generate_text(n, 5)}" for n in range(1, uses)),
    ]
    rows = [(n, f"{body}\n{footer}") for n, body in enumerate(bodies)]
    expected = [rows[0], *enumerate(bodies[1:], 1)]
    # The duplicate row does not count as another occurrence of the rare line.
    result_df = remove_repeated_text(frame(TEXT_SCHEMA, [*rows, rows[-1]]))
    assert to_sorted_tuples(result_df, "document.doc_id", "text") == [
        *expected,
        expected[-1],
    ]


def test_deduplicates_passages_within_a_document(frame):
    passage = generate_text(1, 70)
    min_passage = generate_text(2, 50)
    too_short = generate_text(3, 49)
    cases = [
        (f"é {passage} b {passage.upper()} c {passage}", f"é {passage} b c"),
        (f"{min_passage} {min_passage}", min_passage),
        (f"{too_short} b {too_short}", f"{too_short} b {too_short}"),
        ("la " * 99, "la " * 99),
        ("li " * 100, " ".join(["li"] * 50)),
        ("do re mi " * 5000, " ".join(["do re mi"] * 17)),
    ]
    result_df = remove_repeated_text(
        frame(TEXT_SCHEMA, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert to_sorted_tuples(result_df, "document.doc_id", "text") == [
        (n, expected) for n, (_, expected) in enumerate(cases)
    ]


def test_paragraph_dedup_normalises_text_and_keeps_best_ranked(frame):
    rows = [
        (1, "Intro\n\nＡll rights\nreserved\n\nEnd", 9),
        (2, "all  RIGHTS reserved\n\nEnd\nof it", 3),
    ]
    docs_df = frame(f"{TEXT_SCHEMA}, age int", rows)
    result_df = remove_repeated_text(
        docs_df, unit="paragraph", min_words=1, passage_words=None, rank_column="age"
    )
    assert to_sorted_tuples(result_df, "document.doc_id", "text") == [
        (1, "Intro\n\nEnd"),
        (2, rows[1][1]),
    ]


@pytest.mark.parametrize(
    ("marked", "left"),
    [
        ("a X b", "a b"),
        ("a X\nb", "a\nb"),
        ("a\nX b", "a\nb"),
        (" X\na\nX ", "a"),
        ("a X X b X", "a b"),
        (" X ", ""),
    ],
)
def test_cut_spans_keeps_stronger_separator(marked, left):
    assert (
        cut_spans(marked, [match.span() for match in re.finditer("X", marked)])[0]
        == left
    )


def test_handles_edge_cases_and_empty_input(frame):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"x {passage}"),
        (3, passage),
        (3, passage),
        (4, f"{long_text} {passage}"),
    ]
    result_df = remove_repeated_text(with_conflicting_columns(frame(TEXT_SCHEMA, rows)))
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, passage, 0),
        (3, passage, 0),
        (4, long_text, 1),
        (None, "x", 1),
    ]
    assert (
        to_sorted_tuples(result_df, "document.doc_id", "text", "size(removed)")
        == expected
    )
    assert remove_repeated_text(frame(TEXT_SCHEMA, [])).collect() == []
