"""Tests for language identification: Viterbi decoding against brute force, and accuracy on held-out text."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.language_id import fit_language_model
from meterlake.llm.viterbi import viterbi_decode
from tests.compare import executed_plan, to_sorted_tuples
from tests.llm.made_up import (
    SYLLABLES,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_dataframe as frame_in

LABELLED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(3)
    ]
    edge_case_rows = [
        (None, generate_text(9, 50), "hill"),
        (7, None, "lake"),
        (8, generate_text(8, 50), None),
        (9, "12 34", "sums"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            frame_in(spark, LABELLED_TEXT_SCHEMA, rows + edge_case_rows)
        )
    )


def detect(frame, model, texts):
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, list(enumerate(texts))))
    return [
        prediction
        for _, prediction in sorted(
            docs_df.select("doc_id", model.detect("text")).collect()
        )
    ]


@pytest.mark.parametrize("penalty", [0, 7, 40, 10_000])
def test_viterbi_labels_maximize_total_score(penalty):
    bounds = np.cumsum([0, 0, 1, 127, 128, 0, 700, 3, 0])
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (3, bounds[-1]), dtype=np.int32
    )
    labels = viterbi_decode(scores, bounds, penalty)
    for start, end in pairwise(bounds):
        best_scores = np.zeros(3)
        for position in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, position]
            )
        path = labels[start:end]
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_multilingual_text_is_split_into_language_spans(frame, model):
    segments = [
        ("hill", generate_text(20, 15)),
        ("lake", generate_text(21, 60, "lake")),
        ("steppe", "жа"),
        ("hill", generate_text(22, 12)),
    ]
    text = " \n".join(segment for _, segment in segments)
    (prediction,) = detect(frame, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "lake"
    assert prediction.score == pytest.approx(
        sum(map(str.isalpha, segments[1][1])) / prediction.letters
    )


def test_single_loanword_does_not_start_new_span(frame, model):
    (prediction,) = detect(
        frame,
        model,
        [
            f"{generate_text(30, 20)} {generate_text(31, 1, 'lake')} {generate_text(32, 20).upper()}"
        ],
    )
    assert [span.lang for span in prediction.spans] == ["hill"]


def test_handles_edge_case_texts(frame, model):
    texts = [None, "", " \n", "12 + 3 = ?", "αβγ δε", generate_text(1, 300_000)]
    *no_letter_results, unseen_script_result, long_text_result = detect(
        frame, model, texts
    )
    assert model.languages == ("hill", "lake", "steppe")
    assert all(result == ("und", 0.0, 0, []) for result in no_letter_results)
    assert unseen_script_result[:3] == ("hill", 0.0, 5)
    assert (
        long_text_result.lang,
        long_text_result.score,
        len(long_text_result.spans),
    ) == ("hill", 1.0, 1)


def test_ties_are_broken_alphabetically(frame):
    tied_model = fit_language_model(
        frame(
            LABELLED_TEXT_SCHEMA,
            [(1, generate_text(1, 50), "b"), (2, generate_text(1, 50), "a")],
        )
    )
    assert detect(frame, tied_model, [generate_text(2, 20)])[0][:2] == ("a", 0.5)


def test_language_is_undetermined_without_training_data(frame):
    empty_model = fit_language_model(frame(LABELLED_TEXT_SCHEMA, []))
    assert detect(frame, empty_model, ["kato"]) == [("und", 0.0, 4, [])]
    assert detect(frame, empty_model, []) == []


def test_classifies_held_out_documents_without_shuffle(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir)
    assert "Exchange" not in executed_plan(predictions_df)
    joined_df = predictions_df.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = to_sorted_tuples(
        joined_df, "doc_id", "held_out", "lang_pred = lang", "score"
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1) and 0 <= score <= 1
        for doc_id, is_held_out, _, score in rows
    )
    assert (
        np.mean([is_correct for _, is_held_out, is_correct, _ in rows if is_held_out])
        > 0.97
    )
