"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.compare import executed_plan, to_sorted_tuples
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_table,
)

STAGES = dict(corpus_pipeline.STAGES)


def document(doc_id, text, lang="hill", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    document(1, None),
    document(2, ""),
    document(None, generate_text(1, 30)),
    document(3, generate_text(2, 30), lang=None),
    document(3, generate_text(2, 30), lang=None),
    document(4, generate_text(3, 40_000)),
]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("substring_dedup", [1, 2, 3, 3, 4, None]),
        ("source_mixing", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, frame, name, ids):
    docs_df = with_conflicting_columns(
        frame(
            DOCUMENT_SCHEMA, [(*row[:3], None, row[4]) for row in EDGE_CASE_DOCUMENTS]
        )
    )
    result_df = STAGES[name](spark, docs_df, "")
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
    assert to_sorted_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in ids]
    assert STAGES[name](spark, frame(DOCUMENT_SCHEMA, []), "").collect() == []


def test_language_id_without_labels_drops_only_documents_with_no_letters(spark, frame):
    docs_df = frame(
        DOCUMENT_SCHEMA, [document(1, "kato", lang=None), document(2, "12", lang=None)]
    )
    assert to_sorted_tuples(STAGES["language_id"](spark, docs_df, ""), "doc_id") == [
        (1,)
    ]


def test_substring_dedup_updates_length_and_drops_emptied_documents(spark, frame):
    passage = generate_text(1, 60)
    docs_df = frame(
        DOCUMENT_SCHEMA,
        [
            document(1, f"a {passage}"),
            document(2, f"b {passage} c"),
            document(3, passage),
        ],
    )
    deduped_df = STAGES["substring_dedup"](spark, docs_df, "")
    assert executed_plan(deduped_df).count("ArrowEvalPython") == 1
    assert to_sorted_tuples(deduped_df) == [
        document(1, f"a {passage}"),
        document(2, "b c"),
    ]


def test_substring_dedup_keeps_short_footer_only_in_first_document(spark, frame):
    rows = [
        document(n, f"{generate_text(n, 30)}\n{generate_text(0, 8, 'lake')}")
        for n in range(4)
    ]
    deduped_df = STAGES["substring_dedup"](spark, frame(DOCUMENT_SCHEMA, rows), "")
    assert to_sorted_tuples(deduped_df) == [
        rows[0],
        *(document(n, generate_text(n, 30)) for n in range(1, 4)),
    ]


def test_packed_output_reflects_every_stage(spark, tmp_path):
    rows = [document(n, generate_text(n, 100)) for n in range(40)]
    rows += [
        document(n, generate_text(n, 100, "lake"), "lake", "books")
        for n in range(40, 45)
    ]
    rows += [
        document(50, "αβγ δε " * 50, None, "books"),
        document(51, replace_random_words(rows[40][1], 0, 1), "lake", "books"),
        document(52, f"{generate_text(52, 40, 'lake')} {rows[41][1]}", "lake", "books"),
    ]
    pieces = to_sorted_tuples(
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
        ),
        "doc_id",
        "length",
    )
    ids = [doc_id for doc_id, _ in pieces]
    lengths = dict(pieces)
    assert 50 not in ids and 51 not in ids
    assert lengths[52] < lengths[41] / 2
    assert sum(doc_id < 40 for doc_id in ids) < 30 and ids.count(40) >= 3
