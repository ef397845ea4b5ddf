"""Tests for temperature-based source mixing: exponent selection, token quotas and sample order."""

import math
import re
from collections import Counter

import pytest

from meterlake.llm import queries
from meterlake.llm.mixing import MixConfig, choose_exponent, mix_sources, plan_mix
from tests.compare import executed_plan, to_sorted_tuples
from tests.llm.made_up import generate_text, with_conflicting_columns
from tests.made_up import create_dataframe as frame_in

CORPUS_SCHEMA = "doc_id long, source string, text string"
SIZES = {9000: 1, 400: 2, 200: 1}
CORPUS = [
    (
        n,
        "web" if n % 10 < 7 else ("books", "code", None)[n % 10 - 7],
        generate_text(n, 5 + n % 13),
    )
    for n in range(600)
]


def weights(exponent: float) -> dict[int, float]:
    return {
        size: size**exponent
        / sum(count * other_size**exponent for other_size, count in SIZES.items())
        for size in SIZES
    }


def test_exponent_achieves_target_entropy():
    weight_by_size = weights(
        choose_exponent(SIZES, 10_000, MixConfig(target_entropy=0.8, max_repeats=100))
    )
    assert -sum(
        SIZES[size] * weight * math.log(weight, 4)
        for size, weight in weight_by_size.items()
    ) == pytest.approx(0.8)


def test_max_repeats_takes_precedence_over_target_entropy():
    weight_by_size = weights(
        choose_exponent(SIZES, 10_000, MixConfig(target_entropy=1.0, max_repeats=3))
    )
    assert weight_by_size[200] * 10_000 / 200 == pytest.approx(3)
    with pytest.raises(ValueError, match="passes"):
        choose_exponent(SIZES, 30_001, MixConfig(max_repeats=3))


def test_sources_meet_quotas_with_even_deterministic_interleaving(spark, harsh_spark):
    config = MixConfig(target_entropy=0.95, budget=9000, block_tokens=100)
    plan_df = plan_mix(frame_in(spark, CORPUS_SCHEMA, CORPUS), config)
    assert not re.search("Python|Pandas|Arrow", executed_plan(plan_df))
    samples = sorted(plan_df.collect(), key=lambda sample: (sample.block, sample.slot))
    rerun_df = plan_mix(
        frame_in(harsh_spark, CORPUS_SCHEMA, CORPUS[::-1]).repartition(5), config
    )
    assert Counter(rerun_df.collect()) == Counter(samples)

    tokens_by_source = Counter()
    for _, source, text in CORPUS:
        tokens_by_source[source] += len(text.split())
    for source, size in tokens_by_source.items():
        source_samples = [sample for sample in samples if sample.source == source]
        weight = size ** source_samples[0].exponent / sum(
            other_size ** source_samples[0].exponent
            for other_size in tokens_by_source.values()
        )
        assert source_samples[0].weight == pytest.approx(weight)
        assert sum(sample.tokens for sample in source_samples) == pytest.approx(
            weight * 9000, abs=17 / 2 + 1
        )
        samples_per_doc = Counter(sample.doc_id for sample in source_samples)
        epochs = weight * 9000 / size
        assert {samples_per_doc[row[0]] for row in CORPUS if row[1] == source} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        first_half_tokens = sum(
            sample.tokens
            for sample in samples[: len(samples) // 2]
            if sample.source == source
        )
        assert first_half_tokens == pytest.approx(weight * 4500, abs=200)

    slots_per_block = Counter(sample.block for sample in samples)
    assert [(sample.block, sample.slot) for sample in samples] == [
        (block, slot)
        for block in slots_per_block
        for slot in range(slots_per_block[block])
    ]


def test_handles_edge_case_rows(frame):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (2, None, ""),
        (None, None, "a b"),
        (3, None, "c"),
        (3, None, "c"),
        (4, None, long_text),
    ]
    docs_df = with_conflicting_columns(
        frame(CORPUS_SCHEMA, [*rows, (5, "wordless", " ")])
    )
    mixed_df = mix_sources(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "source", "text")) == Counter(
        rows
    )
    assert plan_mix(frame(CORPUS_SCHEMA, [])).collect() == []


def test_balanced_corpus_samples_each_document_exactly_once(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    assert to_sorted_tuples(
        queries.source_mix(spark, medium_dir), "doc_id", "exponent"
    ) == to_sorted_tuples(docs_df, "doc_id", "1D")
