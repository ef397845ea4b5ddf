"""Tests for word tokenization, batching, running totals and connected components."""

import re
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.batches import iter_sorted_groups, iter_text_chunks
from meterlake.llm.components import connected_components
from meterlake.llm.frames import with_running_total
from meterlake.llm.words import Words
from tests.compare import to_sorted_tuples
from tests.made_up import create_dataframe as frame_in


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé𝒳 \t\n\x0b\x1c\xa0"), min_size=2))
def test_words_and_offsets_match_regex(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    indices = np.arange(len(words.codes))
    tokens = words.vocabulary.take(words.codes).to_pylist()
    actual = list(
        zip(
            words.text_of(indices),
            tokens,
            *words.extents(indices, indices),
            strict=True
        )
    )
    matches = (
        (row, match)
        for row, text in enumerate(texts[1:])
        for match in re.finditer("[^ \t-\r]+", text or "")
    )
    assert actual == [(row, match[0], *match.span()) for row, match in matches]


def test_chunks_are_bounded_and_preserve_all_text():
    texts = ["x" * size for size in (10, 5000, 10, 10, 700, 700, 0)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) < 1000 for chunk in chunks)


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [sum(map(len, group)) for group in iter_sorted_groups(batches, ["key"])] == [
        2,
        3,
        1,
    ]


def test_running_total_spans_range_partitions_of_large_group(scattered_spark):
    groups = {"hot": list(range(300)), "cold": [5, 6], "lone": [0]}
    df = frame_in(
        scattered_spark,
        "name string, n long",
        [(name, n) for name in groups for n in groups[name]],
    )
    expected = [
        (name, n, sum(values[:index]))
        for name, values in groups.items()
        for index, n in enumerate(values)
    ]
    assert to_sorted_tuples(
        with_running_total(df, "before", "n", ["name"], ["n"])
    ) == sorted(expected)


def test_connected_components_handles_long_chains_star_and_self_loop(frame):
    shuffled_nodes = Random(1).sample(range(1000, 1030), 30)
    edges = [
        *pairwise(range(-5, 60)),
        *pairwise(shuffled_nodes),
        *((500, leaf) for leaf in range(400, 420)),
        (7000, 7000),
    ]
    components = range(-5, 60), [*range(400, 420), 500], sorted(shuffled_nodes)
    expected = [(node, nodes[0]) for nodes in components for node in nodes]
    assert (
        to_sorted_tuples(
            connected_components(frame("doc_id long, other_id long", edges))
        )
        == expected
    )
