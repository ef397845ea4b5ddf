"""Tests for shard assignment: balanced sizes, contiguous slots and few cross-shard links."""

import re
import zlib
from collections import Counter
from random import Random

import pytest

from meterlake.llm import queries
from meterlake.llm.sharding import assign_shards, equal_key_links
from tests.compare import executed_plan, to_sorted_tuples
from tests.llm.made_up import (
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.made_up import create_dataframe as frame_in

SIZED = "doc_id long, size long"
LINKS = "doc_id long, other_id long"


def validate_shard_assignments(sharded_df, num_shards: int) -> dict[int, int]:
    """Assert that slots are contiguous and shard sizes are balanced, and return the shard for each document ID."""
    rows = to_sorted_tuples(sharded_df, "shard", "slot", "doc_id", "coalesce(size, 0)")
    loads = Counter()
    next_slots = Counter()
    for shard, slot, _, size in rows:
        assert 0 <= shard < num_shards and slot == next_slots[shard]
        next_slots[shard] += 1
        loads[shard] += size
    max_doc_size = max(row[3] for row in rows)
    assert [loads[shard] for shard in range(num_shards)] == pytest.approx(
        [loads.total() / num_shards] * num_shards, abs=max_doc_size
    )
    return {doc_id: shard for shard, _, doc_id, _ in rows}


def test_colocates_communities_when_every_document_is_linked(frame):
    rng = Random(0)
    links = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(800)
        for _ in range(5)
    ]
    docs_df = frame(SIZED, [(node, rng.randint(50, 150)) for node in range(800)])
    shard_by_doc = validate_shard_assignments(
        assign_shards(docs_df, frame(LINKS, links), 4, max_steps=6), 4
    )
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.15 * len(links)


def test_splits_group_larger_than_a_shard(harsh_spark):
    rows = [
        (n, 100, "hot" if n % 3 == 0 else f"pair {n // 3}" if n < 90 else None)
        for n in range(900)
    ]
    docs_df = frame_in(harsh_spark, f"{SIZED}, key string", rows)
    shard_by_doc = validate_shard_assignments(
        assign_shards(docs_df, equal_key_links(docs_df, "key"), 6), 6
    )
    assert Counter(shard_by_doc[n] for n in range(0, 900, 3)).most_common(1)[0][1] > 120
    assert sum(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(1, 90, 3)) >= 28


def test_handles_edge_cases_and_empty_input(frame):
    docs_df = with_conflicting_columns(
        frame(SIZED, [(1, 5), (1, 5), (None, 5), (None, None), (2, 0), (3, 5)])
    )
    sharded_df = assign_shards(
        docs_df, frame(LINKS, [(1, 1), (2, 3), (3, 2), (2, 99), (None, 1)]), 2
    )
    validate_shard_assignments(sharded_df, 2)
    assert to_sorted_tuples(sharded_df, "doc_id", "size", "row_id") == to_sorted_tuples(
        docs_df, "doc_id", "size", "row_id"
    )
    assert assign_shards(frame(SIZED, []), frame(LINKS, []), 3).collect() == []


def test_computes_size_and_checksum_for_null_empty_and_long_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, generate_text(1, 200_000, "lake"))]
    sharded_df = queries.document_shards(
        spark, write_table(tmp_path, "documents", TEXT_SCHEMA, rows)
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert to_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected


def test_balances_real_documents_and_colocates_identical_texts(spark, medium_dir):
    sharded_df = queries.document_shards(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", executed_plan(sharded_df))
    shard_by_doc = validate_shard_assignments(sharded_df, 24)
    documents = to_sorted_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert len({(text, shard_by_doc[doc_id]) for doc_id, text in documents}) == len(
        {text for _, text in documents}
    )


def test_balances_shards_when_documents_approach_shard_size(spark, small_dir):
    sharded_df = queries.document_shards(spark, small_dir)
    loads = [load for _, load in sharded_df.groupBy("shard").sum("size").collect()]
    assert to_sorted_tuples(sharded_df, "max(size)")[0][0] > 0.9 * sum(loads) / 24
    assert loads == pytest.approx([sum(loads) / 24] * 24, rel=0.1)
