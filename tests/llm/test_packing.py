"""Tests for tokenization, packing plans and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import queries
from meterlake.llm.packing import assemble_sequences, pack_pieces
from meterlake.llm.packing_plan import (
    pack_best_fit_decreasing,
    find_exact_patterns,
    plan_sequences,
    sequence_count,
)
from meterlake.llm.tokens import TOKEN_DTYPE, CachingEncoder, tokenize_pieces
from tests.compare import to_sorted_tuples
from tests.llm.made_up import TEXT_SCHEMA, generate_text, with_conflicting_columns


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        starts = enumerate(range(0, len(ids), capacity))
        pieces.update(
            (doc_id, piece, start, ids[start : start + capacity].tobytes())
            for piece, start in starts
        )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that all sequences are contiguous and within capacity, and return their count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return len(end_offsets)


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    texts = [
        None,
        "",
        " \n",
        "It's ` a`` `b",
        "ΟΔΟΣ e\u0301 \u0301x",
        "a\xa0b \u2003 c\x1cd",
    ]
    texts += ["x<|endoftext|>y", generate_text(1, 900)]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoder = CachingEncoder(get_tokenizer_path(name).read_text())
    for batch in (texts[:3], texts, texts[::-1]):
        actual = [
            np.frombuffer(ids, TOKEN_DTYPE).tolist()
            for ids in encoder.encode(pa.array(batch))
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_plans_use_every_piece_once(counts):
    for plan in (plan_sequences(counts, 40), pack_best_fit_decreasing(counts, 40)):
        assert all(
            0 < sum(lengths.elements()) <= 40 and num_sequences > 0
            for lengths, num_sequences in plan
        )
        assert (
            sum(
                (
                    lengths
                    for lengths, num_sequences in plan
                    for _ in range(num_sequences)
                ),
                Counter(),
            )
            == counts
        )
    assert all(
        sum(lengths.elements()) == 40 for lengths, _ in find_exact_patterns(counts, 40)
    )
    assert sequence_count(pack_best_fit_decreasing(counts, 40)) == count_best_fit_bins(
        list(Counter(counts).elements()), 40
    )


def test_exact_patterns_use_fewer_sequences_than_best_fit():
    counts = {5: 100, 4: 100, 3: 300, 2: 100}
    assert (
        sequence_count(plan_sequences(counts, 10))
        == 200
        < sequence_count(pack_best_fit_decreasing(counts, 10))
    )


def test_plan_for_billions_of_pieces_is_compact_with_low_padding():
    rng = Random(0)
    sample = Counter(
        min(1024, 1 + int(rng.lognormvariate(5, 1))) for _ in range(20_000)
    )
    counts = {
        length: count * 10**6 + rng.randrange(10**6) for length, count in sample.items()
    }
    plan = plan_sequences(counts, 1024)
    assert len(plan) < 4 * 1024
    assert sequence_count(plan) * 1024 < 1.0005 * sum(
        length * count for length, count in counts.items()
    )


def test_edge_case_rows_round_trip(frame):
    rows = [(1, None), (2, ""), (None, "a b"), (3, "c d"), (3, "c d")]
    rows += [(4, "a " * 63), (5, "a " * 64), (6, generate_text(1, 30_000))]
    pieces_df = tokenize_pieces(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)),
        get_tokenizer_path(),
        max_tokens=64,
        end_id=1,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert Counter(
        to_sorted_tuples(packed_df, "doc_id", "piece", "start", "token_ids")
    ) == compute_expected_pieces(rows, 64)
    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, ids, row_id in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "token_ids", "row_id"
    ):
        assert (
            sequences[sequence_id][offset * TOKEN_DTYPE.itemsize :].startswith(ids)
            and row_id == "mine"
        )


def test_accepts_empty_input_and_rejects_invalid_lengths(frame):
    assert (
        pack_pieces(queries.build_training_pieces(frame(TEXT_SCHEMA, [])), 64).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            frame("doc_id long, piece int, length long", [(1, 0, 65), (2, 0, None)]), 64
        )


def test_real_documents_pack_into_minimum_sequence_count(spark, small_dir):
    packed_df = queries.packed_pieces(spark, small_dir)
    pieces = compute_expected_pieces(
        to_sorted_tuples(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        ),
        4096,
    )
    expected = sorted(
        (*piece_key, len(ids) // TOKEN_DTYPE.itemsize, zlib.crc32(ids))
        for *piece_key, ids in pieces
    )
    assert (
        to_sorted_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert validate_and_count_sequences(packed_df, 4096) == -(
        -sum(piece[3] for piece in expected) // 4096
    )
