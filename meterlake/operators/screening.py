"""Bloom filter pre-filtering for selective joins whose key set is too large to broadcast.

A Bloom filter of the keys is broadcast instead. It passes every matching row plus a few false positives,
so the exact join that follows shuffles only those. More keys raise the false positive rate, but never
cause false negatives. As in a join, a key with a null component matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from meterlake.operators.frames import aggregate_by

# Maximum number of 64-bit words (one per row) in the filter, enough for a few million keys. Must be a power of two.
FILTER_WORDS = 2**18

# Offsets of the 6-bit hash slices that select which bits a key sets in its word.
_BIT_PLACES = (40, 46, 52, 58)


def bloom_semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are in `lookup_df`, plus a few false positives. Key types must match."""
    return _join_bloom_filter(rows, lookup_df, keys, "semi")


def bloom_anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact complement of `bloom_semi_join`: rows that definitely have no match."""
    return _join_bloom_filter(rows, lookup_df, keys, "anti")


def nullify_bloom_misses(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return all rows, setting `key` to null for Bloom filter misses so they can be counted as one group."""
    joined = _join_bloom_filter(rows, lookup_df, [key], "left")
    return joined.withColumn(key, expr(f"IF(_bits IS NULL, NULL, {key})")).drop(
        "_word", "_bits"
    )


def _join_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"({key_hash} & {FILTER_WORDS - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in _BIT_PLACES
    )
    bloom_filter = aggregate_by(
        lookup_df.dropna(subset=keys),
        [expr(f"{word_index} AS _word")],
        _bits=f"bit_or({bit_mask})",
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (_bits | {bit_mask}) = _bits"),
        how,
    )
