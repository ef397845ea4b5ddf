"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Shingles are assigned to buckets by hash. Each bucket encodes its minimum hash in a 16-bit register: the
leading-zero count and the most significant bits of the mantissa.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.words import HASH_MULTIPLIER, Words, string_hashes, window_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Maximum probability that a pair exactly at the threshold shares no LSH band. It drops steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_FRACTION_BITS = 53
# Each bucket's rank as a donor for every other bucket, used to fill empty buckets (densification).
_DONOR_RANKS = (
    np.random.default_rng(0)
    .random((BUCKETS, BUCKETS))
    .argsort(axis=0)
    .astype(np.uint16)
)
_DONORS = _DONOR_RANKS << BUCKET_BITS | np.arange(BUCKETS, dtype=np.uint16)[:, None]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than `shingle_size` words is a single shingle, and a text without words has none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = string_hashes(words.vocabulary)[words.codes]
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                window_hashes(word_hashes[start:end], max(1, end - start))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(
                np.concatenate(
                    (
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    )
                )
            )
    return shingle_sets


def build_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of sketch registers per shingle set. Each set must be sorted."""
    hashes = np.concatenate(shingle_sets)
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    register_indices = row_indices * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))

    fraction = (
        hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _FRACTION_BITS)
    )
    mantissa, exponent = np.frexp(np.maximum(fraction, 1).astype(np.float64))
    leading_zeros = _FRACTION_BITS - exponent
    truncated_mantissa = np.ldexp(mantissa - 0.5, MANTISSA_BITS + 1).astype(np.int32)
    registers = np.full(len(shingle_sets) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | truncated_mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that `MAX_FALSE_NEGATIVE_RATE` allows, to minimize false positives."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each LSH band of `band_width` registers. The sketches must come from non-empty sets.

    Empty buckets are filled from non-empty ones (densification), so that short texts have the same band
    collision probability as long ones.
    """
    source_buckets = np.tile(np.arange(BUCKETS), (len(registers), 1))
    for source_row, is_filled in zip(
        source_buckets, registers != EMPTY_REGISTER, strict=True
    ):
        np.copyto(
            source_row, _DONORS[is_filled].min(axis=0) % BUCKETS, where=~is_filled
        )
    densified = (
        np.take_along_axis(registers, source_buckets, axis=1) + (source_buckets << 16)
    ).view(np.uint64)

    num_bands = BUCKETS // band_width
    keys = np.tile(
        np.arange(num_bands, dtype=np.uint64) << np.uint64(32), (len(registers), 1)
    )
    for position in range(band_width):
        keys = (
            keys + densified[:, position * num_bands : (position + 1) * num_bands]
        ) * HASH_MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one sketch's estimated Jaccard similarity to each of the others, and the bucket count per estimate."""
    num_matches = np.count_nonzero(
        (other_registers == registers) & (registers != EMPTY_REGISTER), axis=1
    )
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of chance register collisions between disjoint sets of the given sizes."""
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    # Minima with the same leading-zero count fall in [bound, 2 * bound), which is split into equal-width bins.
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS // 2)
    joint_survival = np.exp(-(rate + other_rates) * lower_bounds)
    joint_density = (
        rate * other_rates / (rate + other_rates) * (joint_survival - joint_survival**2)
    )
    return BUCKETS * joint_density @ (lower_bounds / 2**MANTISSA_BITS)
