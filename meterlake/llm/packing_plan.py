"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Each pattern is repeated while enough pieces remain, so the running time and plan size depend on the
sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Exact-fit patterns can consume short pieces needed to pack the residuals. Until the sequence count reaches its
# lower bound, retry with these fractions of the exact-fit patterns, earliest first, and select the best plan.
EXACT_SHARES = (1.0, 0.9, 0.7, 0.4, 0.1)


class Pattern(NamedTuple):
    """A multiset of piece `lengths` and the number of `sequences` packed with it."""

    lengths: Counter[int]
    sequences: int


class _PieceInventory:
    """Remaining piece counts, with lookup tables counting the ways one, two or three lengths sum to each total."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        self._singles = (self.counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def longest(self, gap: int, reserved: Counter[int]) -> int:
        """Return the length of the longest unreserved piece that fits the gap, or 0 if there is none."""
        lengths = np.flatnonzero(self._singles[: gap + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved[length]
            ),
            0,
        )

    def complement(self, gap: int, reserved: Counter[int]) -> tuple[int, ...]:
        """Return the lengths of up to three unreserved pieces that fill the gap exactly, or an empty tuple."""
        for lengths in self._combinations(gap):
            if all(
                self.counts[length] >= reserved[length] + lengths.count(length)
                for length in lengths
            ):
                return lengths
        return ()

    def take(self, length: int, n_pieces: int) -> None:
        """Remove pieces from the inventory, updating the sum tables when a length is exhausted."""
        self.counts[length] -= n_pieces
        if not self.counts[length]:
            self._singles[length] = 0
            identity = np.ones(1, np.int64)
            _subtract(self._pairs, length, [2 * self._singles, identity])
            _subtract(
                self._triples, length, [3 * self._pairs, 3 * self._singles, identity]
            )

    def _combinations(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations summing to `gap`, preferring fewer, similar lengths to save short pieces for small gaps."""
        if self._singles[gap]:
            yield (gap,)
        if self._pairs[gap]:
            yield from (
                (first, gap - first) for first in self._firsts(gap, self._singles, 2)
            )
        if self._triples[gap]:
            for first in self._firsts(gap, self._pairs, 3):
                remainder = gap - first
                yield from (
                    (first, second, remainder - second)
                    for second in self._firsts(remainder, self._singles, 2)
                )

    def _firsts(
        self, gap: int, remainder_counts: np.ndarray, n_parts: int
    ) -> Iterator[int]:
        """Return available lengths up to `gap // n_parts`, longest first, that leave a sum in `remainder_counts`."""
        lengths = np.flatnonzero(self._singles[: gap // n_parts + 1])[::-1]
        return map(int, lengths[remainder_counts[gap - lengths] > 0])


def _subtract(sum_counts: np.ndarray, length: int, terms: list[np.ndarray]) -> None:
    """Subtract combinations using `length` once, twice and so on, in place. Each term counts the remaining parts."""
    for multiplicity, term in enumerate(terms, 1):
        affected = sum_counts[multiplicity * length :][: len(term)]
        affected -= term[: len(affected)]


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack every piece once: exact fits first, then best-fit decreasing for the residuals."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    lower_bound = -(
        -sum(length * count for length, count in length_counts.items()) // capacity
    )
    exact_patterns = list(find_exact_patterns(length_counts, capacity))
    plans = []
    for fraction in EXACT_SHARES:
        selected_patterns = exact_patterns[: round(fraction * len(exact_patterns))]
        residuals = Counter(length_counts)
        for lengths, n_sequences in selected_patterns:
            residuals.subtract(
                {length: count * n_sequences for length, count in lengths.items()}
            )
        plans.append(selected_patterns + pack_best_fit_decreasing(residuals, capacity))
        if sequence_count(plans[-1]) == lower_bound:
            break
    return min(plans, key=sequence_count)


def sequence_count(plan: list[Pattern]) -> int:
    return sum(pattern.sequences for pattern in plan)


def find_exact_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Pattern]:
    """Yield exact-fit patterns by starting with the longest piece and looking up a complement to fill the gap.

    If there is no complement, add the longest piece that fits and retry. A starting length whose
    sequence cannot be filled exactly is skipped.
    """
    inventory = _PieceInventory(length_counts, capacity)
    while first_length := inventory.longest(capacity, Counter()):
        lengths, gap = Counter([first_length]), capacity - first_length
        while gap:
            next_lengths = inventory.complement(gap, lengths)
            if not next_lengths and (filler := inventory.longest(gap, lengths)):
                # No complement exists until the gap is at most three times this length.
                next_lengths = (filler,) * max(
                    1,
                    min(gap // filler - 2, inventory.counts[filler] - lengths[filler]),
                )
            if not next_lengths:
                break
            lengths.update(next_lengths)
            gap -= sum(next_lengths)
        if gap:
            inventory.take(first_length, inventory.counts[first_length])
            continue
        n_sequences = int(
            min(inventory.counts[length] // count for length, count in lengths.items())
        )
        for length, count in lengths.items():
            inventory.take(length, count * n_sequences)
        yield Pattern(lengths, n_sequences)


def pack_best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack each piece, longest first, into the sequence with the smallest gap that fits it."""
    bins: list[tuple[int, Pattern]] = []

    def get_gap(entry: tuple[int, Pattern]) -> int:
        return entry[0]

    for length, n_pieces in sorted(length_counts.items(), reverse=True):
        while n_pieces:
            index = bisect_left(bins, length, key=get_gap)
            gap, (lengths, n_sequences) = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, (Counter(), n_pieces))
            )
            per_sequence = min(gap // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            insort(
                bins,
                (
                    gap - per_sequence * length,
                    Pattern(lengths + Counter({length: per_sequence}), n_filled),
                ),
                key=get_gap,
            )
            if lengths and n_filled < n_sequences:
                insort(
                    bins, (gap, Pattern(lengths, n_sequences - n_filled)), key=get_gap
                )
            n_pieces -= per_sequence * n_filled
    return [pattern for _, pattern in bins]
