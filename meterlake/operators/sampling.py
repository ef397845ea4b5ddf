"""Exact-size random sampling that is deterministic for a given input and seed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterlake.functions.hashing import RANDOM_HASH_BITS, random_hash
from meterlake.operators.frames import aggregate_by

DEFAULT_SEED = 42

# Each pass counts hashes in 2 ** 12 buckets, which bounds the data collected to the driver.
_BITS_PER_PASS = 12


def compute_sample_size(row_count: int, rate: float) -> int:
    """Return `floor(row_count * rate)`, avoiding floating-point error."""
    if not 0 <= rate <= 1:
        raise ValueError(f"A rate must lie between 0 and 1, not {rate}.")
    return int(row_count * Fraction(str(rate)))


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    rate: float,
    seed: int = DEFAULT_SEED,
    flag_col: str = "is_sampled",
) -> DataFrame:
    """Add `flag_col`, true for a uniform sample of exactly `compute_sample_size(count, rate)` rows."""
    return flag_samples(
        df, keys, {flag_col: compute_sample_size(df.count(), rate)}, seed
    )


def flag_samples(
    df: DataFrame, keys: Sequence[str], sample_sizes: Mapping[str, int], seed: int
) -> DataFrame:
    """Add one flag column per entry in `sample_sizes`, each marking an independent sample of that size.

    `keys` must uniquely identify each row. The rows with the lowest key hashes are selected. The hash
    threshold is found from histograms, so rows are neither sorted nor shuffled. The input is scanned
    several times and should be materialized first.
    """
    hashed_df = df.withColumns(
        {flag: random_hash(keys, seed, flag) for flag in sample_sizes}
    )
    thresholds = _find_hash_thresholds(hashed_df, sample_sizes)
    return hashed_df.withColumns(
        {flag: expr(f"{flag} <= {threshold}") for flag, threshold in thresholds.items()}
    )


@dataclass
class _RankSearch:
    """Radix selection state for finding the `rank`-th smallest hash whose leading bits are `prefix`."""

    rank: int
    prefix: int = 0

    def narrow(self, histogram: Mapping[int, int]) -> bool:
        """Narrow the search to the bucket containing the target hash; return whether it ranks last there."""
        for bucket, size in sorted(histogram.items()):
            if self.rank <= size:
                self.prefix = bucket
                return self.rank == size
            self.rank -= size
        raise ValueError("The sample is larger than the rows to draw it from.")


def _find_hash_thresholds(
    hashed_df: DataFrame, sample_sizes: Mapping[str, int]
) -> dict[str, int]:
    """Find an inclusive threshold per hash column that selects exactly the requested number of rows."""
    thresholds = {flag: -1 for flag, size in sample_sizes.items() if size == 0}
    searches = {
        flag: _RankSearch(size) for flag, size in sample_sizes.items() if size > 0
    }
    shift = RANDOM_HASH_BITS
    while searches:
        if shift == 0:
            raise ValueError("The sample cannot be cut between rows with equal keys.")
        next_shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _compute_prefix_histograms(hashed_df, searches, shift, next_shift)
        for flag in list(searches):
            if searches[flag].narrow(histograms.get(flag, {})):
                thresholds[flag] = ((searches.pop(flag).prefix + 1) << next_shift) - 1
        shift = next_shift
    return thresholds


def _compute_prefix_histograms(
    hashed_df: DataFrame,
    searches: Mapping[str, _RankSearch],
    shift: int,
    next_shift: int,
) -> dict[str, dict[int, int]]:
    """Count the hashes matching each search's current prefix, grouped by the next, longer prefix."""
    buckets = hashed_df.selectExpr(
        *(
            f"IF(shiftright({flag}, {shift}) = {search.prefix}, shiftright({flag}, {next_shift}), NULL) AS {flag}"
            for flag, search in searches.items()
        )
    )
    unpivoted_df = buckets.unpivot([], list(searches), "flag", "bucket").filter(
        "bucket IS NOT NULL"
    )
    histograms: dict[str, dict[int, int]] = {}
    for flag, bucket, size in aggregate_by(
        unpivoted_df, ["flag", "bucket"], size="count(*)"
    ).collect():
        histograms.setdefault(flag, {})[bucket] = size
    return histograms
