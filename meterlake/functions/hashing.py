"""Deterministic keys and pseudorandom values derived from row values, so task retries give the same results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright

RANDOM_HASH_BITS = 63


def surrogate_key(*natural_key: str) -> Column:
    """Return the signed XXH64 hash (seed 42) of the key parts joined by '|'. Stable across rebuilds."""
    return expr(
        f"xxhash64(concat_ws('|', {', '.join(f'string({part})' for part in natural_key)}))"
    )


def random_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform integer in [0, 2 ** RANDOM_HASH_BITS). Different salts give independent values."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed}L, '{salt}', {', '.join(keys)}), 1)"
    )


def uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform double in [0, 1)."""
    mantissa_bits = 53
    return shiftright(
        random_hash(keys, seed, salt), RANDOM_HASH_BITS - mantissa_bits
    ) / float(2**mantissa_bits)
