"""Shared training utilities for the MLlib models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 100_000


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by `keys`, since MLlib's seeded sampling and sums depend on partitioning and row order."""
    num_partitions = df.count() // ROWS_PER_TASK + 1
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
