"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.frames import aggregate_by
from meterlake.session import materialize

BINS_PER_DOUBLING = 16

# Keeps the shifted log2 positive: every positive double is greater than 2 ** -_EXPONENT_OFFSET.
_EXPONENT_OFFSET = 1_100


def log_bin_sql(value_col: str, per_doubling: int = BINS_PER_DOUBLING) -> str:
    """Return SQL for an integer bin index that is monotonically non-decreasing over finite values.

    Bins are logarithmic, so their number stays small regardless of the scale of the values.
    """
    magnitude = f"floor((log2(abs({value_col})) + {_EXPONENT_OFFSET}) * {per_doubling})"
    return f"coalesce(int(signum({value_col}) * {magnitude}), 0)"


def grouped_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` per group. Values must be finite and non-null.

    A histogram identifies the one or two bins that contain the median, so only the distinct values
    in those bins are sorted.
    """
    value_counts = materialize(
        aggregate_by(df, [*keys, value_col], _rows="count(*)"), "values"
    ).selectExpr(
        f"struct({', '.join(keys)}) AS _group",
        f"{value_col} AS _value",
        f"{log_bin_sql(value_col)} AS _band",
        "_rows",
    )

    histogram = aggregate_by(
        value_counts,
        ["_group", "_band"],
        _band_rows="sum(_rows)",
        _sum="sum(_value * _rows)",
    )
    median_bins = histogram.selectExpr(
        "_group",
        "_band",
        "_band_rows",
        "sum(_band_rows) OVER (PARTITION BY _group ORDER BY _band) - _band_rows AS _before",
        "sum(_band_rows) OVER (PARTITION BY _group) AS count",
        "sum(_sum) OVER (PARTITION BY _group) AS _total",
    ).filter(_contains_median_sql("_before", "_before + _band_rows"))

    cumulative_count = "_before + sum(_rows) OVER (PARTITION BY _group, _band ORDER BY _value) AS _reached"
    ranked_values = value_counts.join(median_bins, ["_group", "_band"]).selectExpr(
        "*", cumulative_count
    )
    medians = aggregate_by(
        ranked_values.filter(_contains_median_sql("_reached - _rows", "_reached")),
        ["_group"],
        count="max(count)",
        mean="max(_total / count)",
        median="min(_value) / 2 + max(_value) / 2",
    )
    return medians.selectExpr("_group.*", "count", "mean", "median")


def _contains_median_sql(lower_rank: str, upper_rank: str) -> str:
    """Return SQL that tests whether `(lower_rank, upper_rank]` includes a median rank of `count` rows."""
    return f"{upper_rank} >= (count + 1) DIV 2 AND {lower_rank} <= count DIV 2"
