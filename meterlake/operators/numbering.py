"""Consecutive row numbering without shuffling an entire table or large group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, row_number, spark_partition_id

from meterlake.operators.frames import aggregate_by
from meterlake.session import materialize


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add 1-based row numbers as `output_col`, ordered by `order_by`, globally or per `within` group.

    `order_by` must have no ties and the `within` columns must be non-null. `totals` maps additional
    output columns to integer columns to sum over each group.

    Rows are range-partitioned and materialized so that task retries cannot change the boundaries. Each
    partition is numbered independently, then offset by the group's row count in earlier partitions.
    """
    sum_templates = {
        total: f"coalesce(sum({column}) {{}}, 0)"
        for total, column in (totals or {}).items()
    }
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    partition_keys = [*within, "_range"]

    group_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    subtotals = aggregate_by(
        partitioned_df,
        partition_keys,
        _rows="count(*)",
        **{total: sql.format("") for total, sql in sum_templates.items()},
    )
    offsets = subtotals.selectExpr(
        *partition_keys,
        f"count(*) OVER ({group_clause}) AS _pieces",
        f"sum(_rows) OVER ({group_clause} ORDER BY _range) - _rows AS _before",
        *(
            f"sum({total}) OVER ({group_clause}) AS _whole_{total}"
            for total in sum_templates
        ),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows each are broadcast.
    split_groups = broadcast(offsets.filter("_pieces > 1"))

    partition_window = f"OVER (PARTITION BY {', '.join(partition_keys)})"
    return (
        partitioned_df.withColumn(
            "_place",
            row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
        )
        .join(split_groups, partition_keys, "left")
        .selectExpr(
            *df.columns,
            f"coalesce(_before, 0) + _place AS {output_col}",
            *(
                f"coalesce(_whole_{total}, {sql.format(partition_window)}) AS {total}"
                for total, sql in sum_templates.items()
            ),
        )
    )
