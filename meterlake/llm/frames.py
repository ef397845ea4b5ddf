"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from meterlake.session import materialize, create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `compute` in shared storage, and clean up its scratch tables and shuffle files."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def row_key(*columns: Column) -> Column:
    """Return a hash that distinguishes rows with null or duplicate ids."""
    return xxhash64(
        *(part for column in columns for part in (column.isNull(), column))
    ).alias("row_key")


def fetch_rows(
    docs: DataFrame, selected_df: DataFrame, doc_id: Column, key: Column
) -> DataFrame:
    """Return one full row of `docs` for each (`doc_id`, `row_key`) in `selected_df`."""
    keyed_df = docs.select(
        coalesce(doc_id, lit(0)).alias("doc_id"), key, struct("*").alias("row")
    )
    selected_keys = selected_df.selectExpr("coalesce(doc_id, 0) AS doc_id", "row_key")
    return (
        keyed_df.dropDuplicates(selected_keys.columns)
        .join(selected_keys, selected_keys.columns)
        .select("row.*")
    )


def count_below(sorted_values: list, value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(lit(sorted_values), index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]),
        lit(0),
        advance,
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows in each group, for groups of any size.

    Rows are range-partitioned and materialised so that task retries cannot change the boundaries. Each
    partition is summed independently, then offset by the group's total from earlier partitions.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    range_keys = [*partition_by, "_range"]

    def sum_preceding(window):
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    subtotals_df = partitioned_df.groupBy(range_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        sum_preceding(Window.partitionBy(*partition_by).orderBy("_range")).alias(
            "_carried"
        ),
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets_df = broadcast(offsets_df.filter("_carried IS NOT NULL"))
    return (
        partitioned_df.withColumn(
            "_own", sum_preceding(Window.partitionBy(*range_keys).orderBy(*order_by))
        )
        .join(offsets_df, range_keys, "left")
        .select(
            *df.columns,
            expr("coalesce(_carried, 0) + coalesce(_own, 0)").alias(output_col),
        )
    )
