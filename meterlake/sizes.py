"""DataFrame size estimates and session thresholds for broadcasting and partitioning."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Target number of narrow rows, such as readings, per sort task.
TASK_ROWS = 500_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of a file one task should read: `spark.sql.files.maxPartitionBytes`."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits each partition to about `TASK_ROWS` rows."""
    return max(row_count // TASK_ROWS + 1, spark.sparkContext.defaultParallelism)


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the row count. Triggers a count job."""
    return rows.repartition(
        compute_num_partitions(rows.sparkSession, rows.count()), *keys
    )


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
