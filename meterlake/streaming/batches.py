"""Helpers for writing streams to the lakehouse in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from meterlake.plans.suppression import drop_suppressed
from meterlake.session import scratch_scope
from meterlake.sources.bulk import disable_planned_writes
from meterlake.sources.lakehouse import TableChange, Lakehouse
from meterlake.sources.tables import STREAM_BATCH, Table, get_stream_commit_table


def start_stream(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    plan_batch: Callable[[DataFrame, int], Sequence[TableChange]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointed in the lakehouse under `name`.

    The changes returned by `plan_batch` are committed atomically with a commit log entry. When Spark replays
    a batch after a restart, it was therefore either fully applied, and is skipped, or not applied at all.
    """
    commit_table = get_stream_commit_table(name)
    checkpoint_dir = f"{lake.root}/_streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.recover(commit_table)
        # A new checkpoint restarts batch IDs at 0, so include its query ID to keep the key unique.
        query_id = json.loads(lake.folders.read_text(f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        batch_key = f"{query_id}-{batch_id}"
        if not lake.stored_partitions(commit_table, [batch_key]):
            commit_df = lake.spark.sql(
                "SELECT now() AS applied_at, :label AS batch", {"label": batch_key}
            )
            # The micro-batch has its own SparkSession, whose writes also run concurrently.
            with scratch_scope(lake.spark), disable_planned_writes(
                batch_df.sparkSession
            ):
                lake.commit(
                    [
                        *plan_batch(batch_df, batch_id),
                        TableChange(commit_table, commit_df, (), arranged=True),
                    ]
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def plan_append(
    lake: Lakehouse, table: Table, df: DataFrame, batch_id: int, arranged: bool = False
) -> TableChange:
    """Build an append for a micro-batch clustered by batch date or, if `arranged`, by the table's partition column.

    Spark's file sink is also exactly-once, but its metadata log would prevent erasing rows later.
    """
    output_df = drop_suppressed(lake, table, df).withColumn(
        STREAM_BATCH, lit(batch_id).cast("bigint")
    )
    return TableChange(
        table, output_df, (), arranged=arranged or table.partition_by == "batch_date"
    )


def get_or_read_table(
    lake: Lakehouse, table: Table, static_df: DataFrame | None
) -> DataFrame:
    """Return `static_df` if provided; otherwise read the table's current contents."""
    return lake.read(table) if static_df is None else static_df
