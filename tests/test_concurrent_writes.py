"""Tests that entering and exiting the bulk-write context does not affect concurrent writes."""

from threading import Event

from meterlake.session import run_concurrently
from meterlake.sources.bulk import use_small_splits
from meterlake.streaming.batches import start_stream
from tests.compare import to_sorted_tuples

NUM_WRITES = 30


def write_concurrently_with_bulk_blocks(spark, df, path):
    writes_done = Event()

    def append_repeatedly():
        try:
            for _ in range(NUM_WRITES):
                df.distinct().write.parquet(path, "append")
        finally:
            writes_done.set()

    def toggle_small_splits():
        while not writes_done.wait(0.002):
            with use_small_splits(df.sparkSession):
                writes_done.wait(0.002)

    run_concurrently(spark, [append_repeatedly, toggle_small_splits])


def test_batch_write_is_unaffected_by_concurrent_bulk_writes(spark, tmp_path):
    path = str(tmp_path / "rows")
    conf_key = "spark.sql.optimizer.plannedWrite.enabled"
    original_value = spark.conf.get(conf_key)
    write_concurrently_with_bulk_blocks(
        spark, spark.range(4).selectExpr("id % 2 AS id"), path
    )
    assert to_sorted_tuples(spark.read.parquet(path), "count(*)", "sum(id)") == [
        (2 * NUM_WRITES, NUM_WRITES)
    ]
    assert spark.conf.get(conf_key) == original_value


def test_micro_batch_write_is_unaffected_by_concurrent_bulk_writes(
    spark, lake, tmp_path
):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "rows")
    spark.range(2).write.parquet(input_path)

    def plan_batch(batch_df, _):
        write_concurrently_with_bulk_blocks(spark, batch_df, output_path)
        return []

    start_stream(
        lake, "rows", spark.readStream.schema("id long").parquet(input_path), plan_batch
    ).awaitTermination()
    assert to_sorted_tuples(spark.read.parquet(output_path), "count(*)", "sum(id)") == [
        (2 * NUM_WRITES, NUM_WRITES)
    ]
