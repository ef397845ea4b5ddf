"""Spark session setup and shared scratch storage for jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterlake.errors import MeterlakeError
from meterlake.sources.bulk import disable_planned_writes, write_bulk
from meterlake.sources.folders import HadoopFileSystem

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Tuned for the library's tables and joins; results do not depend on these settings.
SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by `settings`."""
    builder = SparkSession.builder.appName("meterlake").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    if scope_dir := _current_scratch_scope.get():
        return HadoopFileSystem(spark, scope_dir).make(scope_dir, label)
    root = _get_checkpoint_root(spark)
    return HadoopFileSystem(spark, root).make_until_exit(root, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating any DataFrames materialized within it."""
    root = _get_checkpoint_root(spark)
    fs = HadoopFileSystem(spark, root)
    scope_dir = fs.make(root, "scope")
    token = _current_scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        fs.discard(scope_dir)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise MeterlakeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed only once.

    Unlike a cache, the copy is unaffected by executor loss or later changes to its inputs, and it gives
    Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bulk(
    df: DataFrame, label: str, split_by: str | None = None
) -> DataFrame:
    """Like `materialize`, but tuned for readings: use small input splits and highly compressed output.

    The output is partitioned by the low-cardinality column `split_by`, if given, to allow partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    write_bulk(df, path, folders=split_by)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that large tables do not block small ones.

    All jobs finish before the first failure is raised.
    """
    with disable_planned_writes(spark), ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
