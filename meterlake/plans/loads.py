"""Full and incremental loads from a source folder into a lakehouse."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from meterlake.dataset import StoredDataset
from meterlake.errors import MeterlakeError
from meterlake.periods import HISTORY_START
from meterlake.plans import bronze, gold, silver
from meterlake.plans.customer_history import revise_history
from meterlake.plans.incremental import replay_quarantine
from meterlake.plans.redelivery import load_files
from meterlake.session import run_concurrently
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import scan_feed
from meterlake.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def run_full_load(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    stop_after: str = "gold",
    history_start: date = HISTORY_START,
) -> list[str]:
    """Build bronze from the source files, then silver and gold, each from the previous stored layer.

    If the last load was of this source and did not reach gold, it resumes after its last completed layer.
    Returns the layers that were built.
    """
    lake = _open_for_loading(spark, target)

    def build_bronze() -> None:
        bronze.ingest_feeds(lake, source)
        bronze.ingest_side_feeds(lake, source)

    builders = {
        "bronze": build_bronze,
        "silver": lambda: silver.build_silver(lake, StoredDataset(lake)),
        "gold": lambda: gold.build_gold(
            lake,
            StoredDataset(lake),
            _read_customer_changes(lake, source),
            history_start,
        ),
    }
    run_id, num_completed = _start_or_resume_run(lake, source)
    layers = list(tables.LAYERS[num_completed : tables.LAYERS.index(stop_after) + 1])
    for layer in layers:
        log.info("Load %d: building %s in %s", run_id, layer, target)
        builders[layer]()
        log_entry_sql = "SELECT bigint(:run) AS run, :source AS source, :layer AS layer, now() AS finished_at"
        lake.append(
            tables.LOAD_LOG,
            spark.sql(log_entry_sql, {"run": run_id, "source": source, "layer": layer}),
        )
    return layers


def run_increment(spark: SparkSession, source: str, target: str) -> list[str]:
    """Incrementally update a loaded lakehouse without rewriting unchanged reading partitions.

    Rebuilds record tables and dimensions, applies backdated customer changes to facts, merges new and
    corrected reading files of any date, and releases orphan readings whose meters are now registered.
    Returns the reading files that were loaded.

    If a meter moves to another account, historical facts keep the old account until a full load reassigns them.
    """
    lake = _open_for_loading(spark, target)
    last_entry = _get_last_completed_layer(lake)
    if (
        last_entry is None
        or last_entry.layer != tables.LAYERS[-1]
        or not lake.exists(tables.LOADED_READING_FILES)
    ):
        raise MeterlakeError(
            f"A full load of {target} must finish before an increment can build on it."
        )

    bronze.ingest_feeds(
        lake, source, [feed for feed in feeds.CORE_FEEDS if not feed.daily]
    )
    bronze.ingest_side_feeds(lake, source)
    dataset = StoredDataset(lake)
    run_concurrently(
        spark,
        [
            partial(silver.store_records, lake, dataset, table)
            for table in silver.RECORD_TABLES
        ],
    )
    gold.store_record_tables(lake, dataset)
    revise_history(lake, dataset.customers, _read_customer_changes(lake, source))
    loaded_paths = load_files(lake, source, dataset.meters)
    replay_quarantine(lake, dataset.meters)
    gold.store_calendar(lake, dataset.invoices)
    return loaded_paths


def _open_for_loading(spark: SparkSession, target: str) -> Lakehouse:
    lake = Lakehouse(spark, target)
    lake.recover(*tables.get_tables_in_layers(*tables.LAYERS, "control", "governance"))
    return lake


def _read_customer_changes(lake: Lakehouse, source: str) -> DataFrame:
    return scan_feed(lake.spark, source, feeds.CUSTOMER_CHANGES)


def _get_last_completed_layer(lake: Lakehouse) -> Row | None:
    return (
        lake.read_or_empty(tables.LOAD_LOG)
        .orderBy(desc("run"), desc("finished_at"))
        .first()
    )


def _start_or_resume_run(lake: Lakehouse, source: str) -> tuple[int, int]:
    """Return the ID of the run to start or resume, and the number of layers it has completed."""
    last_entry = _get_last_completed_layer(lake)
    if last_entry is None:
        return 1, 0
    if last_entry.source == source and last_entry.layer != tables.LAYERS[-1]:
        return last_entry.run, tables.LAYERS.index(last_entry.layer) + 1
    return last_entry.run + 1, 0
