"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from meterlake import Lakehouse, get_session
from meterlake.plans.loads import run_full_load
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Create a session with a daylight saving time zone and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Create a session with AQE partition coalescing disabled, so even small inputs span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: made_up.create_dataframe(spark, schema, rows)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write the synthetic edge-case feeds as Parquet and return their directory."""
    return made_up.write_parquet(
        made_up.generate_edge_case_feeds(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def odd_source(spark, tmp_path_factory):
    """Write the synthetic edge-case feeds as raw source files and return their directory."""
    return made_up.write_source_files(
        made_up.generate_edge_case_feeds(), tmp_path_factory.mktemp("source")
    )


@pytest.fixture(scope="session")
def shared_lake(spark, odd_source, tmp_path_factory):
    """Return a lakehouse fully loaded from the edge-case source files, for read-only tests."""
    root = str(tmp_path_factory.mktemp("loaded"))
    run_full_load(spark, odd_source, root)
    return Lakehouse(spark, root)


@pytest.fixture
def loaded_lake(shared_lake, lake):
    """Return a copy of the shared lakehouse, for tests that modify it."""
    shutil.copytree(shared_lake.root, lake.root)
    return lake
