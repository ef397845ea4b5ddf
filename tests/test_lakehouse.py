"""Test lakehouse table overwrites, commits, recovery and scratch space."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from meterlake import Lakehouse
from meterlake.errors import MeterlakeError, SchemaChangeError
from meterlake.session import run_concurrently, materialize, create_scratch_folder
from meterlake.sources.lakehouse import TableChange
from meterlake.sources.tables import Table
from tests.compare import to_sorted_tuples
from tests.stops import list_data_files, stopped_before_writing

UNPARTITIONED_TABLE = Table("test", "plain", "n bigint")
PARTITIONED_TABLE = Table("test", "daily", "day date, n bigint", partition_by="day")
ONE, TWO, THREE = (date(2024, 10, day) for day in (1, 2, 3))


def test_overwrite_leaves_no_stale_rows_or_partitions(lake, frame):
    lake.replace(
        PARTITIONED_TABLE, frame(PARTITIONED_TABLE.columns, [(ONE, 1), (TWO, 2)])
    )
    assert to_sorted_tuples(
        lake.store(PARTITIONED_TABLE, frame(PARTITIONED_TABLE.columns, [(TWO, 3)]))
    ) == [(TWO, 3)]
    assert (
        to_sorted_tuples(lake.store(PARTITIONED_TABLE, lake.empty(PARTITIONED_TABLE)))
        == []
    )
    assert to_sorted_tuples(
        lake.store(PARTITIONED_TABLE, frame(PARTITIONED_TABLE.columns, [(ONE, 4)]))
    ) == [(ONE, 4)]


def test_partition_overwrite_can_read_from_target_and_empty_a_partition(lake, frame):
    lake.replace(
        PARTITIONED_TABLE,
        frame(PARTITIONED_TABLE.columns, [(ONE, 1), (TWO, 2), (THREE, 3)]),
    )
    untouched_files = list_data_files(f"{lake.path(PARTITIONED_TABLE)}/day={THREE}")
    lake.commit(
        [
            TableChange(
                PARTITIONED_TABLE,
                lake.read(PARTITIONED_TABLE, [ONE]).selectExpr("day", "n + 10 AS n"),
                [ONE, TWO],
            )
        ]
    )
    assert to_sorted_tuples(lake.read(PARTITIONED_TABLE)) == [(ONE, 11), (THREE, 3)]
    assert (
        list_data_files(f"{lake.path(PARTITIONED_TABLE)}/day={THREE}")
        == untouched_files
    )
    assert lake.leftovers(PARTITIONED_TABLE) == []


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, spark.range(2).toDF("n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.replace(
            UNPARTITIONED_TABLE, spark.range(5).selectExpr("1 DIV (id - 3) AS n")
        )
    assert to_sorted_tuples(lake.read(UNPARTITIONED_TABLE)) == [(0,), (1,)]
    assert lake.leftovers(UNPARTITIONED_TABLE) == []


def test_task_failure_on_first_write_does_not_create_table(spark, lake):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.replace(
            UNPARTITIONED_TABLE,
            spark.range(0, 8, 1, 8).selectExpr("1 DIV (id - 7) AS n"),
        )
    assert not lake.exists(UNPARTITIONED_TABLE)


def test_recovery_appends_staged_files_once_and_preserves_existing_files(
    spark, lake, frame
):
    lake.replace(
        PARTITIONED_TABLE, frame(PARTITIONED_TABLE.columns, [(ONE, 1), (TWO, 2)])
    )
    untouched_files = list_data_files(f"{lake.path(PARTITIONED_TABLE)}/day={ONE}")
    with stopped_before_writing(PARTITIONED_TABLE):
        lake.commit(
            [
                TableChange(
                    PARTITIONED_TABLE,
                    frame(
                        PARTITIONED_TABLE.columns, [(ONE, 10), (TWO, 20), (THREE, 30)]
                    ),
                    [TWO],
                )
            ]
        )
    staged_files = {file.name for file in list_data_files(f"{lake.root}/_staging")}
    assert lake.leftovers(PARTITIONED_TABLE) == []

    expected = [(ONE, 1), (ONE, 10), (TWO, 20), (THREE, 30)]
    assert to_sorted_tuples(lake.read(PARTITIONED_TABLE)) == expected
    lake.recover(PARTITIONED_TABLE)
    assert to_sorted_tuples(lake.read(PARTITIONED_TABLE)) == expected
    assert untouched_files < list_data_files(lake.path(PARTITIONED_TABLE))
    assert {
        file.name
        for file in list_data_files(f"{lake.path(PARTITIONED_TABLE)}/day={THREE}")
    } <= staged_files


def test_interrupted_multi_table_commit_is_atomic_and_recovered_once(
    spark, lake, frame
):
    lake.replace_all(
        {
            UNPARTITIONED_TABLE: frame(UNPARTITIONED_TABLE.columns, [(0,)]),
            PARTITIONED_TABLE: frame(PARTITIONED_TABLE.columns, [(ONE, 1), (TWO, 1)]),
        }
    )
    changes = [
        TableChange(UNPARTITIONED_TABLE, frame(UNPARTITIONED_TABLE.columns, [(7,)])),
        TableChange(
            PARTITIONED_TABLE, frame(PARTITIONED_TABLE.columns, [(TWO, 2)]), [TWO]
        ),
    ]
    with stopped_before_writing(PARTITIONED_TABLE):
        lake.commit(changes)

    restarted_lake = Lakehouse(spark, lake.root)
    assert not restarted_lake.recover(Table("test", "unrelated", "n bigint"))
    assert to_sorted_tuples(spark.read.parquet(lake.path(PARTITIONED_TABLE)), "n") == [
        (1,),
        (1,),
    ]
    assert (
        to_sorted_tuples(restarted_lake.read(UNPARTITIONED_TABLE)),
        to_sorted_tuples(restarted_lake.read(PARTITIONED_TABLE)),
    ) == ([(7,)], [(ONE, 1), (TWO, 2)])
    assert [
        to_sorted_tuples(restarted_lake.read(PARTITIONED_TABLE, [day]), "n")
        for day in (ONE, TWO, THREE)
    ] == [[(1,)], [(2,)], []]

    assert restarted_lake.recover(UNPARTITIONED_TABLE)
    assert to_sorted_tuples(spark.read.parquet(lake.path(PARTITIONED_TABLE)), "n") == [
        (1,),
        (2,),
    ]
    restarted_lake.replace(
        UNPARTITIONED_TABLE, frame(UNPARTITIONED_TABLE.columns, [(8,)])
    )
    assert not restarted_lake.recover(UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    assert to_sorted_tuples(restarted_lake.read(UNPARTITIONED_TABLE)) == [(8,)]


def test_schema_change_requires_opt_in(lake, frame):
    evolved_table = Table("test", "plain", "n bigint, label string")
    df = frame(evolved_table.columns, [(1, "one")])
    lake.replace(UNPARTITIONED_TABLE, df)
    with pytest.raises(SchemaChangeError, match="n bigint"):
        lake.replace(UNPARTITIONED_TABLE, df.selectExpr("label AS n"))
    with pytest.raises(SchemaChangeError, match="other columns"):
        lake.replace(evolved_table, df)
    lake.replace(evolved_table, df, change_schema=True)
    assert to_sorted_tuples(lake.read(evolved_table)) == [(1, "one")]


def test_only_folders_created_in_current_run_can_be_discarded(lake, tmp_path):
    with pytest.raises(MeterlakeError):
        lake.folders.discard(str(tmp_path))
    created_folder = lake.folders.make(str(tmp_path), "own")
    lake.folders.discard(created_folder)
    assert tmp_path.exists()
    assert not Path(created_folder).exists()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in df.inputFiles())
    assert df.count() == 3


def test_local_session_gets_default_checkpoint_dir():
    local_session = MagicMock()
    local_session.conf.get.return_value = None
    local_session.sparkContext.master = "local[2]"
    local_session.sparkContext.getCheckpointDir.side_effect = [None, "file:/chosen"]
    assert create_scratch_folder(local_session, "work").startswith("file:/chosen/work-")
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_cluster_session_requires_shared_checkpoint_dir():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(MeterlakeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "work")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
