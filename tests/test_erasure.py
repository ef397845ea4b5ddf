"""Tests that erasure permanently removes data subjects from every file and leaves other records unchanged."""

import os
import shutil
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from meterlake import Lakehouse
from meterlake.errors import ControlTotalError
from meterlake.operators.star import build_dim_customer_snapshot
from meterlake.operators.subjects import without_subjects
from meterlake.plans import bronze, erasure
from meterlake.plans.leftovers import list_leftover_files
from meterlake.plans.loads import run_full_load
from meterlake.plans.redelivery import load_files
from meterlake.sizes import estimate_size_bytes
from meterlake.sources import feeds, tables
from tests import made_up
from tests.compare import (
    as_arrow,
    assert_same_rows,
    executed_plan,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.stops import list_data_files, stopped_before_writing


@pytest.fixture(scope="module")
def subjects(odd_dir):
    keys = run_reference_sql("erasure_subject_keys", odd_dir)
    return {
        column: pa.array(set(keys[column].drop_null().to_pylist()))
        for column in ("account_id", "meter_id")
    }


@pytest.fixture(scope="module")
def survivors(shared_lake, subjects):
    """Map each personal data table to its row count before erasure and its expected rows afterwards.

    Both are computed with PyArrow, independently of the Spark implementation.
    """
    expected = {}
    for table in erasure.list_personal_data_tables(shared_lake):
        arrow_table = as_arrow(shared_lake.read(table).drop("_ingested_at"))
        is_subject = pc.is_in(
            arrow_table[table.subject_key], subjects[table.subject_key]
        )
        expected[table] = (
            arrow_table.num_rows,
            arrow_table.filter(pc.invert(is_subject)),
        )
    return expected


@pytest.fixture
def searches(monkeypatch):
    """Record the input row count of each call to `count_subjects`."""
    row_counts = []
    original_count_subjects = erasure.count_subjects

    def count_subjects_spy(df, *args):
        row_counts.append(df.count())
        return original_count_subjects(df, *args)

    monkeypatch.setattr(erasure, "count_subjects", count_subjects_spy)
    return row_counts


@pytest.fixture
def two_day_lake(lake, tmp_path):
    """Return a lakehouse with two days of synthetic readings, including duplicates and null meter IDs.

    Only the second day has a reading for a data subject's meter (MTR-2).
    """
    non_subject_rows = [
        ("RD-1", meter_id, None, "1", "A", date(2024, 10, day))
        for day in (1, 2)
        for meter_id in ("MTR-0", None)
    ]
    rows_by_feed = {
        feed: made_up.generate_edge_case_feeds()[feed]
        for feed in (feeds.CUSTOMERS, feeds.METERS, feeds.ERASURE_REQUESTS)
    }
    rows_by_feed[feeds.READINGS] = [
        *non_subject_rows,
        *non_subject_rows,
        ("RD-1", "MTR-2", None, "1", "A", date(2024, 10, 2)),
    ]
    bronze.ingest_feeds(
        lake,
        made_up.write_source_files(rows_by_feed, tmp_path / "source"),
        list(rows_by_feed),
    )
    return lake


def erase(lake, **options):
    return erasure.erase_subjects(lake, lake.read(tables.ERASURE_REQUESTS), **options)


def assert_erased(lake, expected_by_table, subjects):
    for table, (_, retained_rows) in expected_by_table.items():
        assert_same_rows(lake.read(table).drop("_ingested_at"), retained_rows)
    assert_subjects_absent_from_files(lake, subjects)


def assert_subjects_absent_from_files(lake, subjects):
    for file in list_data_files(lake.root):
        arrow_table = pq.ParquetFile(file).read()
        for column in (
            subjects.keys() & set(arrow_table.column_names)
            if "governance" not in str(file)
            else ()
        ):
            assert not pc.any(
                pc.is_in(arrow_table[column], subjects[column])
            ).as_py(), file


def build_expected_audit(expected_by_table):
    return sorted(
        (
            table.layer,
            table.name,
            count_before,
            count_before - retained_rows.num_rows,
            retained_rows.num_rows,
        )
        for table, (count_before, retained_rows) in expected_by_table.items()
    )


def create_orphan_files(lake):
    """Simulate an interrupted commit and Spark write, each leaving a complete file that contains subject data."""
    file = next(iter(list_data_files(lake.path(tables.CUSTOMERS))))
    orphan_dirs = [
        Path(lake.root, "_staging/commit-dead/silver.customers"),
        file.parent / "_temporary/0/task_1",
    ]
    for orphan_dir in orphan_dirs:
        orphan_dir.mkdir(parents=True)
        shutil.copy(file, orphan_dir)


def test_erasure_removes_only_subject_rows(
    loaded_lake, odd_source, survivors, subjects
):
    assert sum(table.layer in tables.LAYERS for table in survivors) == 16
    assert all(
        count_before > retained_rows.num_rows
        for count_before, retained_rows in survivors.values()
    )
    assert to_sorted_tuples(erase(loaded_lake)) == build_expected_audit(survivors)
    assert_erased(loaded_lake, survivors, subjects)

    report_df = erasure.verify_erasure(loaded_lake, odd_source)
    landing_tables = {
        table: expected
        for table, expected in survivors.items()
        if "_source_file" in table.types
    }
    expected_raw_findings = sorted(
        ("raw", name, num_removed)
        for _, name, _, num_removed, _ in build_expected_audit(landing_tables)
    )
    assert report_df.count() == len(survivors) + len(expected_raw_findings)
    assert (
        to_sorted_tuples(
            report_df.filter("NOT is_clear"), "layer", "table_name", "subject_rows"
        )
        == expected_raw_findings
    )
    assert all(
        odd_source in path
        for (path,) in to_sorted_tuples(
            loaded_lake.read(tables.ERASURE_FINDINGS), "file_path"
        )
    )


def test_single_scan_verifies_erasure_and_audit(
    loaded_lake, survivors, subjects, searches
):
    create_orphan_files(loaded_lake)
    audit_df = erase(loaded_lake, recount=False)
    report_df = erasure.verify_erasure(loaded_lake, audit=audit_df)
    assert len(searches) == 2
    assert to_sorted_tuples(report_df, "count_if(is_clear)", "count(*)") == [
        (len(survivors), len(survivors))
    ]
    assert to_sorted_tuples(audit_df) == build_expected_audit(survivors)
    assert_erased(loaded_lake, survivors, subjects)


def test_verification_rejects_audit_on_data_loss_or_remaining_subject(
    lake, shared_lake
):
    table = tables.BRONZE_CUSTOMERS
    for source_table in (table, tables.BRONZE_METERS, tables.ERASURE_REQUESTS):
        shutil.copytree(shared_lake.path(source_table), lake.path(source_table))
    audit_df = erase(lake, recount=False)
    for excluded_ids in ("'ACC-1', 'ACC-11', 'ACC-2'", "'ACC-11', 'ACC-2'"):
        lake.replace(
            table, shared_lake.read(table).filter(f"account_id NOT IN ({excluded_ids})")
        )
        with pytest.raises(ControlTotalError, match="customers"):
            erasure.verify_erasure(lake, audit=audit_df)
    assert to_sorted_tuples(
        lake.read(tables.ERASURE_FINDINGS), "table_name", "subject_rows"
    ) == [("customers", 1)]


def test_only_rewritten_partitions_are_recounted(two_day_lake, searches):
    audit_df = erase(two_day_lake)
    assert to_sorted_tuples(audit_df.filter("table_name = 'readings'")) == [
        ("bronze", "readings", 9, 1, 8)
    ]
    ((count_before, count_after),) = to_sorted_tuples(
        audit_df, "sum(rows_before)", "sum(rows_after)"
    )
    first_day_count = two_day_lake.read(
        tables.BRONZE_READINGS, [date(2024, 10, 1)]
    ).count()
    assert searches == [count_before, count_after - first_day_count]

    searches.clear()
    assert to_sorted_tuples(
        erase(two_day_lake), "sum(rows_removed)", "sum(rows_after)"
    ) == [(0, count_after)]
    assert searches == [count_after]


@pytest.mark.parametrize("kept", ["true", "false"])
def test_erasure_fails_if_rewrite_retains_subjects_or_drops_other_rows(
    two_day_lake, monkeypatch, kept
):
    monkeypatch.setattr(erasure, "without_subjects", lambda df, *_: df.filter(kept))
    with pytest.raises(ControlTotalError, match="readings"):
        erase(two_day_lake)


def test_broadcastable_ids_are_excluded_in_one_scan_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    key_rows = [("ACC-1", "MTR-1"), ("ACC-1", "MTR-2"), (None, "MTR-3")]
    pq.write_table(
        made_up.table("account_id string, meter_id string", key_rows),
        tmp_path / "keys.parquet",
    )
    keys_df = session.read.parquet(str(tmp_path / "keys.parquet"))
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(keys_df) - 1
    )
    df = session.range(8).selectExpr(
        "array('ACC-1', 'acc-1', '', NULL)[int(id % 4)] AS account_id"
    )
    retained_df = without_subjects(df, keys_df, "account_id")
    plan = executed_plan(retained_df)
    assert (plan.count("Range ("), plan.count("Exchange hashpartitioning")) == (1, 0)
    assert to_sorted_tuples(retained_df) == [
        ("",),
        ("",),
        ("acc-1",),
        ("acc-1",),
        (None,),
        (None,),
    ]


def test_interrupted_erasure_resumes_and_is_idempotent(
    spark, loaded_lake, odd_dir, survivors, subjects
):
    with stopped_before_writing(tables.READINGS):
        erase(loaded_lake)
    restarted_lake = Lakehouse(spark, loaded_lake.root)
    assert to_sorted_tuples(erase(restarted_lake)) == build_expected_audit(survivors)
    assert to_sorted_tuples(erase(restarted_lake), "sum(rows_removed)") == [(0,)]
    assert_erased(restarted_lake, survivors, subjects)
    assert_same_rows(
        restarted_lake.read(tables.ERASURE_KEYS),
        run_reference_sql("erasure_subject_keys", odd_dir),
    )
    audit_df = restarted_lake.read(tables.ERASURE_AUDIT).drop("erasure_id")
    assert audit_df.count() == 3 * len(survivors)
    assert to_sorted_tuples(
        audit_df.filter("rows_removed > 0")
    ) == build_expected_audit(survivors)


def test_orphan_files_are_scanned_and_erased(loaded_lake, survivors, subjects):
    def get_customer_findings():
        report_df = erasure.verify_erasure(loaded_lake).filter(
            "layer = 'silver' AND table_name = 'customers'"
        )
        return to_sorted_tuples(report_df, "subject_rows", "subject_files", "is_clear")

    create_orphan_files(loaded_lake)
    input_dfs = (
        loaded_lake.read(table)
        for table in (tables.ERASURE_REQUESTS, tables.CUSTOMERS, tables.METERS)
    )
    erasure.store_subject_keys(loaded_lake, *input_dfs)
    assert get_customer_findings() == [(6, 3, False)]

    erase(loaded_lake)
    assert get_customer_findings() == [(0, 0, True)]
    assert_erased(loaded_lake, survivors, subjects)


def test_erasure_covers_orphan_files_from_restarted_incremental_load(
    loaded_lake, tmp_path, subjects
):
    redelivered_rows = [
        ("RD-", *row[1:])
        for row in made_up.generate_edge_case_feeds()[feeds.READINGS][:300]
    ]
    source_dir = made_up.write_source_files(
        {feeds.READINGS: redelivered_rows}, tmp_path / "source"
    )
    with stopped_before_writing(tables.QUARANTINE):
        load_files(loaded_lake, source_dir, loaded_lake.read(tables.METERS))
    load_files(loaded_lake, source_dir, loaded_lake.read(tables.METERS))
    assert loaded_lake.leftovers(tables.READINGS)
    erase(loaded_lake)
    assert_subjects_absent_from_files(loaded_lake, subjects)


def test_unreadable_file_fails_erasure_and_verification(loaded_lake):
    # Truncate an orphan file to simulate a task killed mid-write.
    create_orphan_files(loaded_lake)
    (file,) = list_data_files(f"{loaded_lake.root}/_staging")
    file.write_bytes(file.read_bytes()[:-8])
    for job in (erase, erasure.verify_erasure):
        with pytest.raises(Exception, match="commit-dead"):
            job(loaded_lake)
    assert loaded_lake.read(tables.CUSTOMERS).filter("account_id = 'ACC-1'").isEmpty()


def test_orphan_files_are_listed_with_expiry_status(loaded_lake):
    assert list_leftover_files(loaded_lake).isEmpty()
    create_orphan_files(loaded_lake)
    (expired_file,) = list_data_files(f"{loaded_lake.root}/_staging")
    os.utime(expired_file, (0, time.time() - 8 * 86_400))
    actual = to_sorted_tuples(
        list_leftover_files(loaded_lake),
        "table_name",
        "contains(file_path, '_staging')",
        "is_expired",
    )
    assert actual == [("customers", False, False), ("customers", True, True)]


def test_full_reload_does_not_restore_erased_subjects(
    spark, lake, shared_lake, odd_source, survivors, subjects
):
    input_dfs = (
        shared_lake.read(table)
        for table in (tables.ERASURE_REQUESTS, tables.CUSTOMERS, tables.METERS)
    )
    erasure.store_subject_keys(lake, *input_dfs)
    run_full_load(spark, odd_source, lake.root)
    assert_erased(lake, survivors, subjects)


def test_erasure_preserves_snapshot_dimension_schema(lake, shared_lake):
    for table in (
        tables.BRONZE_CUSTOMERS,
        tables.BRONZE_METERS,
        tables.ERASURE_REQUESTS,
    ):
        shutil.copytree(shared_lake.path(table), lake.path(table))
    snapshot_df = build_dim_customer_snapshot(shared_lake.read(tables.CUSTOMERS))
    lake.replace(tables.DIM_CUSTOMER_SNAPSHOT, snapshot_df)
    erase(lake)
    assert_same_rows(
        lake.read(tables.DIM_CUSTOMER_SNAPSHOT),
        snapshot_df.filter("account_id NOT IN ('ACC-1', 'ACC-11')"),
    )
