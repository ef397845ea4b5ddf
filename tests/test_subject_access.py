"""Verify that each data subject's export contains all of their rows, unmodified, and no one else's."""

import json
from collections import Counter

from meterlake.plans.subject_access import (
    EXPORTED_TABLES,
    export_subject_data,
    summarise_export,
)
from meterlake.sources import tables
from tests.compare import as_arrow, to_sorted_tuples
from tests.stops import list_data_files


def read_exported_records(path) -> Counter:
    """Return counts of the exported records, keyed by subject, table name and record fields."""
    return Counter(
        (
            bytes.fromhex(file.parts[-2].partition("=")[2]).decode(),
            entry["table_name"],
            *entry["record"].items(),
        )
        for file in path.rglob("*.txt")
        for entry in map(json.loads, file.read_bytes().splitlines())
    )


def test_export_contains_exactly_the_rows_of_each_subject(spark, shared_lake, tmp_path):
    requests_df = shared_lake.read(tables.ERASURE_REQUESTS)
    export_path = tmp_path / "export"
    initial_files = list_data_files(shared_lake.root)
    subject_ids = {
        account_id for (account_id,) in to_sorted_tuples(requests_df, "account_id")
    } - {None}
    account_by_meter = dict(
        to_sorted_tuples(shared_lake.read(tables.METERS), "meter_id", "account_id")
    )
    expected = Counter()
    for table in EXPORTED_TABLES:
        for row in as_arrow(shared_lake.read(table)).to_pylist():
            owner_id = (
                row["account_id"]
                if "account_id" in row
                else account_by_meter.get(row["meter_id"])
            )
            if owner_id in subject_ids:
                expected[
                    (
                        owner_id,
                        table.name,
                        *json.loads(json.dumps(row, default=str)).items(),
                    )
                ] += 1

    export_subject_data(
        shared_lake, spark.sql("SELECT 'ACC-0' AS account_id"), str(export_path)
    )
    export_subject_data(shared_lake, requests_df, str(export_path))
    assert read_exported_records(export_path) == expected
    assert list_data_files(shared_lake.root) == initial_files

    expected_counts = Counter(record[:2] for record in expected.elements())
    assert to_sorted_tuples(
        summarise_export(spark, str(export_path), requests_df),
        "account_id",
        "table_name",
        "record_count",
    ) == sorted(
        (account_id, table.name, expected_counts[account_id, table.name])
        for account_id in subject_ids
        for table in EXPORTED_TABLES
    )


def test_export_writes_one_directory_and_one_file_per_subject(shared_lake, tmp_path):
    requests_df = shared_lake.read(tables.CUSTOMERS)
    export_subject_data(shared_lake, requests_df, str(tmp_path / "export"))
    subject_dirs = [path for path in (tmp_path / "export").rglob("*") if path.is_dir()]
    assert [len(list(subject_dir.glob("*.txt"))) for subject_dir in subject_dirs] == [
        1
    ] * requests_df.count()


def test_export_summary_has_empty_totals_for_unknown_account(
    spark, shared_lake, tmp_path
):
    requests_df = spark.sql("SELECT 'nobody' AS account_id")
    export_path = str(tmp_path / "export")
    export_subject_data(shared_lake, requests_df, export_path)
    assert (
        to_sorted_tuples(
            summarise_export(spark, export_path, requests_df),
            "record_count",
            "total_kwh",
        )
        == [(0, None)] * 7
    )
