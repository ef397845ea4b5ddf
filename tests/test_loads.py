"""Test that full and incremental loads produce the same tables regardless of batching or interruptions."""

from datetime import date

import pytest

from meterlake.dataset import Dataset
from meterlake.errors import ControlTotalError, MeterlakeError
from meterlake.operators import cleaning
from meterlake.operators.conform import READING_COLUMNS
from meterlake.plans import incremental, silver
from meterlake.plans.loads import run_full_load, run_increment
from meterlake.plans.redelivery import load_files
from meterlake.sources import feeds, tables
from tests import made_up
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.stops import list_data_files, stopped_before_writing

CONFORMED_SCHEMA = f"{tables.DAMAGED_READINGS.columns}, batch_date date, feed string"


def assert_same_layers(actual_lake, expected_lake):
    for table in tables.get_tables_in_layers(*tables.LAYERS):
        assert_same_rows(
            *(
                lake.read(table).drop("_source_file", "_ingested_at")
                for lake in (actual_lake, expected_lake)
            )
        )


def assert_readings_match_sql(lake, data_dir):
    assert_same_rows(
        lake.read(tables.READINGS).drop("date"),
        run_reference_sql("silver_readings", data_dir),
    )
    assert_same_rows(
        lake.read(tables.QUARANTINE).drop("date"),
        run_reference_sql("silver_quarantine", data_dir),
    )


def test_full_load_is_resumable_and_idempotent(spark, odd_source, lake, shared_lake):
    with stopped_before_writing(tables.FACT_CONSUMPTION):
        run_full_load(spark, odd_source, lake.root)
    with pytest.raises(MeterlakeError, match="must finish"):
        run_increment(spark, odd_source, lake.root)
    committed_files = list_data_files(f"{lake.root}/bronze") | list_data_files(
        f"{lake.root}/silver"
    )
    assert run_full_load(spark, odd_source, lake.root) == ["gold"]
    assert committed_files < list_data_files(lake.root)
    assert_same_layers(lake, shared_lake)

    assert run_full_load(spark, odd_source, lake.root) == ["bronze", "silver", "gold"]
    assert_same_layers(lake, shared_lake)


def test_control_total_mismatch_fails_load_without_changes(
    spark, odd_dir, loaded_lake, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    files_before = list_data_files(loaded_lake.root)
    monkeypatch.setattr(
        silver,
        "quarantine_rows",
        lambda tagged_df: tagged_df.filter("reject_reason = 'orphan_meter'"),
    )
    with pytest.raises(ControlTotalError, match="do not balance"):
        silver.store_readings(loaded_lake, dataset.conformed, dataset.meters)
    assert list_data_files(loaded_lake.root) == files_before


def test_skew_handling_does_not_change_results(spark, odd_dir, lake, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 10)
    monkeypatch.setattr(cleaning, "LANE_ROWS", 100)
    dataset = Dataset(spark, odd_dir)
    silver.store_readings(
        lake,
        dataset.conformed.repartition(5, "batch_date", "read_type"),
        dataset.meters,
    )
    assert_readings_match_sql(lake, odd_dir)


def test_new_reading_rewrites_only_its_fact_partition(loaded_lake, frame):
    files_before = list_data_files(loaded_lake.root)
    row = (
        "R",
        "MTR-3",
        made_up.utc("2024-10-31 00:00:07"),
        2.0,
        "A",
        date(2024, 11, 9),
        "main",
    )
    kwh_before = to_sorted_tuples(
        loaded_lake.read(tables.FACT_CONSUMPTION), "sum(total_kwh)"
    )[0][0]
    incremental.load_deliveries(
        loaded_lake, frame(CONFORMED_SCHEMA, [row]), loaded_lake.read(tables.METERS)
    )
    rewritten_partitions = {
        file.parts[-3:-1] for file in files_before - list_data_files(loaded_lake.root)
    }
    assert rewritten_partitions == {("fact_consumption", "date=2024-10-31")}
    assert to_sorted_tuples(
        loaded_lake.read(tables.FACT_CONSUMPTION), "sum(total_kwh)"
    ) == [(pytest.approx(kwh_before + 2),)]


def test_merge_handles_out_of_order_interrupted_and_replayed_deliveries(
    spark, odd_dir, lake
):
    dataset = Dataset(spark, odd_dir)
    incremental.load_deliveries(
        lake, dataset.conformed.filter("batch_date >= '2024-11-01'"), dataset.meters
    )
    incremental.initialize_daily_totals(lake)
    with stopped_before_writing(tables.QUARANTINE):
        incremental.load_deliveries(
            lake, dataset.conformed.filter("feed = 'main'"), dataset.meters
        )

    loaded_deliveries = incremental.load_deliveries(
        lake, dataset.conformed, dataset.meters
    )
    assert loaded_deliveries == [
        ("drift", date(2024, 10, 30)),
        ("drift", date(2024, 10, 31)),
    ]
    assert_readings_match_sql(lake, odd_dir)
    assert_same_rows(
        lake.read(tables.DAILY_CONSUMPTION), run_reference_sql("daily_totals", odd_dir)
    )

    files_before = list_data_files(lake.root)
    assert incremental.load_deliveries(lake, dataset.conformed, dataset.meters) == []
    assert list_data_files(lake.root) == files_before


def test_superseding_last_valid_reading_removes_only_that_day(lake, frame):
    meters = frame("meter_id string", [("M1",)])
    initial_rows = [
        (
            f"R{day}",
            "M1",
            made_up.utc(f"2024-10-0{day}"),
            1.0,
            "A",
            date(2024, 10, day),
            "main",
        )
        for day in (1, 2)
    ]
    incremental.initialize_daily_totals(lake)
    incremental.load_deliveries(lake, frame(CONFORMED_SCHEMA, initial_rows), meters)
    untouched_files = {
        file
        for file in list_data_files(lake.root)
        if file.parent.name == "date=2024-10-02"
    }

    late_rows = [
        ("R0", "M1", made_up.utc("2024-10-01"), -1.0, "A", date(2024, 10, 9), "main")
    ]
    incremental.load_deliveries(lake, frame(CONFORMED_SCHEMA, late_rows), meters)
    assert to_sorted_tuples(lake.read(tables.DAILY_CONSUMPTION), "date") == [
        (date(2024, 10, 2),)
    ]
    assert to_sorted_tuples(
        lake.read(tables.QUARANTINE), "reading_id", "reject_reason"
    ) == [("R0", "negative_consumption")]
    assert len(untouched_files) == 2
    assert untouched_files < list_data_files(lake.root)


def test_quarantine_replay_releases_orphans_once_meters_are_registered(
    spark, odd_dir, lake
):
    dataset = Dataset(spark, odd_dir)
    silver.store_readings(
        lake, dataset.conformed, dataset.meters.filter("meter_id != 'MTR-2'")
    )
    outcomes = to_sorted_tuples(
        incremental.replay_quarantine(lake, dataset.meters), "meter_id", "outcome"
    )
    tagged_rows = [
        row
        for row in run_reference_sql("tagged_readings", odd_dir).to_pylist()
        if row["meter_id"] == "MTR-2"
    ]
    assert outcomes == sorted(
        ("MTR-2", row["reject_reason"] or "released") for row in tagged_rows
    )
    assert_readings_match_sql(lake, odd_dir)
    assert incremental.replay_quarantine(lake, dataset.meters).isEmpty()


def test_incremental_load_matches_full_load(spark, lake, shared_lake, tmp_path):
    initial_filters = {
        feeds.READINGS: lambda row: row[-1] < date(2024, 11, 1) and row[4] != "E",
        feeds.READINGS_DRIFT: lambda row: row[-1] < date(2024, 10, 31),
        feeds.METERS: lambda row: row[0] != "MTR-2",
        feeds.CUSTOMERS: lambda row: row[0] != "ACC-3",
        feeds.CUSTOMER_CHANGES: lambda row: row[0] % 2,
    }
    rows_by_feed = made_up.generate_edge_case_feeds()
    initial_batch = {
        feed: list(filter(initial_filters.get(feed), rows))
        for feed, rows in rows_by_feed.items()
    }
    late_batch = {
        feed: [row for row in rows_by_feed[feed] if not is_initial(row)]
        for feed, is_initial in initial_filters.items()
    }

    run_full_load(
        spark, made_up.write_source_files(initial_batch, tmp_path / "source"), lake.root
    )
    loaded_files = run_increment(
        spark, made_up.write_source_files(late_batch, tmp_path / "source"), lake.root
    )
    assert sum("/readings/batch_date=2024-10-31/" in path for path in loaded_files) == 1
    assert not any(
        "/readings_drift/batch_date=2024-10-30/" in path for path in loaded_files
    )
    assert_same_layers(lake, shared_lake)


def test_redelivered_file_replaces_its_previous_rows(
    spark, lake, shared_lake, tmp_path
):
    rows_by_feed = made_up.generate_edge_case_feeds()
    batch_date = date(2024, 11, 3)
    corrected_rows = [
        row[:-1] for row in rows_by_feed[feeds.READINGS] if row[-1] == batch_date
    ]
    rows_by_feed[feeds.READINGS] = [
        row for row in rows_by_feed[feeds.READINGS] if row[-1] != batch_date
    ]
    # The bad file supersedes readings from other deliveries, which redelivery must restore.
    bad_rows = [
        ("RD-", row[1], row[2], "0", "A") for row in rows_by_feed[feeds.READINGS][:400]
    ]
    file = tmp_path / "source/readings/sent 100%+again/readings_20241103.csv"
    made_up.write_csv(file, READING_COLUMNS, bad_rows)
    source = made_up.write_source_files(rows_by_feed, tmp_path / "source")
    run_full_load(spark, source, lake.root)

    made_up.write_csv(file, READING_COLUMNS, corrected_rows)
    with stopped_before_writing(tables.BRONZE_READINGS):
        load_files(lake, source, lake.read(tables.METERS))
    assert load_files(lake, source, lake.read(tables.METERS)) == []
    assert_same_layers(lake, shared_lake)


def test_invalid_and_emptied_files_do_not_affect_other_files_in_delivery(
    lake, frame, tmp_path
):
    # Synthetic data: duplicates, null meter IDs and an unparseable timestamp.
    valid_rows = [("R1", "M1", "2024-10-01 00:00:00", "1", "A")] * 2
    null_key_rows = [
        ("R1", None, "2024-10-01 00:00:00", "1", "A"),
        ("R1", "M1", "never", None, None),
    ] * 2

    def load_and_count(name, rows):
        made_up.write_csv(
            tmp_path / f"source/readings/batch_date=2024-10-01/{name}.csv",
            READING_COLUMNS,
            rows,
        )
        assert (
            len(
                load_files(
                    lake, str(tmp_path / "source"), frame("meter_id string", [("M1",)])
                )
            )
            == 1
        )
        target_tables = (
            tables.BRONZE_READINGS,
            tables.READINGS,
            tables.QUARANTINE,
            tables.DAILY_CONSUMPTION,
        )
        return [lake.read(table).count() for table in target_tables]

    incremental.initialize_daily_totals(lake)
    assert load_and_count("empty", []) == [0, 0, 0, 0]
    assert load_and_count("keyless", null_key_rows) == [4, 0, 4, 0]
    assert load_and_count("sound", valid_rows) == [6, 1, 4, 1]
    assert load_and_count("keyless", []) == [2, 1, 0, 1]
    assert load_and_count("empty", null_key_rows[:1]) == [3, 1, 1, 1]
    assert to_sorted_tuples(
        lake.read(tables.LOADED_DELIVERIES), "row_count", "meter_rows"
    ) == [(1, 1), (2, 2), (4, 2)]


def test_interrupted_load_into_new_and_existing_partitions_writes_rows_exactly_once(
    lake, frame, tmp_path
):
    def load_batch(day, rows):
        made_up.write_csv(
            tmp_path / f"source/readings/batch_date=2024-10-0{day}/0.csv",
            READING_COLUMNS,
            rows,
        )
        load_files(lake, str(tmp_path / "source"), frame("meter_id string", [("M1",)]))

    # Synthetic data: in the existing partition, R1 and invalid R2 win deduplication and R9 loses; the rest are new dates.
    initial_rows = [
        ("R5", "M1", f"2024-10-01 0{hour}:00:00", "1", "A") for hour in range(3)
    ]
    incoming_rows = [
        ("R1", "M1", "2024-10-01 00:00:00", "2", "A"),
        ("R9", "M1", "2024-10-01 01:00:00", "2", "A"),
        ("R2", "M1", "2024-10-01 02:00:00", "-2", "A"),
        ("R3", "M1", "2024-10-02 23:30:00", "4", None),
        ("R4", None, "2024-10-02 23:30:00", "4", "A"),
        ("R6", "M1", "never", "4", "A"),
    ]
    incremental.initialize_daily_totals(lake)
    load_batch(1, initial_rows)
    with stopped_before_writing(tables.READINGS):
        load_batch(3, incoming_rows * 2)
    lake.recover(tables.READINGS)
    assert to_sorted_tuples(lake.read(tables.READINGS), "reading_id", "day(date)") == [
        ("R1", 1),
        ("R3", 2),
        ("R5", 1),
    ]
    assert to_sorted_tuples(
        lake.read(tables.QUARANTINE), "reading_id", "day(date)", "reject_reason"
    ) == [
        ("R2", 1, "negative_consumption"),
        *[("R4", 2, "orphan_meter")] * 2,
        *[("R6", 3, "invalid_timestamp")] * 2,
    ]
    assert to_sorted_tuples(
        lake.read(tables.DAILY_CONSUMPTION), "day(date)", "total_kwh"
    ) == [(1, 3.0), (2, 4.0)]
    assert lake.has_declared_schema(tables.READINGS)
