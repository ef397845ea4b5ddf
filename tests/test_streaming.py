"""Verify that each stream matches the batch result after a mid-batch failure and restart."""

import shutil
from datetime import date

import pytest

from meterlake.dataset import Dataset
from meterlake.operators.conform import READING_COLUMNS
from meterlake.plans.controls import ingested_deliveries, validated_deliveries
from meterlake.queries import sql
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import stream_feed
from meterlake.streaming.accounts import track_customer_history
from meterlake.streaming.from_files import STREAMS
from meterlake.streaming.readings import ingest_readings
from tests import made_up
from tests.compare import (
    assert_same_rows,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
    with_customer_key,
)
from tests.stops import list_data_files, stopped_before_writing

READING_FEEDS = (feeds.READINGS, feeds.READINGS_DRIFT)


@pytest.fixture
def run(spark, lake, odd_dir, tmp_path):
    """Run a stream over two batches of files. The second batch fails before writing `table` and is retried."""
    dataset = Dataset(spark, odd_dir)
    rows_by_feed = made_up.generate_edge_case_feeds()
    lake.replace_all(
        {tables.METERS: dataset.meters, tables.CUSTOMERS: dataset.customers}
    )

    def get_batch_rows(feed, batch_index):
        if feed.daily:
            return [
                row
                for row in rows_by_feed[feed]
                if (row[-1] >= date(2024, 11, 1)) == batch_index
            ]
        return rows_by_feed[feed][batch_index::2] + rows_by_feed[feed][:5]

    def run_stream(stream_name, input_feeds, table):
        def process_available_files():
            query = STREAMS[stream_name](lake, str(tmp_path / "source"), None)
            query.awaitTermination()
            return query

        made_up.write_source_files(
            {feed: get_batch_rows(feed, 0) for feed in input_feeds}, tmp_path / "source"
        )
        process_available_files()
        made_up.write_source_files(
            {feed: get_batch_rows(feed, 1) for feed in input_feeds}, tmp_path / "source"
        )
        with stopped_before_writing(table):
            process_available_files()
        return process_available_files()

    return run_stream


def read_without_batch_id(lake, table):
    return lake.read(table).drop(tables.STREAM_BATCH)


def test_ingest_loads_each_file_exactly_once(run, lake, odd_dir):
    query = run("ingest", [feeds.READINGS], tables.LIVE_BRONZE_READINGS)
    bronze_df = read_without_batch_id(lake, tables.LIVE_BRONZE_READINGS)
    assert_same_rows(
        bronze_df.drop("_source_file", "_ingested_at"),
        run_sql("FROM readings", odd_dir),
    )
    assert bronze_df.filter(
        "NOT contains(_source_file, string(batch_date)) OR _ingested_at IS NULL"
    ).isEmpty()
    assert query.lastProgress.numInputRows == 0
    batches = to_sorted_tuples(
        lake.read(tables.LIVE_BRONZE_READINGS),
        tables.STREAM_BATCH,
        "batch_date >= '2024-11-01'",
    )
    assert set(batches) == {(0, False), (1, True)}


def test_stream_starts_on_empty_source_and_processes_one_file_per_batch(
    spark, lake, odd_dir, tmp_path
):
    source = made_up.write_source_files({feeds.READINGS: []}, tmp_path / "source")
    query = ingest_readings(
        lake,
        stream_feed(spark, source, feeds.READINGS, max_files_per_batch=1),
        "100 milliseconds",
    )
    try:
        made_up.write_source_files(
            {feeds.READINGS: made_up.generate_edge_case_feeds()[feeds.READINGS]},
            tmp_path / "draft",
        )
        for delivery in (tmp_path / "draft/readings").iterdir():
            delivery.rename(tmp_path / "source/readings" / delivery.name)
        query.processAllAvailable()
    finally:
        query.stop()
    bronze_df = lake.read(tables.LIVE_BRONZE_READINGS)
    assert bronze_df.select(tables.STREAM_BATCH).distinct().count() == 4
    assert_same_rows(
        bronze_df.select(*READING_COLUMNS, "batch_date"),
        run_sql("FROM readings", odd_dir),
    )


def test_deduplication_emits_each_on_time_key_once(run, lake, odd_dir):
    run("deduplicate", [feeds.READINGS], tables.LIVE_SKIPPED_READINGS)
    is_on_time = "coalesce(meter_id IS NOT NULL AND batch_date - read_timestamp::DATE BETWEEN 0 AND 3, false)"
    main_feed_sql = "-- uses: conform_readings\nSELECT * EXCLUDE (feed) FROM conform_readings WHERE feed = 'main' AND"
    assert_same_rows(
        read_without_batch_id(lake, tables.LIVE_SKIPPED_READINGS),
        run_sql(sql.resolve_dependencies(f"{main_feed_sql} NOT {is_on_time}"), odd_dir),
    )

    on_time_rows = {
        tuple(row.values())[:5]
        for row in run_sql(
            sql.resolve_dependencies(f"{main_feed_sql} {is_on_time}"), odd_dir
        ).to_pylist()
    }
    unique_rows = to_sorted_tuples(
        read_without_batch_id(lake, tables.LIVE_UNIQUE_READINGS).drop("date")
    )
    assert set(unique_rows) <= on_time_rows
    assert sorted(row[1:3] for row in unique_rows) == sorted(
        {row[1:3] for row in on_time_rows}
    )


def corrupt_partition_files(partition_dir):
    """Corrupt a partition's data files so that any job that reads them fails."""
    assert list_data_files(partition_dir)
    for file in list_data_files(partition_dir):
        file.write_bytes(b"not Parquet")


def test_deduplication_handles_out_of_order_deliveries_and_prunes_partitions(
    lake, tmp_path
):
    def process_delivery(day, *timestamps):
        rows = [
            ("R", "M", f"2024-10-{timestamp}", "1", "A", date(2024, 10, day))
            for timestamp in timestamps
        ]
        source = made_up.write_source_files({feeds.READINGS: rows}, tmp_path / "source")
        STREAMS["deduplicate"](lake, source, None).awaitTermination()

    process_delivery(20, "17 00:00:00", "20 23:59:59")
    process_delivery(10, "10 00:00:00")
    process_delivery(20, "17 00:00:00", "17 00:00:01")
    assert to_sorted_tuples(lake.read(tables.LIVE_UNIQUE_READINGS), "day(date)") == [
        (10,),
        (17,),
        (17,),
        (20,),
    ]
    corrupt_partition_files(f"{lake.path(tables.LIVE_UNIQUE_READINGS)}/date=2024-10-17")
    process_delivery(21, "17 00:00:00", "20 23:59:59")
    assert lake.read(tables.LIVE_UNIQUE_READINGS, [date(2024, 10, 20)]).count() == 1
    assert lake.read(tables.LIVE_SKIPPED_READINGS).count() == 1


def test_validation_routes_every_row_once(run, lake, odd_dir):
    run("validate", READING_FEEDS, tables.LIVE_QUARANTINE)
    accepted_df = read_without_batch_id(lake, tables.LIVE_ACCEPTED)
    rejected_df = read_without_batch_id(lake, tables.LIVE_QUARANTINE)
    all_readings = run_reference_sql("conform_readings", odd_dir).drop_columns("feed")
    assert_same_rows(accepted_df.union(rejected_df.drop("reject_reason")), all_readings)
    valid_sql = """-- uses: conform_readings
        SELECT * EXCLUDE (feed) FROM conform_readings SEMI JOIN meters USING (meter_id)
        WHERE consumption_kwh >= 0 AND read_timestamp IS NOT NULL"""
    assert_same_rows(accepted_df, run_sql(sql.resolve_dependencies(valid_sql), odd_dir))
    assert to_sorted_tuples(
        validated_deliveries(lake), "sum(row_count)", "count(DISTINCT outcome)"
    ) == [(all_readings.num_rows, 5)]


def test_daily_consumption_does_not_double_count_readings(run, lake, odd_dir):
    run("daily-consumption", READING_FEEDS, tables.DAILY_CONSUMPTION)
    assert_same_rows(
        lake.read(tables.DAILY_CONSUMPTION), run_reference_sql("daily_totals", odd_dir)
    )
    assert_same_rows(
        lake.read(tables.QUARANTINE).drop("date"),
        run_reference_sql("silver_quarantine", odd_dir),
    )


def test_customer_history_handles_replayed_and_backdated_changes(run, lake, odd_dir):
    run("customer-history", [feeds.CUSTOMER_CHANGES], tables.DIM_CUSTOMER)
    assert_same_rows(
        lake.read(tables.DIM_CUSTOMER),
        with_customer_key(run_reference_sql("customer_versions", odd_dir)),
    )


def test_payments_match_invoices_regardless_of_arrival_order(run, lake, odd_dir):
    run("payment-matching", [feeds.INVOICES, feeds.PAYMENTS], tables.LIVE_MATCHES)
    assert read_without_batch_id(lake, tables.LIVE_MATCHES).count() > 5
    assert_same_rows(
        read_without_batch_id(lake, tables.LIVE_MATCHES).drop("paid_date"),
        run_reference_sql("timely_payments", odd_dir),
    )


def test_payment_matching_prunes_partitions_outside_match_window(lake, tmp_path):
    def process_delivery(invoices, payments):
        invoice_rows = [
            (invoice_id, "A", None, None, 1.0, 500, day, "paid")
            for invoice_id, day in invoices
        ]
        payment_rows = [
            (f"PAY-{invoice_id}", invoice_id, "A", "500", day, "card")
            for invoice_id, day in payments
        ]
        source = made_up.write_source_files(
            {feeds.INVOICES: invoice_rows, feeds.PAYMENTS: payment_rows},
            tmp_path / "source",
        )
        STREAMS["payment-matching"](lake, source, None).awaitTermination()

    process_delivery([("old", "2024-06-01"), ("new", "2024-10-01")], [])
    corrupt_partition_files(f"{lake.path(tables.LIVE_INVOICES)}/issued_date=2024-06-01")
    process_delivery([], [("new", "2024-10-26"), ("stray", "1990-01-01")])
    assert to_sorted_tuples(
        lake.read(tables.LIVE_MATCHES), "invoice_id", "days_to_pay"
    ) == [("new", 25)]


def test_meter_status_batch_rewrites_only_changed_buckets(lake, frame, tmp_path):
    def process_delivery(meter_ids, timestamp):
        rows = [
            ("R", meter_id, f"2024-10-{timestamp}", "1", "A", date(2024, 10, 9))
            for meter_id in meter_ids
        ]
        source = made_up.write_source_files(
            {feeds.READINGS: rows, feeds.READINGS_DRIFT: []}, tmp_path / "source"
        )
        STREAMS["meter-status"](lake, source, None).awaitTermination()
        return list_data_files(lake.path(tables.METER_STATUS))

    lake.replace(
        tables.METERS,
        frame(
            tables.METERS.columns,
            [(meter_id, *[None] * 5) for meter_id in made_up.METERS],
        ),
    )
    initial_files = process_delivery(made_up.METERS, "01 00:00:00")
    assert (
        len(initial_files) > 1
        and len(initial_files - process_delivery(["MTR-3"], "01 12:00:00")) == 1
    )
    process_delivery(["MTR-4"], "02 00:00:01")
    assert to_sorted_tuples(
        lake.read(tables.METER_STATUS).filter("NOT is_silent"), "meter_id"
    ) == [("MTR-3",), ("MTR-4",)]


def test_customer_history_recovers_from_failed_initial_write(
    spark, lake, odd_dir, odd_source
):
    customers_df = Dataset(spark, odd_dir).customers
    changes_df = stream_feed(spark, odd_source, feeds.CUSTOMER_CHANGES)
    with pytest.raises(Exception, match="lost its disk"):
        track_customer_history(
            lake,
            changes_df,
            customers_df.filter("account_id < 'ACC-5' OR raise_error('lost its disk')"),
        )
    track_customer_history(lake, changes_df, customers_df).awaitTermination()
    assert_same_rows(
        lake.read(tables.DIM_CUSTOMER),
        with_customer_key(run_reference_sql("customer_versions", odd_dir)),
    )


def test_stream_after_batch_load_merges_new_file_for_loaded_date(
    loaded_lake, odd_source, tmp_path
):
    source = shutil.copytree(odd_source, tmp_path / "source")
    rows = [
        ("second", "MTR-3", timestamp, "1", "A", made_up.DAYS[0])
        for timestamp in ("2024-10-30 00:00:07", None)
    ]
    initial_counts = [
        loaded_lake.read(table).count()
        for table in (tables.READINGS, tables.QUARANTINE)
    ]
    STREAMS["daily-consumption"](
        loaded_lake, made_up.write_source_files({feeds.READINGS: rows}, source), None
    ).awaitTermination()
    assert [
        loaded_lake.read(table).count() - 1
        for table in (tables.READINGS, tables.QUARANTINE)
    ] == initial_counts


def test_stream_after_batch_load_does_not_duplicate_rows(
    loaded_lake, odd_source, odd_dir
):
    STREAMS["daily-consumption"](loaded_lake, odd_source, None).awaitTermination()
    assert_same_rows(
        loaded_lake.read(tables.DAILY_CONSUMPTION),
        run_reference_sql("daily_totals", odd_dir),
    )
    assert_same_rows(
        loaded_lake.read(tables.QUARANTINE).drop("date"),
        run_reference_sql("silver_quarantine", odd_dir),
    )


def test_stream_parses_batch_date_from_file_name(lake, tmp_path):
    made_up.write_csv(
        tmp_path / "readings/readings_2024-10-02.csv",
        READING_COLUMNS,
        [("R", "M", None, "1", "A")],
    )
    STREAMS["ingest"](lake, str(tmp_path), None).awaitTermination()
    assert to_sorted_tuples(ingested_deliveries(lake)) == [
        (date(2024, 10, 2), 1, 0, "R", "R")
    ]
