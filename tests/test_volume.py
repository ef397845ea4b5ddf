"""Test the shuffles, writes and partition sizes of jobs that process readings. All readings are synthetic."""

from datetime import timedelta
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit, spark_partition_id, udf

from meterlake import Lakehouse, sizes
from meterlake.dataset import Dataset
from meterlake.operators import anomalies, cleaning, faults, screening, subjects
from meterlake.operators.conform import MAIN_FORMAT, READING_COLUMNS, conform_schema
from meterlake.operators.duplicates import collapse_duplicates
from meterlake.operators.star import aggregate_daily_consumption
from meterlake.operators.validation import validator
from meterlake.plans import bronze, erasure, incremental, silver
from meterlake.plans.loads import run_full_load
from meterlake.plans.redelivery import load_files
from meterlake.queries import drills, insights, layers
from meterlake.sources import bulk, feeds, tables
from meterlake.sources.deliveries import stream_feed
from meterlake.sources.lakehouse import TableChange
from meterlake.streaming.readings import deduplicate_readings, track_daily_consumption
from tests import made_up
from tests.compare import (
    assert_same_rows,
    executed_plan,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.test_scale import count_reading_shuffles


@pytest.fixture(scope="module")
def tight_spark(spark):
    """Return a session whose broadcast threshold fits a few meter IDs but not the meters table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    return session


@pytest.fixture(scope="module")
def content(spark):
    """Generate feeds with two days of readings, including duplicates, for 20 registered meters and one unregistered."""
    timestamps = [
        made_up.utc("2024-10-01") + timedelta(minutes=30 * slot) for slot in range(96)
    ]
    readings = [
        (
            f"RD-{meter}-{slot}",
            f"MTR-{meter}",
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            str(slot / 100),
            "A",
            timestamp.date(),
        )
        for meter in (*range(20), "X")
        for slot, timestamp in enumerate(timestamps)
    ]
    meters = [
        (f"MTR-{i}", f"ACC-{i}", "gas", "1", "2024-01-01", "0.4") for i in range(20_000)
    ]
    overrides = {
        feeds.READINGS: readings + readings[::50],
        feeds.READINGS_DRIFT: [],
        feeds.METERS: meters,
    }
    return made_up.generate_edge_case_feeds() | overrides


@pytest.fixture(scope="module")
def data(tight_spark, content, tmp_path_factory):
    return Dataset(
        tight_spark, made_up.write_parquet(content, tmp_path_factory.mktemp("regular"))
    )


@pytest.fixture(scope="module")
def source(content, tmp_path_factory):
    return made_up.write_source_files(
        content, tmp_path_factory.mktemp("regular-source")
    )


@pytest.fixture
def lake(tight_spark, tmp_path):
    return Lakehouse(tight_spark, str(tmp_path / "lake"))


@pytest.fixture
def watch_writes(monkeypatch):
    """Return a function that starts recording a callback's result for each DataFrame about to be written."""

    def start_recording(callback):
        results = []

        def wrap_write(write):
            def record_and_write(writer, *args, **options):
                results.append(callback(writer._df))
                write(writer, *args, **options)

            return record_and_write

        for method_name in ("parquet", "csv"):
            monkeypatch.setattr(
                DataFrameWriter,
                method_name,
                wrap_write(getattr(DataFrameWriter, method_name)),
            )
        return results

    return start_recording


@pytest.fixture
def shuffles(data, watch_writes):
    """Record how many times each write shuffles the readings."""
    return watch_writes(lambda df: count_write_shuffles(df, data.conformed))


def count_write_shuffles(df, readings_df):
    """Count reading shuffles. Writes of only meter IDs are ignored: they shuffle the meters table, which is larger here."""
    return 0 if df.columns == ["meter_id"] else count_reading_shuffles(df, readings_df)


def test_load_files_shuffles_readings_once(lake, source, data, shuffles):
    load_files(lake, source, data.meters)
    assert sum(shuffles) == 1
    assert_same_rows(
        lake.read(tables.READINGS).drop("date"),
        run_reference_sql("silver_readings", data.folder),
    )


def count_scanned_rows(node):
    """Count the rows an executed plan read from files, excluding scans of the meters table."""
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        is_meters_scan = "supply_id" in node.relation().schema().toDDL()
        return 0 if is_meters_scan else node.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_scanned_rows(
            node.plan() if node_type.endswith("QueryStageExec") else node.executedPlan()
        )
    return sum(
        count_scanned_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.fixture
def reads(data, watch_writes, monkeypatch):
    """Record the result of `count_scanned_rows` for each write and each `collect` call."""
    original_collect = type(data.meters).collect
    scanned_row_counts = []

    def collect_and_record(df):
        rows = original_collect(df)
        scanned_row_counts.append(
            count_scanned_rows(df._jdf.queryExecution().executedPlan())
        )
        return rows

    monkeypatch.setattr(type(data.meters), "collect", collect_and_record)
    watch_writes(collect_and_record)
    return scanned_row_counts


def test_load_files_scans_readings_once_per_step(lake, source, data, content, reads):
    """The four steps are ingestion, counting, deduplication and aggregation."""
    incremental.initialize_daily_totals(lake)
    load_files(lake, source, data.meters)
    assert round(sum(reads) / len(content[feeds.READINGS])) == 4
    assert_same_rows(
        lake.read(tables.DAILY_CONSUMPTION),
        run_reference_sql("daily_totals", data.folder),
    )


def test_deduplicate_by_day_sorts_once(data):
    deduplicated_df = cleaning.deduplicate_by_day(
        cleaning.with_partition_date(data.conformed), collapse_duplicates
    )
    assert executed_plan(deduplicated_df).count(" Sort [") == 1


def test_silver_build_needs_no_extra_scan_with_large_meters_table(
    lake, data, content, reads
):
    """The readings are scanned once for counting and once for deduplication."""
    silver.store_readings(lake, data.conformed, data.meters)
    assert round(sum(reads) / len(content[feeds.READINGS])) == 2
    assert_same_rows(
        lake.read(tables.QUARANTINE).drop("date"),
        run_reference_sql("silver_quarantine", data.folder),
    )


@pytest.mark.parametrize("kept", ["true", "meter_id IS NULL", "false"])
def test_edge_case_and_empty_inputs_are_stored_identically_with_and_without_broadcast(
    spark, harsh_lake, odd_dir, kept
):
    lakes = harsh_lake, Lakehouse(spark, f"{harsh_lake.root}-small")
    for lake in lakes:
        data = Dataset(lake.spark, odd_dir)
        silver.store_readings(lake, data.conformed.filter(kept), data.meters)
    for table in (tables.READINGS, tables.QUARANTINE, tables.LOADED_DELIVERIES):
        assert_same_rows(*(lake.read(table) for lake in lakes))


def test_correction_scans_overlapping_delivery_once(
    lake, data, content, reads, tmp_path
):
    def write_delivery(day, rows):
        made_up.write_csv(
            tmp_path / f"source/readings/batch_date=2024-10-0{day}/0.csv",
            READING_COLUMNS,
            rows,
        )

    late_row, *first_day_rows = (row[:-1] for row in content[feeds.READINGS][:3])
    second_day_rows = [row[:-1] for row in content[feeds.READINGS] if row[-1].day == 2]
    write_delivery(1, first_day_rows)
    write_delivery(
        2, [*second_day_rows, late_row, late_row, ("RD-none", None, *late_row[2:])]
    )
    load_files(lake, str(tmp_path / "source"), data.meters)
    write_delivery(1, first_day_rows[:1])
    reads.clear()
    load_files(lake, str(tmp_path / "source"), data.meters)
    assert sum(row_count >= len(second_day_rows) for row_count in reads) == 1
    assert to_sorted_tuples(
        lake.read(tables.READINGS, ["2024-10-01"]), "reading_id"
    ) == [("RD-0-0",), ("RD-0-1",)]
    assert to_sorted_tuples(
        lake.read(tables.QUARANTINE, ["2024-10-01"]), "reading_id"
    ) == [("RD-none",)]


def test_rebuild_days_shuffles_readings_once(lake, data, content, shuffles):
    days = sorted({row[-1] for row in content[feeds.READINGS]})
    lake.commit(incremental.rebuild_days(lake, data.conformed, data.meters, days))
    assert sum(shuffles) == 1
    assert_same_rows(
        lake.read(tables.READINGS).drop("date"),
        run_reference_sql("silver_readings", data.folder),
    )


def test_skew_handling_does_not_change_deduplication_result(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 100)
    monkeypatch.setattr(cleaning, "LANE_ROWS", 100)
    dated_df = cleaning.with_partition_date(Dataset(spark, odd_dir).conformed)
    expected_df = collapse_duplicates(dated_df).drop("duplicates")
    assert_same_rows(
        cleaning.deduplicate_by_day(dated_df, collapse_duplicates), expected_df
    )


def test_split_size_is_restored_when_outermost_context_exits_or_fails(spark):
    original_split_bytes = sizes.get_max_partition_bytes(spark)
    with pytest.raises(KeyError), bulk.use_small_splits(spark):
        with bulk.use_small_splits(spark):
            pass
        assert (
            sizes.get_max_partition_bytes(spark)
            == bulk.SPLIT_BYTES
            < original_split_bytes
        )
        raise KeyError
    assert sizes.get_max_partition_bytes(spark) == original_split_bytes


def test_erasure_rewrites_readings_with_zstd_and_small_splits(
    lake, source, watch_writes
):
    bronze.ingest_feeds(lake, source, [feeds.READINGS, feeds.CUSTOMERS, feeds.METERS])
    writes = watch_writes(
        lambda df: (df.columns, sizes.get_max_partition_bytes(lake.spark))
    )
    erasure.erase_subjects(
        lake, lake.spark.sql("SELECT 'ACC-1' AS account_id, now() AS requested_at")
    )
    assert {
        split_bytes for columns, split_bytes in writes if "reading_id" in columns
    } == {bulk.SPLIT_BYTES}
    files = Path(lake.path(tables.BRONZE_READINGS)).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_full_load_and_erasure_scan_readings_once_per_step(lake, source, reads):
    """The load ingests, counts, deduplicates and aggregates. Erasure searches twice, then stages and publishes two tables."""
    run_full_load(lake.spark, source, lake.root)
    audit_df = erasure.erase_subjects(
        lake, lake.spark.sql("SELECT 'ACC-1' AS account_id, now() AS requested_at")
    )
    assert sum(row_count >= 19 * 96 for row_count in reads) == 4 + 6
    assert ("silver", "readings", 20 * 96, 96, 19 * 96) in to_sorted_tuples(audit_df)


def test_store_readings_scales_partitions_with_row_count(
    lake, data, watch_writes, monkeypatch
):
    monkeypatch.setattr(sizes, "TASK_ROWS", 50)
    partition_counts = watch_writes(
        lambda df: df.rdd.getNumPartitions() if "part" in df.columns else 0
    )
    silver.store_readings(lake, data.conformed, data.meters)
    assert max(partition_counts) > data.conformed.count() / 50


def test_streaming_aggregation_shuffles_batch_once(lake, source, data, shuffles):
    stream_df = conform_schema(
        stream_feed(lake.spark, source, feeds.READINGS), MAIN_FORMAT
    )
    query = track_daily_consumption(lake, stream_df, data.meters)
    query.awaitTermination()
    assert sum(shuffles) == 1
    assert_same_rows(
        lake.read(tables.DAILY_CONSUMPTION),
        run_reference_sql("daily_totals", data.folder),
    )


def test_only_skewed_meter_is_shuffled_twice(data, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 150)
    dated_df = cleaning.with_partition_date(
        data.conformed.union(data.conformed.filter("meter_id = 'MTR-0'"))
    )
    flagged_df = cleaning.mark_duplicates_by_day(
        dated_df, day_rows=1_100, meter_day_rows=200
    )
    assert count_reading_shuffles(flagged_df, dated_df) == 1
    assert to_sorted_tuples(flagged_df, "count_if(NOT is_duplicate)") == [(21 * 96,)]


def test_partition_size_is_bounded_with_null_timestamp_skew(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 100)
    monkeypatch.setattr(cleaning, "LANE_ROWS", 100)
    monkeypatch.setattr(sizes, "TASK_ROWS", 200)
    flagged_df = cleaning.mark_duplicates_by_day(
        generate_meter_day_readings(spark, "timestamp(NULL)"), 4_000, 4_000
    )
    assert to_sorted_tuples(flagged_df, "count_if(NOT is_duplicate)") == [(4_000,)]
    assert get_max_partition_rows(flagged_df) <= 1_000


def generate_meter_day_readings(spark, timestamp_expr):
    constant_exprs = (
        "'M' AS meter_id",
        "1D AS consumption_kwh",
        "'A' AS read_type",
        "DATE '1970-01-01' AS date",
    )
    return spark.range(0, 4_000, 1, 40).selectExpr(
        "string(id) AS reading_id",
        f"{timestamp_expr} AS read_timestamp",
        *constant_exprs,
    )


def get_max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_partition_size_is_bounded_with_skewed_meter_day(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 100)
    monkeypatch.setattr(cleaning, "LANE_ROWS", 100)
    monkeypatch.setattr(sizes, "TASK_ROWS", 200)
    flagged_df = cleaning.mark_duplicates_by_day(
        generate_meter_day_readings(spark, "timestamp_seconds(id % 3000)"), 4_000, 4_000
    )
    assert to_sorted_tuples(flagged_df, "count_if(NOT is_duplicate)") == [(3_000,)]
    assert get_max_partition_rows(flagged_df) <= 1_000


def test_streaming_deduplication_shuffles_new_days_once(lake, source, shuffles):
    stream_df = conform_schema(
        stream_feed(lake.spark, source, feeds.READINGS), MAIN_FORMAT
    )
    deduplicate_readings(lake, stream_df).awaitTermination()
    assert sum(shuffles) == 1
    assert lake.read(tables.LIVE_UNIQUE_READINGS).count() == 21 * 96


def test_trace_defects_scales_partitions_with_row_count(
    data, watch_writes, monkeypatch
):
    flagged_df = faults.inject_all_defects(data.stored_clean_readings(), data.meters)
    monkeypatch.setattr(sizes, "TASK_ROWS", 50)
    num_partitions = sizes.compute_num_partitions(
        data.spark, faults.inject_gaps(flagged_df).count()
    )
    plans = watch_writes(executed_plan)
    outcomes_df = faults.trace_defects(flagged_df, data.meters)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in plans[-1]
    assert to_sorted_tuples(outcomes_df, "sum(row_count)") == [
        (faults.defect_ledger(flagged_df).count(),)
    ]


def test_validation_does_not_shuffle_readings_with_meters_at_broadcast_threshold(
    spark, data
):
    session = spark.newSession()
    dataset = Dataset(session, data.folder)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        sizes.estimate_size_bytes(dataset.meters.select("meter_id")),
    )
    assert (
        count_reading_shuffles(
            validator(dataset.conformed, dataset.meters)(dataset.conformed),
            dataset.conformed,
        )
        == 0
    )


def test_merge_joins_only_dates_with_existing_readings(lake, data, watch_writes):
    is_initial_reading = "reading_id = 'RD-1-1'"
    lake.commit(
        incremental.merge_readings(
            lake, data.conformed.filter(is_initial_reading), data.meters
        )
    )
    incoming_df = data.conformed.filter(
        "batch_date = '2024-10-02' OR meter_id = 'MTR-1'"
    )
    shuffle_counts = watch_writes(lambda df: count_write_shuffles(df, incoming_df))
    incremental.load_deliveries(lake, incoming_df, data.meters)
    assert sum(shuffle_counts) == 1
    assert lake.read(tables.READINGS).count() == 21 * 48


def test_inject_schema_drift_shuffles_readings_once(data, shuffles):
    assert drills.inject_schema_drift(data.spark, data.folder).count() == 20 * 48
    assert sum(shuffles) == 1


def test_collision_check_scales_partitions_with_row_count(data, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", 50)
    shifted_df = drills.inject_late(data.spark, data.folder)
    assert shifted_df.rdd.getNumPartitions() > 20 * 96 / 50
    has_duplicate_key = "count(*) OVER (PARTITION BY meter_id, read_timestamp) > 1"
    assert_same_rows(
        shifted_df, shifted_df.withColumn("collides", expr(has_duplicate_key))
    )


def test_flag_occupied_slots_uses_hash_join_to_avoid_sorting(harsh_spark):
    def create_readings(*meter_times):
        rows = [
            (meter_id, made_up.utc(f"2024-10-01 {time}"))
            for meter_id, time in meter_times
        ]
        return made_up.create_dataframe(
            harsh_spark, "meter_id string, read_timestamp timestamp", rows
        )

    dropped_df = create_readings(("M1", "10:00"), ("M2", "10:00"))
    retained_df = create_readings(("M1", "10:29"), ("M2", "10:30"))
    flagged_df = faults._flag_occupied_slots(dropped_df, retained_df)
    assert to_sorted_tuples(flagged_df, "meter_id", "has_mate") == [
        ("M1", True),
        ("M2", False),
    ]
    assert [
        "ShuffledHashJoin" in line
        for line in executed_plan(flagged_df).splitlines()
        if "LeftSemi" in line
    ] == [True]


def test_inject_gaps_shuffles_readings_once(data, shuffles):
    assert to_sorted_tuples(
        drills.inject_gaps(data.spark, data.folder), "count(*)", "count_if(is_dropped)"
    ) == [(1_920, 19)]
    assert sum(shuffles) == 1


def test_spike_detection_scales_partitions_with_row_count(data, monkeypatch):
    monkeypatch.setattr(sizes, "TASK_ROWS", 50)
    assert (
        insights.reading_spikes(data.spark, data.folder).rdd.getNumPartitions()
        > 20 * 96 / 50
    )


def test_inject_duplicates_shuffles_readings_once(data, shuffles):
    assert to_sorted_tuples(
        drills.inject_duplicates(data.spark, data.folder), "count(*)", "sum(copies)"
    ) == [(1_920, 1_927)]
    assert sum(shuffles) == 1


@pytest.fixture(scope="module")
def harsh_data(harsh_spark, data):
    """Return the same dataset in a session that cannot broadcast even a few keys."""
    return Dataset(harsh_spark, data.folder)


@pytest.fixture
def harsh_lake(harsh_spark, tmp_path):
    return Lakehouse(harsh_spark, str(tmp_path / "lake"))


@pytest.fixture
def coarse_filter(monkeypatch):
    """Shrink the Bloom filter to two bits, giving a false positive rate of at least 50%."""
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    monkeypatch.setattr(screening, "_BIT_PLACES", (63,))


@pytest.fixture
def reading_shuffles(data, watch_writes):
    """Record shuffle counts like `shuffles`, but only for writes that contain readings."""
    return watch_writes(
        lambda df: "reading_id" in df.columns
        and count_reading_shuffles(df, data.conformed)
    )


def test_erasing_and_suppressing_many_subjects_does_not_shuffle_other_readings(
    harsh_lake, source, reading_shuffles
):
    bronze.ingest_feeds(
        harsh_lake, source, [feeds.READINGS, feeds.CUSTOMERS, feeds.METERS]
    )
    expected_ids = to_sorted_tuples(
        harsh_lake.read(tables.BRONZE_READINGS).filter("meter_id != 'MTR-1'"),
        "reading_id",
    )
    erasure.erase_subjects(
        harsh_lake,
        harsh_lake.spark.sql("SELECT 'ACC-1' AS account_id, now() AS requested_at"),
    )
    assert (
        to_sorted_tuples(harsh_lake.read(tables.BRONZE_READINGS), "reading_id")
        == expected_ids
    )
    bronze.ingest_feeds(harsh_lake, source, [feeds.READINGS])
    assert (
        to_sorted_tuples(harsh_lake.read(tables.BRONZE_READINGS), "reading_id")
        == expected_ids
    )
    assert sum(reading_shuffles) == 0


def test_bloom_filter_false_positives_are_not_erased_or_counted(
    harsh_spark, coarse_filter
):
    df = harsh_spark.range(200).selectExpr("string(nullif(id % 50, 7)) AS meter_id")
    subject_keys_df = harsh_spark.range(4).selectExpr(
        "string(id + 10) AS account_id", "string(nullif(id, 3)) AS meter_id"
    )
    expected_df = df.filter("meter_id IS NULL OR meter_id NOT IN ('0', '1', '2')")
    assert_same_rows(
        subjects.without_subjects(df, subject_keys_df, "meter_id"), expected_df
    )
    keyed_df = df.selectExpr("1 AS file", "'meter_id' AS key_name", "meter_id AS key")
    assert to_sorted_tuples(
        subjects.count_subjects(keyed_df, subject_keys_df, ["file"]),
        "row_count",
        "subject_rows",
    ) == [(200, 12)]


def test_silver_build_shuffles_once_with_many_unregistered_meters(harsh_data, shuffles):
    totals_df = layers.silver_build(harsh_data.spark, harsh_data.folder)
    assert_same_rows(totals_df, run_reference_sql("silver_build", harsh_data.folder))
    assert sum(shuffles) == 1


def test_skewed_key_deduplication_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 100)
    monkeypatch.setattr(sizes, "TASK_ROWS", 20)
    alternating_meter_id = expr("string(int(reading_id) % 2)")
    skewed_df = generate_meter_day_readings(
        spark, "timestamp_seconds(id % 30)"
    ).withColumn("meter_id", alternating_meter_id)
    flagged_df = cleaning.mark_duplicates_by_day(skewed_df, 4_000, 2_000)
    exchanges = [
        line
        for line in executed_plan(flagged_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert [", 201), REPARTITION_BY_NUM" in line for line in exchanges] == [True, True]
    assert to_sorted_tuples(flagged_df, "count(*)", "count_if(NOT is_duplicate)") == [
        (4_000, 30)
    ]


def test_bloom_filter_false_positives_are_not_quarantined(
    harsh_spark, odd_dir, coarse_filter
):
    assert_same_rows(
        layers.silver_quarantine(harsh_spark, odd_dir),
        run_reference_sql("silver_quarantine", odd_dir),
    )


def test_partition_size_is_bounded_with_skew_from_single_input_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "FLOOD_ROWS", 100)
    monkeypatch.setattr(cleaning, "LANE_ROWS", 100)
    monkeypatch.setattr(sizes, "TASK_ROWS", 200)
    skewed_df = generate_meter_day_readings(
        spark, "timestamp_seconds(id % 30)"
    ).coalesce(1)
    flagged_df = cleaning.mark_duplicates_by_day(skewed_df, 4_000, 4_000)
    assert to_sorted_tuples(flagged_df, "count(*)", "count_if(NOT is_duplicate)") == [
        (4_000, 30)
    ]
    assert get_max_partition_rows(flagged_df) <= 1_000


def test_silver_readings_shuffles_once_with_many_unregistered_meters(
    harsh_data, shuffles
):
    clean_df = layers.silver_readings(harsh_data.spark, harsh_data.folder)
    assert_same_rows(clean_df, run_reference_sql("silver_readings", harsh_data.folder))
    assert sum(shuffles) == 1


def test_full_load_shuffles_once_with_many_unregistered_meters(
    harsh_lake, source, reading_shuffles
):
    run_full_load(harsh_lake.spark, source, harsh_lake.root)
    assert to_sorted_tuples(
        harsh_lake.read(tables.FACT_CONSUMPTION), "sum(reading_count)"
    ) == [(20 * 96,)]
    assert sum(reading_shuffles) == 1


def load_two_late_readings(lake, data):
    """Load two late readings with existing meter and timestamp keys: one replaces the stored row, the other is discarded."""
    original_df = data.conformed.filter("reading_id IN ('RD-1-1', 'RD-2-1')")
    new_reading_id = expr("IF(meter_id = 'MTR-1', 'RD-0', 'RD-9')")
    late_df = original_df.withColumns(
        {"reading_id": new_reading_id, "consumption_kwh": lit(3.0)}
    )
    incremental.load_deliveries(
        lake, late_df.withColumn("batch_date", expr("batch_date + 5")), data.meters
    )


def assert_one_reading_replaced(lake):
    stored_df = lake.read(tables.READINGS)
    assert stored_df.count() == 20 * 96
    assert to_sorted_tuples(
        stored_df.filter("consumption_kwh = 3"), "reading_id", "meter_id"
    ) == [("RD-0", "MTR-1")]
    assert_same_rows(
        lake.read(tables.DAILY_CONSUMPTION), aggregate_daily_consumption(stored_df)
    )


@pytest.fixture
def totalled_lake(harsh_lake, harsh_data):
    silver.store_readings(harsh_lake, harsh_data.conformed, harsh_data.meters)
    incremental.initialize_daily_totals(harsh_lake)
    return harsh_lake


def test_late_arrivals_do_not_shuffle_other_readings_in_partition(
    totalled_lake, harsh_data, watch_writes
):
    first_day_df = harsh_data.conformed.filter("batch_date = '2024-10-01'")
    shuffle_counts = watch_writes(lambda df: count_write_shuffles(df, first_day_df))
    load_two_late_readings(totalled_lake, harsh_data)
    assert_one_reading_replaced(totalled_lake)
    assert sum(shuffle_counts) == 0


def test_bloom_filter_false_positives_do_not_change_stored_readings_or_totals(
    totalled_lake, harsh_data, coarse_filter
):
    load_two_late_readings(totalled_lake, harsh_data)
    assert_one_reading_replaced(totalled_lake)


def test_inject_gaps_shuffles_once_with_many_unregistered_meters(harsh_data, shuffles):
    ledger_df = drills.inject_gaps(harsh_data.spark, harsh_data.folder)
    assert to_sorted_tuples(ledger_df, "count(*)", "count_if(is_dropped)") == [
        (1_920, 19)
    ]
    assert sum(shuffles) == 1


def test_spike_detection_shuffles_twice_with_many_unregistered_meters(
    harsh_data, shuffles
):
    spikes_df = insights.reading_spikes(harsh_data.spark, harsh_data.folder)
    assert sum(shuffles) + count_reading_shuffles(spikes_df, harsh_data.conformed) == 2


def test_inject_duplicates_shuffles_once_with_many_unregistered_meters(
    harsh_data, shuffles
):
    duplicated_df = drills.inject_duplicates(harsh_data.spark, harsh_data.folder)
    assert to_sorted_tuples(duplicated_df, "count(*)", "sum(copies)") == [
        (1_920, 1_927)
    ]
    assert sum(shuffles) == 1


def test_ingestion_starts_writing_before_input_is_fully_read(lake):
    root, row_count = Path(lake.root), 200_000

    @udf("string")
    def generate_reading_id(row_index):
        if row_index < row_count - 1:
            return f"RD-{row_index:040}"
        deadline = monotonic() + 10
        while not any(root.rglob("*.parquet")) and monotonic() < deadline:
            sleep(0.1)
        return "RD-streamed" if any(root.rglob("*.parquet")) else "RD-held"

    table = tables.BRONZE_READINGS
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in table.types.items()
    }
    overrides = {
        "reading_id": generate_reading_id("id"),
        "batch_date": expr("DATE '2024-10-01' + int(id % 2)"),
    }
    lake.commit(
        [
            TableChange(
                table,
                lake.spark.range(row_count, numPartitions=1).withColumns(
                    null_columns | overrides
                ),
                arranged=True,
            )
        ]
    )
    assert to_sorted_tuples(
        lake.read(table), "count(*)", "count_if(reading_id = 'RD-streamed')"
    ) == [(row_count, 1)]


def test_write_bulk_writes_all_rows_when_partitions_exceed_max_concurrent_writers(
    spark, tmp_path
):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"int(id % {bulk.MAX_CONCURRENT_WRITERS + 5}) AS day"
    )
    original_config = [spark.conf.get(key) for key in bulk._UNSORTED_WRITE_CONFIG]
    bulk.write_bulk(df, str(tmp_path / "rows"), folders="day")
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), df)
    assert [
        spark.conf.get(key) for key in bulk._UNSORTED_WRITE_CONFIG
    ] == original_config


def test_spike_detection_splits_only_skewed_meters_across_partitions(
    spark, monkeypatch
):
    readings_df = spark.range(3 * 9 * 48).selectExpr(
        "string(id) AS reading_id",
        "IF(id < 9 * 48, 'quiet', 'busy') AS meter_id",
        "timestamp_seconds(id * 1800) AS read_timestamp",
        "double(IF(id DIV 48 % 9 = 0, 100, id DIV 48 % 9)) AS consumption_kwh",
        "false AS is_implausible",
    )

    def count_partitions(spikes_df, meter_id):
        rows = spikes_df.select(
            "meter_id", spark_partition_id().alias("task")
        ).collect()
        return len({row.task for row in rows if row.meter_id == meter_id})

    monkeypatch.setattr(sizes, "TASK_ROWS", 200)
    baseline_df = anomalies.detect_reading_spikes(readings_df)
    assert (
        count_partitions(baseline_df, "quiet"),
        count_partitions(baseline_df, "busy"),
    ) == (1, 1)
    monkeypatch.setattr(anomalies, "BUSY_METER_ROWS", 9 * 48)
    split_df = anomalies.detect_reading_spikes(readings_df)
    assert count_partitions(split_df, "quiet") == 1 < count_partitions(split_df, "busy")
    assert split_df.count() == 3 * 48
    assert_same_rows(split_df, baseline_df)
