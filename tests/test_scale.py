"""Test the query plan properties needed to handle large and skewed data."""

import re
import statistics
from collections import Counter, defaultdict
from itertools import chain, groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, row_number, spark_partition_id

from meterlake.dataset import Dataset
from meterlake.operators.cleaning import with_partition_date, mark_duplicates_by_day
from meterlake.operators.consumption import enrich_readings
from meterlake.operators.duplicates import collapse_duplicates
from meterlake.operators.joins import lookup_join
from meterlake.operators.medians import grouped_median
from meterlake.operators.numbering import add_row_numbers
from meterlake.operators.sampling import sample_exact
from meterlake.operators.validation import find_unregistered_meters
from meterlake.plans.silver import validator
from meterlake.queries import consumption, insights, quality
from meterlake.sizes import can_broadcast
from meterlake.sources import tables
from tests import made_up
from tests.compare import assert_same_rows, executed_plan


def create_skewed_dataframe(spark, num_rows=30_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 1000, 7)) AS key"
    )


def keys(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS label")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(harsh_spark, how):
    skewed_df = create_skewed_dataframe(harsh_spark)
    lookup_df = keys(harsh_spark)
    actual = lookup_join(skewed_df, lookup_df, "key", spread="id", how=how)
    assert_same_rows(
        actual, skewed_df.join(lookup_df, "key", how).select(actual.columns)
    )
    assert "Broadcast" not in executed_plan(actual)


def test_lookup_join_broadcasts_only_small_tables(spark):
    large_df = spark.range(10**10).selectExpr("id AS key")
    assert "Broadcast" in executed_plan(
        lookup_join(create_skewed_dataframe(spark), keys(spark), "key", spread="id")
    )
    assert "Broadcast" not in executed_plan(
        lookup_join(create_skewed_dataframe(spark), large_df, "key", spread="id")
    )


def test_hot_key_is_salted_across_tasks_and_can_be_split_by_aqe(harsh_spark):
    spark = harsh_spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "64",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionFactor": "1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    joined_df = lookup_join(
        create_skewed_dataframe(spark), keys(spark).distinct(), "key", spread="id"
    )
    partition_counts = joined_df.groupBy("key", "label", spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 1_500
    assert "skew=true" in executed_plan(partition_counts)


def test_row_numbers_and_totals_are_correct_across_range_partitions(scattered_spark):
    df = (
        create_skewed_dataframe(scattered_spark, 3_000)
        .fillna(7)
        .selectExpr("*", "IF(id % 5 = 0 OR key = 2, NULL, id) AS amount")
    )
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "number": row_number().over(window.orderBy(desc("id"))).cast("bigint"),
            "total": coalesce(F.sum("amount").over(window), lit(0)),
        }
    )
    assert_same_rows(
        add_row_numbers(df, "number", [desc("id")], ["key"], {"total": "amount"}),
        expected,
    )
    assert add_row_numbers(df, "number", ["id"]).filter("number != id + 1").isEmpty()


def test_grouped_median_is_exact_for_edge_case_and_random_values(scattered_spark):
    rng = Random(4)
    groups = defaultdict(
        list,
        {
            None: [2.0, 1e12],
            "one": [5.0],
            "signs": [-3.0, -1e-300, 0.0, 7.0],
            "same": [0.0] * 6,
        },
    )
    for _ in range(2_000):
        groups[str(rng.randrange(12))].append(
            round(rng.gauss(0.2, 1), rng.randrange(5))
        )
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = made_up.create_dataframe(scattered_spark, "g string, v double", rows)
    expected = [
        (g, len(values), statistics.mean(values), statistics.median(values))
        for g, values in groups.items()
    ]
    actual = grouped_median(df, ["g"], "v")
    assert_same_rows(
        actual,
        made_up.table("g string, count bigint, mean double, median double", expected),
    )


def test_clean_readings_use_one_scan_one_parse_and_one_shuffle_after_partial_limit(
    spark, small_dir
):
    plan = executed_plan(Dataset(spark, small_dir).clean_readings)
    assert plan.count("readings.parquet") == 1
    assert (
        plan.count("octet_length(read_timestamp") == plan.count("octet_length(ts") == 1
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def count_reading_shuffles(df, readings):
    """Execute `df` and count shuffles that include `meter_id` and write at least half as many rows as `readings`."""

    def iter_shuffle_sizes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and "meter_id" in node.schema().toDDL():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_sizes(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
        for i in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(i))

    df.collect()
    min_records = readings.count() / 2
    return sum(
        count >= min_records
        for count in iter_shuffle_sizes(df._jdf.queryExecution().executedPlan())
    )


def test_cleaning_shuffles_readings_once_when_meter_table_is_too_large_to_broadcast(
    spark, small_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    dataset = Dataset(session, small_dir)
    meters = dataset.meters.select("meter_id").union(
        session.range(3_000).selectExpr("md5(string(id))")
    )
    readings = with_partition_date(dataset.conformed)
    tagged_df = mark_duplicates_by_day(
        validator(readings, meters)(readings), day_rows=10**7, meter_day_rows=10**5
    )
    assert not can_broadcast(meters)
    assert count_reading_shuffles(tagged_df, readings) == 1
    assert (
        count_reading_shuffles(find_unregistered_meters(readings, meters), readings)
        == 0
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.reconcile_manifest, 1),
        (quality.reconcile_row_flow, 1),
        (consumption.regional_peak_demand, 2),
        (insights.reading_spikes, 2),
    ],
)
def test_reports_join_meters_without_extra_shuffles(
    harsh_spark, small_dir, query, shuffles
):
    readings = Dataset(harsh_spark, small_dir).conformed
    assert (
        0 < count_reading_shuffles(query(harsh_spark, small_dir), readings) <= shuffles
    )


def test_meter_and_customer_enrichment_shuffles_readings_once(harsh_spark, small_dir):
    dataset = Dataset(harsh_spark, small_dir)
    enriched_df = enrich_readings(
        with_partition_date(dataset.conformed),
        dataset.meters,
        dataset.customer_versions,
        "segment",
    )
    assert count_reading_shuffles(enriched_df, dataset.conformed) == 1


def test_scans_prune_unused_columns(spark, small_dir):
    plan = executed_plan(quality.reading_gaps(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "meter_id:string,read_timestamp:string",
        "meter_id:string,ts:string",
        "meter_id:string",
    }


def test_lakehouse_reports_read_fact_table_instead_of_readings(spark, shared_lake):
    files = consumption.top_accounts(spark, shared_lake.root).inputFiles()
    assert any("/gold/fact_consumption/" in file for file in files)
    assert not any("/readings" in file for file in files)


def test_read_lists_only_requested_partitions(shared_lake):
    files = shared_lake.read(tables.READINGS, made_up.DAYS[:2]).inputFiles()
    assert {file.split("/")[-2] for file in files} == {
        "date=2024-10-30",
        "date=2024-10-31",
    }


def collect_with_shuffle_loss(df):
    """Collect one partition at a time, dropping all shuffle output in between to simulate executor loss."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    partitions = []
    tagged_df = df.withColumn("_partition", spark_partition_id())
    for _, partition in groupby(tagged_df.toLocalIterator(), key=lambda row: row[-1]):
        spark_env.mapOutputTracker().removeOutputsOnHost(
            spark_env.blockManager().blockManagerId().host()
        )
        partitions.append([row[:-1] for row in partition])
    assert len(partitions) > 2
    return Counter(chain.from_iterable(partitions))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: collapse_duplicates(
            df.selectExpr("nullif(key, 0) AS key", "id % 2 AS id"), ["key"], ["id"]
        ),
        lambda df: add_row_numbers(df, "number", ["id"]),
        lambda df: sample_exact(df, ["id"], 0.1),
    ],
    ids=["deduplication", "numbering", "sampling"],
)
def test_recomputing_lost_shuffle_output_is_deterministic(scattered_spark, operator):
    result = operator(create_skewed_dataframe(scattered_spark, 3_000).repartition("id"))
    assert collect_with_shuffle_loss(result) == Counter(map(tuple, result.collect()))
