"""Data quality drills: inject defects into clean rows, record the ground truth, and evaluate the rules against it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import open_dataset
from meterlake.operators import faults, sampling
from meterlake.operators.conform import READING_COLUMNS
from meterlake.operators.duplicates import READING_KEY
from meterlake.operators.faults import DEFAULT_DEFECT_RATES, DefectRates
from meterlake.operators.sampling import DEFAULT_SEED
from meterlake.periods import WINDOW_START
from meterlake.queries.output import get_output_lakehouse
from meterlake.session import run_concurrently, materialize
from meterlake.sources import feeds, tables
from meterlake.sources.exports import export_daily
from meterlake.sources.manifests import write_manifest


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean readings from storage, since a drill scans them several times."""
    return (
        open_dataset(spark, data_dir)
        .stored_clean_readings()
        .selectExpr(*READING_COLUMNS)
    )


def _sample_defects(
    spark: SparkSession, data_dir: str, rates: DefectRates, seed: int, *defects: str
) -> DataFrame:
    return faults.sample_defects(
        _load_clean_readings(spark, data_dir), defects, rates, seed
    )


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.05,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Write a deterministic, exact-size sample and return the clean readings with the sampled rows flagged."""
    flagged_df = sampling.sample_exact(
        _load_clean_readings(spark, data_dir), READING_KEY, rate, seed
    )
    get_output_lakehouse(spark, target).replace(
        tables.SAMPLED_READINGS, flagged_df.filter("is_sampled")
    )
    return flagged_df


def inject_value_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject estimated reads, nulls, negative values and spikes into the clean readings, with a flag per type."""
    corrupted_df = faults.inject_value_faults(
        _sample_defects(spark, data_dir, rates, seed, *faults.VALUE_DEFECT_TYPES), seed
    )
    return corrupted_df.selectExpr(
        *faults.LEDGER_COLUMNS,
        "original_kwh",
        "consumption_kwh",
        "read_type",
        "estimated_reads AS hit_estimated",
        "null_consumption AS hit_null",
        "negative_consumption AS hit_negative",
        "outlier_spikes AS hit_spike",
    )


def inject_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Drop a sample of the clean readings, write the remaining rows and the gap ledger, and return the ledger."""
    flagged_df = _sample_defects(spark, data_dir, rates, seed, "dropped_intervals")
    lake = get_output_lakehouse(spark, target)
    ledger_df = flagged_df.withColumnRenamed("dropped_intervals", "is_dropped")
    lake.replace_all(
        {
            tables.DAMAGED_READINGS: faults.inject_gaps(flagged_df),
            tables.GAP_LEDGER: ledger_df,
        }
    )
    return lake.read(tables.GAP_LEDGER)


def inject_late(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backdate a sample of the clean readings by three days and flag the resulting key collisions."""
    backdated_df = faults.flag_collisions(
        faults.inject_late_arrivals(
            _sample_defects(spark, data_dir, rates, seed, "late_arrivals")
        )
    )
    return backdated_df.selectExpr(
        "reading_id",
        "meter_id",
        "original_timestamp",
        "read_timestamp",
        "consumption_kwh",
        "read_type",
        "late_arrivals AS is_moved",
        "collides",
    )


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Write the clean readings with exact duplicates injected, and return each reading with its copy count."""
    flagged_df = _sample_defects(spark, data_dir, rates, seed, "exact_duplicates")
    get_output_lakehouse(spark, target).replace(
        tables.DAMAGED_READINGS, faults.inject_duplicates(flagged_df)
    )
    return flagged_df.selectExpr(
        *READING_COLUMNS, "IF(exact_duplicates, 2, 1) AS copies"
    )


def inject_orphans(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
) -> DataFrame:
    """Store the clean readings with copies of some under unknown meters, and return those copies."""
    flagged_df = _sample_defects(spark, data_dir, rates, seed, "orphan_readings")
    orphans_df = faults.build_orphan_copies(
        flagged_df, open_dataset(spark, data_dir).meters
    )
    get_output_lakehouse(spark, target).replace(
        tables.DAMAGED_READINGS, faults.inject_orphans(flagged_df, orphans_df)
    )
    return orphans_df


def inject_schema_drift(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the clean readings as daily deliveries with one day in the drifted schema, and return that day's rows."""
    output_dir = f"{get_output_lakehouse(spark, target).root}/drill/deliveries"
    main_df, drift_df = faults.inject_schema_drift(
        _load_clean_readings(spark, data_dir)
    )
    dfs_by_feed = {feeds.READINGS.name: main_df, feeds.READINGS_DRIFT.name: drift_df}
    export = partial(export_daily, day="batch_date", arranged=True)
    run_concurrently(
        spark,
        [
            partial(export, df, f"{output_dir}/{name}")
            for name, df in dfs_by_feed.items()
        ],
    )
    return drift_df.drop("batch_date")


def inject_attribute_noise(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject missing emails and inconsistent region casing into the clean customers, alongside the original values."""
    return faults.inject_attribute_noise(
        open_dataset(spark, data_dir).customers, seed=seed
    )


def defect_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
    first_day: date = WINDOW_START,
    target: str | None = None,
) -> DataFrame:
    """Inject all eight defect types, write the corrupted readings, ledger and manifest, and return the manifest."""
    clean_df = _load_clean_readings(spark, data_dir)
    lake = get_output_lakehouse(spark, target)
    flagged_df = faults.inject_all_defects(
        clean_df, open_dataset(spark, data_dir).meters, rates, seed
    )
    corrupted_df = faults.inject_gaps(flagged_df)
    ledger_df = faults.defect_ledger(flagged_df)
    lake.replace_all(
        {tables.DAMAGED_READINGS: corrupted_df, tables.DEFECT_LEDGER: ledger_df}
    )
    manifest_df = faults.build_defect_manifest(
        lake.read(tables.DEFECT_LEDGER), clean_df.count(), first_day
    )
    write_manifest(manifest_df, f"{lake.root}/drill/manifest")
    return manifest_df


def score_quality_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
    first_day: date = WINDOW_START,
    target: str | None = None,
) -> DataFrame:
    """Return each rule's recall on the injected defects, and write the rows it fails to detect."""
    flagged_df = _sample_defects(spark, data_dir, rates, seed, *faults.DEFECT_TYPES)
    meters_df = open_dataset(spark, data_dir).meters
    evaluated_df = materialize(
        faults.evaluate_detection_rules(flagged_df, meters_df, first_day, seed),
        "judged-hits",
    )
    get_output_lakehouse(spark, target).replace(
        tables.MISSED_DEFECTS, evaluated_df.filter("NOT is_caught")
    )
    return faults.compute_rule_recall(evaluated_df)


def trace_injected_defects(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all eight defect types together, clean the result, and count rows by defect type and outcome."""
    meters_df = open_dataset(spark, data_dir).meters
    return faults.trace_defects(
        faults.inject_all_defects(
            _load_clean_readings(spark, data_dir), meters_df, rates, seed
        ),
        meters_df,
    )
