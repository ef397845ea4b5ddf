"""Inject known defects into clean readings, so data quality rules can be scored against ground truth.

Sampling and injection are separate steps. `sample_defects` adds one boolean column per defect, named
after it and true on the sampled rows. Each `inject_` function then applies its defect to the flagged
rows. The flags stay on the rows as ground-truth labels.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from meterlake.functions.hashing import uniform
from meterlake.functions.times import DAY_SECONDS, SLOT_SECONDS, format_utc, utc_day
from meterlake.operators.conform import DRIFT_FORMAT, READING_COLUMNS
from meterlake.operators.duplicates import (
    READING_KEY,
    READING_PRECEDENCE,
    collapse_duplicates,
    with_sort_key,
)
from meterlake.operators.frames import (
    collect_distinct_dates,
    create_literal_df,
    aggregate_by,
    union_all,
)
from meterlake.operators.joins import flag_matching_keys, flag_orphans
from meterlake.operators.numbering import add_row_numbers
from meterlake.operators.quality import build_row_rules
from meterlake.operators.sampling import DEFAULT_SEED, flag_samples, compute_sample_size
from meterlake.operators.validation import READ_TYPE_ESTIMATED, validate_readings
from meterlake.session import materialize, materialize_bulk
from meterlake.sizes import repartition_by_row_count


@dataclass(frozen=True)
class DefectRates:
    """The fraction of clean readings affected by each defect, listed in injection order."""

    estimated_reads: float = 0.05
    null_consumption: float = 0.003
    negative_consumption: float = 0.001
    outlier_spikes: float = 0.0008
    dropped_intervals: float = 0.01
    late_arrivals: float = 0.002
    exact_duplicates: float = 0.004
    orphan_readings: float = 0.0015

    def sizes(self, clean_count: int, defects: Iterable[str]) -> dict[str, int]:
        """Return the sample size for each of the given defects."""
        return {
            defect: compute_sample_size(clean_count, getattr(self, defect))
            for defect in defects
        }


DEFAULT_DEFECT_RATES = DefectRates()
DEFECT_TYPES = tuple(asdict(DEFAULT_DEFECT_RATES))
VALUE_DEFECT_TYPES = (
    "estimated_reads",
    "null_consumption",
    "negative_consumption",
    "outlier_spikes",
)

SPIKE_FACTORS = (15, 45)
LATE_DAYS = 3
DRIFT_SOURCE_SYSTEM = "legacy_hh_v1"
MISSING_EMAIL_RATE = 0.08
RECASED_REGION_RATE = 0.25

LEDGER_COLUMNS = ("reading_id", *READING_KEY)

# Rule descriptions for defects that cannot be detected from a single row.
_TABLE_LEVEL_RULES = {
    "dropped_intervals": "the meter has no reading in the half hour",
    "exact_duplicates": "meter_id and read_timestamp repeat",
    "orphan_readings": "meter_id is not in the register",
}


def sample_defects(
    clean: DataFrame,
    defects: Iterable[str],
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag an independent, exact-size sample of the clean readings for each of the given defects."""
    return flag_samples(clean, READING_KEY, rates.sizes(clean.count(), defects), seed)


def inject_value_faults(flagged: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Inject estimated, null, negative and spike defects, in that order. `original_kwh` keeps the input value."""
    min_factor, max_factor = SPIKE_FACTORS
    factor = min_factor + (max_factor - min_factor) * uniform(
        READING_KEY, seed, "spike_factor"
    )
    energy = expr("IF(null_consumption, NULL, consumption_kwh)")
    energy = when(col("negative_consumption"), -F.abs(energy) - 0.1).otherwise(energy)
    energy = when(col("outlier_spikes"), F.abs(energy) * factor).otherwise(energy)
    return flagged.withColumns(
        {
            "original_kwh": col("consumption_kwh"),
            "consumption_kwh": energy,
            "read_type": expr(
                f"IF(estimated_reads, '{READ_TYPE_ESTIMATED}', read_type)"
            ),
        }
    )


def inject_gaps(flagged: DataFrame) -> DataFrame:
    """Drop the flagged readings."""
    return flagged.filter("NOT dropped_intervals")


def inject_late_arrivals(flagged: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Backdate the flagged readings by `days`. `original_timestamp` keeps the input value."""
    # Use epoch seconds, because subtracting an interval would follow DST changes in the session time zone.
    shifted = expr(
        f"timestamp_seconds(unix_seconds(read_timestamp) - IF(late_arrivals, {days * DAY_SECONDS}, 0))"
    )
    return flagged.withColumns(
        {"original_timestamp": col("read_timestamp"), "read_timestamp": shifted}
    )


def flag_collisions(shifted: DataFrame) -> DataFrame:
    """Add a `collides` flag to the output of `inject_late_arrivals`, in which at most two rows share a key."""
    collides = "count(*) OVER (PARTITION BY _sort_key, meter_id, _day, read_timestamp) > 1 AS collides"
    return with_sort_key(_repartition_by_meter_day(shifted), READING_KEY).selectExpr(
        "* EXCEPT (_sort_key, _day)", collides
    )


def inject_duplicates(flagged: DataFrame) -> DataFrame:
    """Add an exact copy of each flagged reading, marked with `is_copy`."""
    return flagged.selectExpr(
        "*",
        "explode(IF(exact_duplicates, array(false, true), array(false))) AS is_copy",
    )


def build_orphan_copies(flagged: DataFrame, meters: DataFrame) -> DataFrame:
    """Copy the flagged readings, assigning new reading ids and unregistered meter ids."""
    # An id with more digits than any registered id cannot collide with one.
    numbered_meters = meters.filter(r"meter_id RLIKE r'^MTR-\d+\z'")
    max_digits = numbered_meters.selectExpr(
        "greatest(max(length(meter_id)) - length('MTR-'), 6)"
    ).first()[0]
    source_readings = flagged.filter("orphan_readings").selectExpr(*READING_COLUMNS)
    return add_row_numbers(source_readings, "number", READING_COLUMNS).selectExpr(
        "format_string('RD-ORPHAN-%06d', number - 1) AS reading_id",
        f"format_string('MTR-9%0{max_digits}d', number - 1) AS meter_id",
        "read_timestamp",
        "consumption_kwh",
        "read_type",
        "meter_id AS source_meter_id",
    )


def inject_orphans(readings: DataFrame, orphans: DataFrame) -> DataFrame:
    """Append the output of `build_orphan_copies` to the readings."""
    return union_all(df.selectExpr(*READING_COLUMNS) for df in (readings, orphans))


def inject_all_defects(
    clean: DataFrame,
    meters: DataFrame,
    rates: DefectRates = DEFAULT_DEFECT_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject all eight defects in sequence, each into the previous step's output and sized by the clean row count.

    Every row keeps one flag per defect, and an added row is flagged only for the defect that created it.
    Dropped rows remain in the output: use `inject_gaps` to get the corrupted table and
    `defect_ledger` to list the injected defects.
    """
    clean_count = clean.count()

    def sample(df: DataFrame, keys: tuple[str, ...], *defects: str) -> DataFrame:
        return flag_samples(df, keys, rates.sizes(clean_count, defects), seed)

    corrupted = inject_value_faults(
        sample(clean, READING_KEY, *VALUE_DEFECT_TYPES, "dropped_intervals"), seed
    )
    shifted = inject_late_arrivals(
        sample(inject_gaps(corrupted), READING_KEY, "late_arrivals", "exact_duplicates")
    )
    duplicated = sample(
        inject_duplicates(shifted),
        ("meter_id", "original_timestamp", "is_copy"),
        "orphan_readings",
    )

    non_copy_flags = {
        defect: expr(f"{defect} AND NOT is_copy")
        for defect in (*VALUE_DEFECT_TYPES, "late_arrivals")
    }
    parts = [
        duplicated.withColumns(
            {**non_copy_flags, "exact_duplicates": col("is_copy")}
        ).drop("orphan_readings"),
        corrupted.filter("dropped_intervals"),
        build_orphan_copies(duplicated, meters).withColumn(
            "orphan_readings", lit(True)
        ),
    ]
    return (
        union_all(parts, fill_missing=True)
        .selectExpr(*READING_COLUMNS, *DEFECT_TYPES)
        .fillna(False)
    )


def defect_ledger(flagged: DataFrame) -> DataFrame:
    """Unpivot the defect flags into one row per input row and injected `defect`."""
    defect_names = ", ".join(
        f"IF({defect}, '{defect}', NULL)" for defect in DEFECT_TYPES
    )
    affected = flagged.filter(" OR ".join(DEFECT_TYPES))
    return affected.selectExpr(
        f"explode(array_compact(array({defect_names}))) AS defect", "*"
    ).drop(*DEFECT_TYPES)


def trace_defects(flagged: DataFrame, meters: DataFrame) -> DataFrame:
    """Clean the output of `inject_all_defects` as a load would, and count rows by defect and outcome (`fate`).

    This explains why detected and injected counts differ: an affected row may be dropped as a gap,
    removed as a duplicate, or quarantined for a second defect.
    """
    originals_first = (*READING_PRECEDENCE, "exact_duplicates")
    deduplicated = collapse_duplicates(
        _repartition_by_meter_day(inject_gaps(flagged)),
        ("_day", *READING_KEY),
        originals_first,
    )
    validated = validate_readings(
        deduplicated.filter(" OR ".join(DEFECT_TYPES)), meters
    )
    outcomes = [
        flagged.selectExpr(
            "IF(dropped_intervals, 'dropped', 'duplicate') AS fate",
            "1 AS weight",
            *DEFECT_TYPES,
        ),
        # The duplicate count is the number of rows before deduplication minus the number after.
        validated.selectExpr(
            "stack(2, 'duplicate', -1, coalesce(reject_reason, 'clean'), 1) AS (fate, weight)",
            *DEFECT_TYPES,
        ),
    ]
    counts = aggregate_by(
        defect_ledger(union_all(outcomes)), ["defect", "fate"], row_count="sum(weight)"
    )
    return materialize_bulk(counts.filter("row_count > 0"), "fates")


def _repartition_by_meter_day(readings: DataFrame) -> DataFrame:
    """Partition nearly unique readings by meter and `_day`. Whole meter-days compress far better than single rows."""
    return repartition_by_row_count(
        readings.withColumn("_day", utc_day("read_timestamp")), "meter_id", "_day"
    )


def build_defect_manifest(
    ledger: DataFrame, clean_count: int, window_start: date, max_ids: int = 20
) -> DataFrame:
    """Summarise each defect type with its injected row count, detection rule and lowest `max_ids` reading ids."""
    rules = create_literal_df(
        ledger.sparkSession,
        ["defect", "rule"],
        {**build_row_rules(window_start), **_TABLE_LEVEL_RULES}.items(),
    )
    ranked = ledger.selectExpr(
        "*", "row_number() OVER (PARTITION BY defect ORDER BY reading_id) AS place"
    )
    samples = aggregate_by(
        ranked.filter(f"place <= {max_ids}"),
        ["defect"],
        ids="sort_array(collect_list(reading_id))",
    )
    counts = aggregate_by(ledger, ["defect"], hits="count(*)")
    return (
        rules.join(counts, "defect", "left")
        .join(samples, "defect", "left")
        .selectExpr(
            "defect",
            "coalesce(hits, 0) AS injected_count",
            f"{clean_count}L AS total_clean_readings",
            "rule",
            "coalesce(array_size(ids), 0) AS sample_count",
            "coalesce(ids, array()) AS sample_ids",
        )
    )


def evaluate_detection_rules(
    flagged: DataFrame, meters: DataFrame, window_start: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject each defect in isolation and record in `is_caught` whether its rule detects each affected row."""
    affected = materialize(flagged.filter(" OR ".join(DEFECT_TYPES)), "hits")

    def evaluate_rule(
        corrupted: DataFrame, defect: str, rule: str, row_filter: str = "true"
    ) -> DataFrame:
        evaluated = corrupted.selectExpr(
            "*", f"coalesce({rule}, false) AS is_caught"
        ).filter(row_filter)
        return evaluated.selectExpr(
            f"'{defect}' AS defect", *LEDGER_COLUMNS, "is_caught"
        )

    def isolate(defect: str) -> DataFrame:
        return affected.filter(defect).withColumns(
            {other: lit(False) for other in DEFECT_TYPES if other != defect}
        )

    row_level_results = [
        evaluate_rule(
            inject_late_arrivals(inject_value_faults(isolate(defect), seed)),
            defect,
            rule,
        )
        for defect, rule in build_row_rules(window_start).items()
    ]
    # Clean readings are unique, so only the copied rows can have duplicate keys.
    is_duplicated = "count(*) OVER (PARTITION BY read_timestamp, meter_id) > 1"
    orphans = flag_orphans(
        build_orphan_copies(affected, meters), meters, "meter_id", spread=None
    )
    table_level_results = [
        evaluate_rule(
            _flag_occupied_slots(isolate("dropped_intervals"), inject_gaps(flagged)),
            "dropped_intervals",
            "NOT has_mate",
        ),
        evaluate_rule(
            inject_duplicates(isolate("exact_duplicates")),
            "exact_duplicates",
            is_duplicated,
            row_filter="is_copy",
        ),
        evaluate_rule(orphans, "orphan_readings", "is_orphan"),
    ]
    return union_all(row_level_results + table_level_results)


def _flag_occupied_slots(dropped: DataFrame, retained: DataFrame) -> DataFrame:
    """Add `has_mate` to each dropped reading: whether its meter has a retained reading in the same half-hour slot."""
    slot = f"floor(unix_seconds(read_timestamp) / {SLOT_SECONDS}) AS slot"
    join_keys = ["slot", "meter_id"]
    gaps = dropped.selectExpr("*", slot)
    # Use a shuffle hash join built on the small set of gaps to avoid sorting the much larger retained side.
    matches = retained.selectExpr(slot, "meter_id").join(
        gaps.select(join_keys).hint("shuffle_hash"), join_keys, "semi"
    )
    gaps, matches = (
        df.withColumn("half_hour", concat_ws("|", *join_keys)) for df in (gaps, matches)
    )
    return flag_matching_keys(gaps, matches, "half_hour", "has_mate", spread=None)


def compute_rule_recall(rule_results: DataFrame) -> DataFrame:
    """Compute the injected, caught and missed counts and the recall for each defect type."""
    defects = create_literal_df(
        rule_results.sparkSession, ["defect"], [[defect] for defect in DEFECT_TYPES]
    )
    counts = aggregate_by(
        rule_results,
        ["defect"],
        injected_count="count(*)",
        caught_count="count_if(is_caught)",
    )
    return (
        defects.join(counts, "defect", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "injected_count - caught_count AS missed_count",
            "try_divide(caught_count, injected_count) AS recall",
        )
    )


def inject_schema_drift(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into (main, drift) feeds of daily batches. Only the middle day uses the drifted schema."""
    batched = clean.withColumn("batch_date", utc_day("read_timestamp"))
    batch_dates = collect_distinct_dates(batched, "batch_date")
    is_drifted = col("batch_date").eqNullSafe(
        batch_dates[len(batch_dates) // 2] if batch_dates else None
    )
    drifted = batched.filter(is_drifted).select(
        "reading_id",
        "meter_id",
        format_utc("read_timestamp", DRIFT_FORMAT.time_layout).alias(
            DRIFT_FORMAT.time_column
        ),
        col("consumption_kwh").alias(DRIFT_FORMAT.energy_column),
        "read_type",
        lit(DRIFT_SOURCE_SYSTEM).alias("source_system"),
        "batch_date",
    )
    return (
        batched.filter(~is_drifted).selectExpr(*READING_COLUMNS, "batch_date"),
        drifted,
    )


def inject_attribute_noise(
    customers: DataFrame,
    email_rate: float = MISSING_EMAIL_RATE,
    region_rate: float = RECASED_REGION_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Null out emails and change region casing, sampling each row independently and keeping the original values."""
    key = ["account_id"]
    flagged = customers.withColumns(
        {
            "email_hit": uniform(key, seed, "email") < email_rate,
            "region_hit": uniform(key, seed, "region") < region_rate,
            "casing": (uniform(key, seed, "casing") * 3).cast("int") + 1,
        }
    )
    return flagged.selectExpr(
        "account_id",
        "email AS original_email",
        "region AS original_region",
        "IF(email_hit, NULL, email) AS email",
        "IF(region_hit, elt(casing, upper(region), lower(region), initcap(region)), region) AS region",
        "email_hit",
        "region_hit",
    )
