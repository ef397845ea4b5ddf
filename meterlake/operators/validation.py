"""Data quality rules for readings. Invalid rows are quarantined with one reason; suspect rows are flagged."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterlake.operators.duplicates import collapse_duplicates, deduplicate
from meterlake.operators.frames import first_matching_rule, aggregate_by
from meterlake.operators.joins import lookup_join, flag_matching_keys, flag_orphans
from meterlake.operators.screening import bloom_anti_join, bloom_semi_join
from meterlake.session import materialize
from meterlake.sizes import can_broadcast

READ_TYPE_ACTUAL = "A"
READ_TYPE_ESTIMATED = "E"

# Half-hourly consumption above this threshold is unlikely for a household.
MAX_PLAUSIBLE_KWH = 5.0

# Reject reasons and their SQL conditions. The first matching rule determines a row's reason.
ORPHAN_METER = "orphan_meter"
VALUE_RULES = {
    "null_consumption": "consumption_kwh IS NULL",
    "negative_consumption": "consumption_kwh < 0",
    "invalid_timestamp": "read_timestamp IS NULL",
}
READING_RULES = {ORPHAN_METER: "is_orphan", **VALUE_RULES}


def tag_reject_reason(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Set `reject_reason` to the first rule that a row fails, or to null if it passes them all."""
    return df.withColumn("reject_reason", first_matching_rule(rules))


def filter_valid_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return tagged_df.filter("reject_reason IS NULL").drop("reject_reason")


def quarantine_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their `reject_reason`."""
    return tagged_df.filter("reject_reason IS NOT NULL")


def flag_estimated(
    readings: DataFrame, estimated_code: str = READ_TYPE_ESTIMATED
) -> DataFrame:
    """Add `is_estimated`, which is null if `read_type` is null."""
    return readings.withColumn("is_estimated", expr("read_type") == estimated_code)


def flag_implausible(
    readings: DataFrame, max_kwh: float = MAX_PLAUSIBLE_KWH
) -> DataFrame:
    """Add `is_implausible`, which is true if consumption exceeds `max_kwh`."""
    return readings.withColumn("is_implausible", expr("consumption_kwh") > max_kwh)


def validate_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Tag typed readings with their `reject_reason`, checking meter ids against the meter register."""
    flagged = flag_orphans(
        readings, meters, "meter_id", spread="read_timestamp, reading_id"
    )
    return tag_reject_reason(flagged, READING_RULES).drop("is_orphan")


def find_unregistered_meters(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return the distinct meter ids that appear in `readings` but not in the meter register."""
    # An anti join would be pushed below the distinct and shuffle every reading.
    flagged = flag_orphans(
        readings.select("meter_id").dropna().distinct(), meters, "meter_id", spread=None
    )
    return flagged.filter("is_orphan").select("meter_id")


def validate_by_exception(readings: DataFrame, unregistered: DataFrame) -> DataFrame:
    """Validate like `validate_readings`, using ids from `find_unregistered_meters` when the register cannot be broadcast.

    If those ids are also too large to broadcast, only readings that pass a Bloom filter are shuffled for the join.
    """

    def flag_unregistered(df: DataFrame) -> DataFrame:
        return flag_matching_keys(
            df,
            unregistered,
            "meter_id",
            "is_orphan",
            spread="read_timestamp, reading_id",
        )

    if can_broadcast_ids(unregistered):
        flagged = flag_unregistered(readings)
    else:
        registered = bloom_anti_join(readings, unregistered, ["meter_id"]).withColumn(
            "is_orphan", lit(False)
        )
        flagged = registered.unionByName(
            flag_unregistered(bloom_semi_join(readings, unregistered, ["meter_id"]))
        )
    flagged = flagged.withColumn("is_orphan", expr("is_orphan OR meter_id IS NULL"))
    return tag_reject_reason(flagged, READING_RULES).drop("is_orphan")


def validator(
    readings: DataFrame, meters: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that tags any subset of `readings` with `reject_reason`, without shuffling it.

    If the meter register is too large to broadcast, the small set of unregistered meter ids is used instead.
    """
    if can_broadcast_ids(meters):
        return partial(validate_readings, meters=meters)
    unregistered = materialize(
        find_unregistered_meters(readings, meters), "unregistered"
    )
    return partial(validate_by_exception, unregistered=unregistered)


def can_broadcast_ids(meters: DataFrame) -> bool:
    """Return whether the meter ids are small enough to broadcast, including the flag column the join adds."""
    return can_broadcast(meters.selectExpr("meter_id", "true"))


def count_outcomes(conformed_readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return `row_count` and the number of dropped `duplicates` per `reject_reason` (null for valid readings).

    Readings are pre-aggregated per meter before joining the register, so they are shuffled only to deduplicate.
    """
    deduplicated = tag_reject_reason(
        collapse_duplicates(conformed_readings.drop("batch_date", "feed")), VALUE_RULES
    )
    counts = aggregate_by(
        deduplicated,
        ["meter_id", "reject_reason"],
        row_count="count(*)",
        duplicates="sum(duplicates)",
    )
    reject_reason = expr(
        f"IF(is_orphan, '{ORPHAN_METER}', reject_reason) AS reject_reason"
    )
    flagged = flag_orphans(counts, meters, "meter_id", spread=None)
    return aggregate_by(
        flagged,
        [reject_reason],
        row_count="sum(row_count)",
        duplicates="sum(duplicates)",
    )


def with_quality_flags(readings: DataFrame) -> DataFrame:
    """Add `is_estimated` and `is_implausible`."""
    return flag_implausible(flag_estimated(readings))


def accepted_readings(tagged_df: DataFrame) -> DataFrame:
    """Return the readings that passed every rule, with both quality flags."""
    return with_quality_flags(filter_valid_rows(tagged_df))


def sound_readings(conformed_readings: DataFrame) -> DataFrame:
    """Return deduplicated, quality-flagged readings with a valid timestamp and consumption.

    Unregistered meters are not filtered out. Registration is the same for all of a meter's readings,
    so a caller that aggregates by meter can join the register afterwards, on far fewer rows.
    """
    deduplicated = deduplicate(conformed_readings.drop("batch_date", "feed"))
    return accepted_readings(tag_reject_reason(deduplicated, VALUE_RULES))


def filter_to_registered_meters(
    readings: DataFrame, meters: DataFrame, *columns: str
) -> DataFrame:
    """Filter `readings` to registered meters, adding the given columns from `meters`."""
    meter_lookup = meters.selectExpr("meter_id", *columns)
    return lookup_join(
        readings,
        meter_lookup,
        "meter_id",
        spread="read_timestamp",
        how="inner" if columns else "semi",
    )
