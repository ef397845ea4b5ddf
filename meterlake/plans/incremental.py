"""Incremental updates to stored readings, with cost proportional to the changed data.

Duplicates of a reading share a date, so incoming rows are compared only with the matching date partitions.
Readings with a new key are appended. A partition is rewritten only if one of its rows is superseded, and
totals are recomputed only for the affected meters. The readings, their derived totals and the delivery log
are committed atomically, so an interrupted job updates either all of them or none.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from meterlake.functions.times import utc_day
from meterlake.operators import star
from meterlake.operators.cleaning import (
    count_by_meter,
    count_deliveries,
    deduplicate_by_day,
    with_partition_date,
)
from meterlake.operators.duplicates import (
    READING_KEY,
    collapse_duplicates,
    key_not_null_sql,
    precedence_struct_sql,
)
from meterlake.operators.frames import collect_distinct_dates, union_all
from meterlake.operators.screening import bloom_anti_join, bloom_semi_join
from meterlake.operators.validation import (
    ORPHAN_METER,
    accepted_readings,
    quarantine_rows,
    validate_readings,
    validator,
    with_quality_flags,
)
from meterlake.periods import CALENDAR_END, CALENDAR_START
from meterlake.plans.silver import READING_TABLES
from meterlake.plans.suppression import drop_suppressed
from meterlake.session import (
    run_concurrently,
    materialize,
    materialize_bulk,
    scratch_scope,
)
from meterlake.sizes import can_broadcast
from meterlake.sources import tables
from meterlake.sources.lakehouse import TableChange, Lakehouse, StagingArea
from meterlake.sources.tables import Table

INCREMENTAL_TABLES = (*READING_TABLES, tables.FACT_CONSUMPTION, tables.DIM_DATE)

_KEY = list(READING_KEY)
_METER_DAY_KEY = ["meter_id", "date"]


def load_deliveries(
    lake: Lakehouse, conformed: DataFrame, meters: DataFrame
) -> list[tuple[str, date]]:
    """Merge the deliveries that have not been loaded yet and return their (feed, batch date) pairs.

    Use this for complete deliveries supplied as tables. Use `load_files` for files, which may arrive in parts
    or be redelivered.
    """
    lake.recover(*INCREMENTAL_TABLES)
    loaded = lake.read_or_empty(tables.LOADED_DELIVERIES).select("feed", "batch_date")
    new_deliveries = sorted(
        map(
            tuple,
            conformed.select(*loaded.columns).distinct().subtract(loaded).collect(),
        )
    )
    if new_deliveries:
        predicates = (
            (col("feed") == feed)
            & col("batch_date").isin([day for _, day in deliveries])
            for feed, deliveries in groupby(new_deliveries, key=itemgetter(0))
        )
        incoming = conformed.filter(reduce(or_, predicates))
        with scratch_scope(lake.spark):
            counts = count_incoming_readings(with_partition_date(incoming))
            lake.commit(
                [
                    *merge_readings(lake, incoming, meters, counts),
                    build_delivery_log_change(incoming, counts),
                ]
            )
    return new_deliveries


def count_incoming_readings(dated_readings: DataFrame) -> DataFrame:
    """Materialize the result of `count_by_meter` in scratch space.

    The counts are reused to build the delivery log, find affected dates and unregistered meters, and size the shuffle.
    """
    return materialize(count_by_meter(dated_readings), "counts")


def build_delivery_log_change(
    conformed: DataFrame, counts: DataFrame | None = None
) -> TableChange:
    """Build the change that logs each delivery and the reading dates it contains."""
    return TableChange(
        tables.LOADED_DELIVERIES,
        count_deliveries(with_partition_date(conformed), counts),
        (),
    )


def merge_readings(
    lake: Lakehouse,
    conformed: DataFrame,
    meters: DataFrame,
    counts: DataFrame | None = None,
    stage: StagingArea | None = None,
) -> list[TableChange]:
    """Build the changes that upsert readings into the clean and quarantine tables and update derived tables.

    An incoming row with higher precedence replaces the stored row with the same key, in either table. The
    changes read from scratch space, so commit them in the same scope. Passing `counts` from
    `count_incoming_readings` saves a pass over the data. So does passing the target `stage`, because clean
    readings for new dates are then written directly to it.
    """
    dated_readings = with_partition_date(conformed)
    counts = count_incoming_readings(dated_readings) if counts is None else counts
    days = collect_distinct_dates(drop_suppressed(lake, tables.READINGS, counts))
    existing = {
        table: lake.read_or_empty(table, days)
        for table in (tables.READINGS, tables.QUARANTINE)
    }
    existing_keys = union_all(
        df.selectExpr(
            *_KEY, "date", f"{precedence_struct_sql()} AS held", f"'{table}' AS holder"
        )
        for table, df in existing.items()
    )
    # Key conflicts occur only in existing partitions. Null keys never conflict, and would skew the join onto one task.
    existing_days = {
        date.fromisoformat(day)
        for table in existing
        for day in lake.stored_partitions(table, days)
    }
    is_existing_day = col("date").isin(sorted(existing_days))
    may_conflict = is_existing_day & expr(key_not_null_sql(_KEY))
    staged, incoming = _write_tagged(
        lake,
        _deduplicate_and_validate(lake, dated_readings, meters, counts),
        stage,
        existing_days,
    )
    candidates = incoming.filter(may_conflict)
    existing_keys = bloom_semi_join(existing_keys, candidates, _KEY)
    # Force a sort-merge join: highly compressed readings can look small enough to broadcast when they are not.
    conflicts = existing_keys.join(
        candidates.selectExpr(*_KEY, f"{precedence_struct_sql()} AS offered").hint(
            "merge"
        ),
        _KEY,
    )
    conflicts = conflicts.selectExpr(
        *_KEY, "date", "holder", "offered < held AS is_won"
    )
    conflicts = (
        materialize(conflicts, "contests") if existing_days else conflicts.limit(0)
    )

    def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join `df` with `keys`, keeping rows clustered by date. Only likely matches are shuffled."""
        if can_broadcast(conflicts):
            return df.join(keys, _KEY, "anti")
        false_positives = bloom_semi_join(df, keys, _KEY).join(keys, _KEY, "anti")
        return bloom_anti_join(df, keys, _KEY).unionByName(
            false_positives.hint("rebalance", "date")
        )

    to_upsert = exclude_keys(candidates, conflicts.filter("NOT is_won")).unionByName(
        incoming.filter(~may_conflict)
    )
    inserts = {
        tables.READINGS: accepted_readings(to_upsert),
        tables.QUARANTINE: quarantine_rows(to_upsert),
    }
    superseded = {
        table: conflicts.filter(f"is_won AND holder = '{table}'") for table in existing
    }

    def build_upsert(table: Table) -> TableChange:
        days_to_rewrite = collect_distinct_dates(superseded[table])
        retained = exclude_keys(
            lake.read_or_empty(table, days_to_rewrite), superseded[table]
        )
        merged = retained.unionByName(inserts[table].selectExpr(*retained.columns))
        return TableChange(
            table, merged, days_to_rewrite, arranged=table == tables.READINGS
        )

    def build_derived_changes() -> list[TableChange]:
        """Build the changes to the daily totals. The pass that finds affected meter-days also aggregates new dates."""
        clean = inserts[tables.READINGS]
        deleted = superseded[tables.READINGS]
        meter_days_with_deletes = deleted.select(_METER_DAY_KEY).distinct()
        new_readings = staged.unionByName(clean.select(staged.columns))
        new_totals = materialize(
            star.aggregate_daily_consumption(new_readings).join(
                meter_days_with_deletes, _METER_DAY_KEY, "full"
            ),
            "touched",
        )
        affected_keys = new_totals.select(_METER_DAY_KEY)
        retained = exclude_keys(
            bloom_semi_join(existing[tables.READINGS], affected_keys, _METER_DAY_KEY),
            deleted,
        )
        recomputed = _aggregate_affected_totals(
            retained.unionByName(
                clean.filter(is_existing_day).selectExpr(*retained.columns)
            ),
            affected_keys,
        )
        return _build_daily_total_changes(
            lake,
            recomputed.unionByName(new_totals.filter(~is_existing_day)),
            collect_distinct_dates(affected_keys),
            affected_keys,
        )

    *upserts, derived_changes = run_concurrently(
        lake.spark,
        [*(partial(build_upsert, table) for table in existing), build_derived_changes],
    )
    return [*upserts, *derived_changes]


def rebuild_days(
    lake: Lakehouse,
    conformed: DataFrame,
    meters: DataFrame,
    days: Sequence[date],
    stage: StagingArea | None = None,
) -> list[TableChange]:
    """Build the changes that overwrite `days` from `conformed`, which must contain all their delivered readings.

    If the target `stage` is given, clean readings are written directly to it.
    """
    dated_readings = with_partition_date(conformed).filter(col("date").isin(days))
    staged, tagged = _write_tagged(
        lake,
        _deduplicate_and_validate(
            lake, dated_readings, meters, count_incoming_readings(dated_readings)
        ),
        stage,
    )
    clean = accepted_readings(tagged)
    return [
        TableChange(tables.READINGS, clean, days, arranged=True),
        TableChange(tables.QUARANTINE, quarantine_rows(tagged), days),
        *_build_daily_total_changes(
            lake,
            star.aggregate_daily_consumption(
                staged.unionByName(clean.select(staged.columns))
            ),
            days,
        ),
    ]


def replay_quarantine(lake: Lakehouse, meters: DataFrame) -> DataFrame:
    """Revalidate quarantined orphan readings against the updated meter register.

    Stores and returns the readings whose meter is now registered. Their `outcome` is 'released' or the new
    reject reason.
    """
    lake.recover(*INCREMENTAL_TABLES)
    is_orphan = f"reject_reason <=> '{ORPHAN_METER}'"
    with scratch_scope(lake.spark):
        revalidated = validate_readings(
            lake.read(tables.QUARANTINE).filter(is_orphan), meters
        )
        matched = materialize(revalidated.filter(f"NOT {is_orphan}"), "adopted")
        if not (days := collect_distinct_dates(matched)):
            return lake.empty(tables.ADOPTED_READINGS)

        quarantined = lake.read(tables.QUARANTINE, days)
        released = accepted_readings(matched)
        still_rejected = quarantine_rows(
            validate_readings(quarantined.filter(is_orphan), meters)
        )
        affected_keys = released.select(_METER_DAY_KEY).distinct()
        clean = bloom_semi_join(
            lake.read(tables.READINGS, days), affected_keys, _METER_DAY_KEY
        ).unionByName(released)
        report = matched.selectExpr(
            "*", "coalesce(reject_reason, 'released') AS outcome"
        )
        lake.commit(
            [
                TableChange(tables.READINGS, released, ()),
                TableChange(
                    tables.QUARANTINE,
                    quarantined.filter(f"NOT {is_orphan}").unionByName(still_rejected),
                    days,
                ),
                TableChange(tables.ADOPTED_READINGS, report),
                *_build_daily_total_changes(
                    lake,
                    _aggregate_affected_totals(clean, affected_keys),
                    days,
                    affected_keys,
                ),
            ]
        )
    return lake.read(tables.ADOPTED_READINGS)


def initialize_daily_totals(lake: Lakehouse) -> None:
    """Backfill the meter-day totals table from stored readings if it does not exist. Later merges maintain it."""
    lake.recover(*INCREMENTAL_TABLES)
    if not lake.exists(tables.DAILY_CONSUMPTION):
        lake.commit(
            [
                TableChange(
                    tables.DAILY_CONSUMPTION,
                    star.aggregate_daily_consumption(
                        lake.read_or_empty(tables.READINGS)
                    ),
                )
            ]
        )


def _deduplicate_and_validate(
    lake: Lakehouse, dated_readings: DataFrame, meters: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add `reject_reason` and deduplicate by date. The highest-precedence row is kept even if it is invalid."""
    unsuppressed = drop_suppressed(
        lake, tables.READINGS, dated_readings.drop("batch_date", "feed")
    )
    validate = validator(counts, meters)
    return deduplicate_by_day(
        validate(unsuppressed),
        collapse_duplicates,
        drop_suppressed(lake, tables.READINGS, counts),
    )


def _write_tagged(
    lake: Lakehouse,
    tagged: DataFrame,
    stage: StagingArea | None,
    existing_days: Collection[date] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write tagged readings once and return the staged clean readings and the remaining rows.

    Clean readings outside `existing_days` cannot conflict with stored rows, so they go directly to `stage`, if given.
    """
    if stage is None:
        return lake.empty(tables.READINGS), materialize_bulk(
            tagged, "tagged", split_by="reject_reason"
        )
    part = coalesce(
        "reject_reason", when(col("date").isin(sorted(existing_days)), "contenders")
    )
    labelled = with_quality_flags(tagged).withColumn("part", part)
    # The remaining rows need no date partitions when the date can be derived from their timestamp.
    labelled = labelled.withColumn(
        "date", expr("IF(part IS NULL OR read_timestamp IS NULL, date, NULL)")
    )
    remaining = stage.add_part(
        tables.READINGS, labelled, col("part"), partitions=()
    ).withColumns(
        {
            "date": coalesce("date", utc_day("read_timestamp")),
            "reject_reason": expr("nullif(part, 'contenders')"),
        }
    )
    return stage.read(tables.READINGS), remaining.select(tagged.columns)


def _aggregate_affected_totals(clean: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Aggregate totals for the meter-days in `affected_keys`. `clean` must contain all their readings.

    It may also contain other meters' readings. Those are filtered out after aggregation, when there are far fewer rows.
    """
    return star.aggregate_daily_consumption(clean).join(affected_keys, _METER_DAY_KEY)


def _build_daily_total_changes(
    lake: Lakehouse,
    daily_totals: DataFrame,
    days: Sequence[date],
    affected_keys: DataFrame | None = None,
) -> list[TableChange]:
    """Build the changes that replace the stored totals for `days`, limited to `affected_keys` if given."""

    def build_change(table: Table, df: DataFrame) -> TableChange:
        if affected_keys is not None:
            df = df.unionByName(
                lake.read(table, days).join(affected_keys, _METER_DAY_KEY, "anti")
            )
        return TableChange(table, df, days)

    changes = []
    if days and lake.exists(tables.DAILY_CONSUMPTION):
        changes.append(build_change(tables.DAILY_CONSUMPTION, daily_totals))
    if days and lake.exists(tables.FACT_CONSUMPTION):
        facts = star.fact_consumption(
            daily_totals, lake.read(tables.DIM_METER), lake.read(tables.DIM_CUSTOMER)
        )
        changes.append(build_change(tables.FACT_CONSUMPTION, facts))
        calendar = lake.read_or_empty(tables.DIM_DATE).select("date")
        if not set(days) <= set(collect_distinct_dates(calendar)):
            extended_calendar = star.dim_date(
                calendar.union(daily_totals.select("date")),
                CALENDAR_START,
                CALENDAR_END,
            )
            changes.append(TableChange(tables.DIM_DATE, extended_calendar))
    return changes
