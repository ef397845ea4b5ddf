"""Right to erasure: delete data subjects from every stored table and verify the deletion."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from meterlake.errors import ControlTotalError
from meterlake.operators.frames import create_literal_df, aggregate_by, union_all
from meterlake.operators.subjects import (
    count_subjects,
    flag_subjects,
    resolve_subject_keys,
    without_subjects,
)
from meterlake.plans.leftovers import read_leftover_rows
from meterlake.session import run_concurrently, materialize, scratch_scope
from meterlake.sources import feeds, tables
from meterlake.sources.deliveries import find_feed_paths, scan_feed
from meterlake.sources.folders import escape_glob
from meterlake.sources.lakehouse import TableChange, Lakehouse
from meterlake.sources.tables import Table

_TABLE_ID_COLUMNS = ["layer", "table_name"]

# Selected partition values per table. None selects the whole of an unpartitioned table.
_PartitionsByTable = dict[Table, list | None]


def store_subject_keys(
    lake: Lakehouse, requests: DataFrame, customers: DataFrame, meters: DataFrame
) -> DataFrame:
    """Upsert the requested accounts and their meters into the erasure keys table and return all stored keys.

    Keys are never deleted: once a meter is removed from the register, they are the only link to its owner.
    """
    resolved_keys = resolve_subject_keys(requests, customers, meters)
    existing_keys = lake.read_or_empty(tables.ERASURE_KEYS)
    # Erased accounts resolve to a null meter, so skip those rows if the account's meters are already stored.
    metered_accounts = (
        existing_keys.filter("meter_id IS NOT NULL")
        .selectExpr("account_id AS _metered")
        .distinct()
    )
    updates = resolved_keys.join(
        metered_accounts, expr("account_id = _metered AND meter_id IS NULL"), "anti"
    )
    merged_keys = aggregate_by(
        existing_keys.unionByName(updates),
        ["account_id", "meter_id"],
        request_count="max(request_count)",
        first_requested_at="min(first_requested_at)",
        is_customer="max(is_customer)",
    )
    return lake.store(tables.ERASURE_KEYS, merged_keys)


def list_personal_data_tables(lake: Lakehouse) -> list[Table]:
    """List the stored tables that can contain subject rows."""
    personal_data_tables = [table for table in lake.layer_tables() if table.subject_key]
    if tables.DIM_CUSTOMER in personal_data_tables and not lake.has_declared_schema(
        tables.DIM_CUSTOMER
    ):
        personal_data_tables[personal_data_tables.index(tables.DIM_CUSTOMER)] = (
            tables.DIM_CUSTOMER_SNAPSHOT
        )
    return personal_data_tables


def erase_subjects(
    lake: Lakehouse, requests: DataFrame, *, recount: bool = True
) -> DataFrame:
    """Erase the requested accounts from every table that contains them, and return the audit.

    Subject keys are persisted first. Only partitions containing subject rows are rewritten, replacing
    all of their old files, and all tables are committed together with the audit. If the job is
    interrupted, a rerun completes that commit and combines both attempts in the returned audit.

    Leftover files from interrupted jobs are then rewritten without the subject rows too. An unreadable
    leftover fails the job with an error naming it, because it cannot be verified as free of subject data.

    Finally, the rewritten partitions are recounted and must match the audit. A caller that verifies next can
    skip that pass by setting `recount=False` and passing the audit to `verify_erasure`, which scans every file.
    """
    erasure_ids = [f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"]
    if lake.recover(tables.ERASURE_AUDIT):
        erasure_ids.append(
            lake.read(tables.ERASURE_AUDIT).selectExpr("max(erasure_id)").first()[0]
        )
    lake.recover(*tables.ALL_TABLES)

    keys = store_subject_keys(
        lake,
        requests,
        lake.read(tables.BRONZE_CUSTOMERS),
        lake.read(tables.BRONZE_METERS),
    )
    table_dfs = lake.read_all(list_personal_data_tables(lake))
    with scratch_scope(lake.spark):
        counts_before = materialize(
            _count_by_partition(table_dfs, keys), "erasure-counts"
        )
        affected_partitions = _find_affected_partitions(table_dfs, counts_before)
        audit_entries = _aggregate_by_table(
            counts_before,
            [(table.layer, table.name) for table in table_dfs],
            rows_before="sum(row_count)",
            rows_removed="sum(subject_rows)",
            rows_after="sum(row_count - subject_rows)",
        )
        audit_change = TableChange(
            tables.ERASURE_AUDIT,
            audit_entries.withColumn("erasure_id", lit(erasure_ids[0])),
            (),
        )
        lake.commit(
            [
                *_build_erasure_changes(table_dfs, affected_partitions, keys),
                audit_change,
            ]
        )
        _erase_from_leftovers(lake, keys)

        rows_after_expr = "max_by(rows_after, erasure_id)"
        audit = aggregate_by(
            lake.read(tables.ERASURE_AUDIT, erasure_ids),
            _TABLE_ID_COLUMNS,
            rows_before=f"sum(rows_removed) + {rows_after_expr}",
            rows_removed="sum(rows_removed)",
            rows_after=rows_after_expr,
        )
        if recount:
            _check_audit(
                audit,
                _count_after_erasure(lake, affected_partitions, keys, counts_before),
            )
    return audit


def verify_erasure(
    lake: Lakehouse, source: str | None = None, audit: DataFrame | None = None
) -> DataFrame:
    """Scan current and leftover files for the stored subject keys, and return one row per scanned table.

    Files in `source` are reported as layer 'raw': they belong to the source system, so erasure does not
    modify them. The paths of all files containing subject rows are written to the erasure findings table.
    An unreadable file fails the scan with an error naming it.

    If the `audit` of a just-completed erasure is given, also fail unless the current files match it.
    """
    lake.recover(*tables.ALL_TABLES)
    keys = lake.read(tables.ERASURE_KEYS)
    scans = list(_scan_personal_data_files(lake, source))
    scanned_keys = union_all(
        _select_subject_keys(
            df, layer, table, "_metadata.file_path", f"{is_current} AS is_current"
        )
        for layer, table, df, is_current in scans
    )
    with scratch_scope(lake.spark):
        file_counts = materialize(
            count_subjects(
                scanned_keys, keys, [*_TABLE_ID_COLUMNS, "file_path", "is_current"]
            ),
            "file-counts",
        )
        findings = lake.store(
            tables.ERASURE_FINDINGS, file_counts.filter("subject_rows > 0")
        )
        if audit is not None:
            _check_audit(audit, file_counts.filter("is_current"))
    scanned_tables = sorted({(layer, table.name) for layer, table, *_ in scans})
    totals = _aggregate_by_table(
        findings,
        scanned_tables,
        subject_rows="sum(subject_rows)",
        subject_files="count(*)",
    )
    return totals.selectExpr("*", "subject_rows = 0 AS is_clear")


def _find_affected_partitions(
    personal_data_tables: Iterable[Table], counts: DataFrame
) -> _PartitionsByTable:
    """Map each table containing subject rows to the partitions that contain them."""
    subject_counts = counts.filter("subject_rows > 0").collect()
    affected_partitions = {}
    for table in personal_data_tables:
        if matches := [
            row
            for row in subject_counts
            if (row.layer, row.table_name) == (table.layer, table.name)
        ]:
            affected_partitions[table] = (
                [row[table.partition_by] for row in matches]
                if table.partition_by
                else None
            )
    return affected_partitions


def _filter_partitions(
    table_dfs: dict[Table, DataFrame], wanted: _PartitionsByTable
) -> dict[Table, DataFrame]:
    """Filter tables to the `wanted` partitions. Partition pruning reuses Spark's existing file listing."""
    return {
        table: (
            table_dfs[table].filter(col(table.partition_by).isin(partitions))
            if table.partition_by
            else table_dfs[table]
        )
        for table, partitions in wanted.items()
    }


def _build_erasure_changes(
    table_dfs: dict[Table, DataFrame],
    affected_partitions: _PartitionsByTable,
    keys: DataFrame,
) -> Iterator[TableChange]:
    """Yield one change per affected table that overwrites its affected partitions without the subject rows."""
    for table, df in _filter_partitions(table_dfs, affected_partitions).items():
        retained_rows = without_subjects(
            df, keys, table.subject_key, table.partition_by
        )
        yield TableChange(
            table, retained_rows, affected_partitions[table], arranged=True
        )


def _select_subject_keys(
    rows: DataFrame, layer: str, table: Table, *columns: str
) -> DataFrame:
    """Project a table's subject key column into the schema that `count_subjects` expects."""
    label_exprs = (
        f"'{layer}' AS layer",
        f"'{table.name}' AS table_name",
        f"'{table.subject_key}' AS key_name",
    )
    return rows.selectExpr(*label_exprs, f"{table.subject_key} AS key", *columns)


def _count_by_partition(
    table_dfs: dict[Table, DataFrame], keys: DataFrame
) -> DataFrame:
    """Count total and subject rows per partition of every table, in one pass over their key columns."""
    scans = [
        _select_subject_keys(
            df, table.layer, table, *filter(None, [table.partition_by])
        )
        for table, df in table_dfs.items()
    ]
    partition_columns = sorted({table.partition_by for table in table_dfs} - {None})
    return count_subjects(
        union_all(scans, fill_missing=True),
        keys,
        [*_TABLE_ID_COLUMNS, *partition_columns],
    )


def _count_after_erasure(
    lake: Lakehouse,
    rewritten: _PartitionsByTable,
    keys: DataFrame,
    counts_before: DataFrame,
) -> DataFrame:
    """Recount the rewritten partitions from storage. The others are unchanged, so they reuse `counts_before`."""
    counts = [counts_before.filter("subject_rows = 0")]
    if rewritten:
        counts.append(
            _count_by_partition(
                _filter_partitions(lake.read_all(list(rewritten)), rewritten), keys
            )
        )
    return union_all(counts, fill_missing=True)


def _aggregate_by_table(
    rows: DataFrame, names: Iterable[tuple[str, str]], **aggregations: str
) -> DataFrame:
    """Compute SQL aggregates per table, defaulting to 0 for tables without rows."""
    return (
        create_literal_df(rows.sparkSession, _TABLE_ID_COLUMNS, names)
        .join(
            aggregate_by(rows, _TABLE_ID_COLUMNS, **aggregations),
            _TABLE_ID_COLUMNS,
            "left",
        )
        .fillna(0)
    )


def _check_audit(audit: DataFrame, counts_after: DataFrame) -> None:
    actual_counts = aggregate_by(
        counts_after,
        _TABLE_ID_COLUMNS,
        row_count="sum(row_count)",
        subject_rows="sum(subject_rows)",
    )
    mismatched_tables = (
        audit.join(actual_counts, _TABLE_ID_COLUMNS, "left")
        .fillna(0)
        .filter("row_count != rows_after OR subject_rows > 0")
    )
    if mismatches := mismatched_tables.collect():
        raise ControlTotalError(
            f"Storage does not match the erasure audit: {mismatches}."
        )


def _scan_leftovers(lake: Lakehouse) -> Iterator[tuple[Table, DataFrame]]:
    """Yield rows left by interrupted jobs for each personal data table, even if its first write never completed."""
    for table in tables.ALL_TABLES:
        if table.subject_key and (df := read_leftover_rows(lake, table)) is not None:
            yield table, df


def _erase_from_leftovers(lake: Lakehouse, keys: DataFrame) -> None:
    """Rewrite each leftover folder containing subject rows, retaining all other rows as for a partition."""

    def rewrite_folder(table: Table, folder: str) -> None:
        retained_rows = without_subjects(
            lake.spark.read.parquet(escape_glob(folder)), keys, table.subject_key
        )
        materialize(retained_rows, "survivors").write.parquet(folder, "overwrite")

    for table, df in _scan_leftovers(lake):
        keys_with_folder = df.selectExpr(
            table.subject_key,
            "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder",
        )
        affected_folders = (
            flag_subjects(keys_with_folder, keys, table.subject_key)
            .filter("is_subject")
            .select("folder")
            .distinct()
        )
        folders = sorted(
            (unquote(row.folder) for row in affected_folders.collect()),
            key=_path_depth,
            reverse=True,
        )
        # An incomplete write can be nested inside another leftover folder, so rewrite the deepest folders first.
        for _, folders_at_depth in groupby(folders, _path_depth):
            run_concurrently(
                lake.spark,
                [partial(rewrite_folder, table, folder) for folder in folders_at_depth],
            )


def _path_depth(path: str) -> int:
    return path.count("/")


def _scan_personal_data_files(
    lake: Lakehouse, source: str | None
) -> Iterator[tuple[str, Table, DataFrame, bool]]:
    """Yield (layer, table, df, is_current) for each file set that may hold subject rows. Only stored tables are current."""
    for table in list_personal_data_tables(lake):
        yield table.layer, table, lake.spark.read.schema(table.columns).parquet(
            lake.path(table)
        ), True
    for table, df in _scan_leftovers(lake):
        yield table.layer, table, df, False
    for feed in (*feeds.CORE_FEEDS, *feeds.SIDE_FEEDS) if source else ():
        table = tables.landing_table(feed)
        if table.subject_key and find_feed_paths(lake.spark, source, feed):
            yield "raw", table, scan_feed(lake.spark, source, feed), False
