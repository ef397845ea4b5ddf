"""Data subject access requests: export the personal data stored for each requesting account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, struct, to_json

from meterlake.operators.frames import aggregate_by, union_all
from meterlake.operators.joins import lookup_join
from meterlake.session import materialize, scratch_scope
from meterlake.sources import tables
from meterlake.sources.exports import JSON_WRITE_OPTIONS
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.tables import ACCOUNT_ID, METER_ID, Table

EXPORTED_TABLES = (
    tables.READINGS,
    tables.QUARANTINE,
    tables.CUSTOMERS,
    tables.METERS,
    tables.INVOICES,
    tables.PAYMENTS,
    tables.DIM_CUSTOMER,
)


def get_requesting_accounts(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null account IDs in `requests`, including any that are not known customers."""
    return requests.select(ACCOUNT_ID).dropna().distinct()


def export_subject_data(lake: Lakehouse, requests: DataFrame, path: str) -> None:
    """Overwrite the export at `path` with the unmasked rows of the requesting accounts and their meters.

    Rows are written as JSON Lines, `{"table_name": ..., "record": {...}}`, under `subject=<hex account ID>/`. To
    limit small-file overhead, a subject's tables share one file unless they are too large for a single task.
    Hex encoding prevents collisions between IDs that differ only in case or are not valid in a path, so no file
    or folder contains more than one subject.
    """
    with scratch_scope(lake.spark):
        accounts = materialize(
            get_requesting_accounts(requests).selectExpr(
                ACCOUNT_ID, f"hex({ACCOUNT_ID}) AS subject"
            ),
            "asked",
        )
        meters = lookup_join(
            lake.read(tables.METERS), accounts, ACCOUNT_ID, spread=METER_ID, how="inner"
        ).select(METER_ID, "subject")
        subject_lookups = {ACCOUNT_ID: accounts, METER_ID: materialize(meters, "owned")}
        table_dfs = lake.read_all(EXPORTED_TABLES)
        records = union_all(
            _to_json_records(table, df, subject_lookups[table.subject_key])
            for table, df in table_dfs.items()
        )
        writer = records.hint("rebalance", "subject").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("subject").mode("overwrite").text(path)


def _to_json_records(
    table: Table, df: DataFrame, subject_lookup: DataFrame
) -> DataFrame:
    payload = struct(
        lit(table.name).alias("table_name"), struct(*df.columns).alias("record")
    )
    subject_rows = lookup_join(
        df, subject_lookup, table.subject_key, spread="*", how="inner"
    )
    return subject_rows.select(
        "subject", to_json(payload, JSON_WRITE_OPTIONS).alias("line")
    )


def summarise_export(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """Return the exported record count, total kWh and amount in pence per requesting account and table."""
    # Parse the subject from the path: partition discovery is slow on the driver and finds nothing in an empty export.
    subject_sql = (
        "substring_index(substring_index(_metadata.file_path, '/subject=', -1), '/', 1)"
    )
    measures_schema = "consumption_kwh double, total_kwh double, amount_pence bigint"
    records = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        f"string(unhex({subject_sql})) {ACCOUNT_ID}",
        f"from_json(value, 'table_name string, record struct<{measures_schema}>') line",
    )
    totals = aggregate_by(
        records.select(ACCOUNT_ID, "line.*"),
        [ACCOUNT_ID, "table_name"],
        record_count="count(*)",
        total_kwh="sum(coalesce(record.consumption_kwh, record.total_kwh))",
        amount_pence="sum(record.amount_pence)",
    )
    table_names = explode(lit([table.name for table in EXPORTED_TABLES]))
    expected = get_requesting_accounts(requests).withColumn("table_name", table_names)
    return expected.join(totals, expected.columns, "left").fillna({"record_count": 0})
