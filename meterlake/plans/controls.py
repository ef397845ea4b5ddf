"""Control totals, read from storage, for reconciling the output of batch loads and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.frames import aggregate_by, union_all
from meterlake.operators.profiling import by_table, column_fingerprints, control_totals
from meterlake.sources import tables
from meterlake.sources.deliveries import LINEAGE_COLUMNS
from meterlake.sources.lakehouse import Lakehouse

# The key whose distinct values are counted in each gold table.
_GOLD_KEYS = {
    tables.DIM_DATE: "date_key",
    tables.DIM_METER: "meter_key",
    tables.DIM_TARIFF: "tariff_key",
    tables.DIM_CUSTOMER: "customer_key",
    tables.FACT_CONSUMPTION: "customer_key",
    tables.FACT_BILLING: "date_key",
}


def count_table_rows(lake: Lakehouse, *layers: str) -> DataFrame:
    """Count the rows in each stored table of the given layers, or of all layers by default."""
    return union_all(
        df.selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
        )
        for table, df in lake.read_all(lake.layer_tables(*layers)).items()
    )


def bronze_fingerprints(lake: Lakehouse) -> DataFrame:
    """Return row, null and character counts per source column, for reconciliation with the source system."""
    table_dfs = lake.read_all(lake.layer_tables("bronze"))
    return by_table(
        {
            table.name: column_fingerprints(df.drop(*LINEAGE_COLUMNS))
            for table, df in table_dfs.items()
        }
    )


def layer_totals(lake: Lakehouse, layer: str) -> DataFrame:
    """Return row, energy and pence totals per silver or gold table, plus distinct key counts for gold tables."""
    table_dfs = lake.read_all(lake.layer_tables(layer))
    return by_table(
        {
            table.name: control_totals(df, _GOLD_KEYS.get(table))
            for table, df in table_dfs.items()
        }
    )


def ingested_deliveries(lake: Lakehouse) -> DataFrame:
    """Return control totals for the ingestion stream's output, per batch date."""
    return aggregate_by(
        lake.read_or_empty(tables.LIVE_BRONZE_READINGS),
        ["batch_date"],
        row_count="count(*)",
        null_energy_count="count_if(consumption_kwh IS NULL)",
        lowest_reading_id="min(reading_id)",
        highest_reading_id="max(reading_id)",
    )


def validated_deliveries(lake: Lakehouse) -> DataFrame:
    """Return control totals for the validation stream's accepted and rejected rows, per batch date and outcome."""
    accepted = lake.read_or_empty(tables.LIVE_ACCEPTED).selectExpr(
        "*", "'accepted' AS outcome"
    )
    rejected = lake.read_or_empty(tables.LIVE_QUARANTINE).withColumnRenamed(
        "reject_reason", "outcome"
    )
    outcomes = accepted.unionByName(rejected)
    return aggregate_by(
        outcomes,
        ["batch_date", "outcome"],
        row_count="count(*)",
        total_kwh="sum(consumption_kwh)",
    )
