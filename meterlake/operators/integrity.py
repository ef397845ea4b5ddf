"""Integrity checks for the star schema, needed because Parquet does not enforce key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.frames import union_all
from meterlake.operators.history import broken_histories
from meterlake.operators.quality import audit_foreign_key

CRITICAL_FINDINGS = (
    "stale_customer_keys",
    "broken_histories",
    "colliding_customer_keys",
    "colliding_meter_keys",
)


def check_star_integrity(
    consumption: DataFrame,
    billing: DataFrame,
    versions: DataFrame,
    meters: DataFrame,
    tariffs: DataFrame,
) -> DataFrame:
    """Run the integrity checks and return the number of `violations` per `finding`.

    Violations of a `must_be_zero` finding indicate an error in the model itself, such as a collision among
    billions of hashed keys. Other violations come from the source feeds and only reduce report coverage.
    """
    account_ids = versions.select("account_id").distinct()
    customer_keys = versions.select("customer_key").distinct()
    violation_counts = [
        audit_foreign_key(consumption, customer_keys, "customer_key").selectExpr(
            "null_rows AS consumption_without_customer",
            "orphan_rows AS stale_customer_keys",
        ),
        audit_foreign_key(billing, account_ids, "account_id").selectExpr(
            "null_rows + orphan_rows AS invoices_without_customer"
        ),
        billing.selectExpr("count_if(date_key IS NULL) AS invoices_without_date"),
        audit_foreign_key(versions, tariffs, "tariff_id").selectExpr(
            "null_rows + orphan_rows AS versions_without_tariff"
        ),
        broken_histories(versions, "account_id").selectExpr(
            "count(*) AS broken_histories"
        ),
        versions.selectExpr(
            "count(*) - count(DISTINCT customer_key) AS colliding_customer_keys"
        ),
        meters.selectExpr(
            "count(*) - count(DISTINCT meter_key) AS colliding_meter_keys"
        ),
    ]
    findings = union_all(
        df.unpivot([], df.columns, "finding", "violations") for df in violation_counts
    )
    return findings.withColumn(
        "must_be_zero", findings["finding"].isin(*CRITICAL_FINDINGS)
    )
