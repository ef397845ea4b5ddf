"""Access control: column masking for contact details and row-level security by region.

The rules are SQL strings, so the same SQL can define a catalog view, where the principal is
`current_user()`, and preview what a named principal would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.functions.masks import register_mask_functions
from meterlake.functions.text import PLACE_NAME_SQL

PRIVILEGED_GROUP = "pii_readers"
CURRENT_READER = "current_user()"


def masked_customers_sql(
    customers: str, grants: str, principal_expr: str, function_prefix: str = ""
) -> str:
    """Build a query that masks customer email and postcode unless the principal is in the privileged group."""
    return f"""
        SELECT * EXCEPT (email, postcode, is_privileged),
               IF(is_privileged, email, {function_prefix}mask_email(email)) AS email,
               IF(is_privileged, postcode, {function_prefix}mask_postcode(postcode)) AS postcode
        FROM (
            SELECT *, EXISTS (
                SELECT 1 FROM {grants}
                WHERE principal = {principal_expr} AND grant_type = 'group' AND grant_value = '{PRIVILEGED_GROUP}'
            ) AS is_privileged
            FROM {customers})"""


def granted_regions_sql(grants: str) -> str:
    """Build a query for each principal's distinct granted regions, normalized to match customer regions."""
    return f"""
        SELECT DISTINCT principal, {PLACE_NAME_SQL.format(text="grant_value")} AS region
        FROM {grants} WHERE grant_type = 'region'"""


def regional_rows_sql(table: str, grants: str, principal_expr: str) -> str:
    """Build a query for the rows whose `region` is granted to the principal. Access is denied by default."""
    return f"""
        SELECT * FROM {table}
        WHERE region IN (SELECT region FROM ({granted_regions_sql(grants)}) WHERE principal = {principal_expr})"""


def regional_facts_sql(fact_table: str, visible_customers: str) -> str:
    """Build a query that filters a fact table to the customer versions visible to the principal."""
    return f"SELECT * FROM {fact_table} WHERE customer_key IN (SELECT customer_key FROM {visible_customers})"


def masked_view(customers: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Return customers with PII masked according to the principal's grants."""
    spark = customers.sparkSession
    register_mask_functions(spark)
    query = masked_customers_sql("{customers}", "{grants}", ":reader")
    return spark.sql(query, {"reader": principal}, customers=customers, grants=grants)


def region_row_filter(df: DataFrame, grants: DataFrame, principal: str) -> DataFrame:
    """Filter rows to the regions granted to the principal."""
    query = regional_rows_sql("{rows}", "{grants}", ":reader")
    return df.sparkSession.sql(query, {"reader": principal}, rows=df, grants=grants)


def expand_by_principal(region_totals: DataFrame, grants: DataFrame) -> DataFrame:
    """Repeat each region's row for every `principal` with access to it. Expects one input row per region."""
    granted_regions = grants.sparkSession.sql(
        granted_regions_sql("{grants}"), grants=grants
    )
    return granted_regions.join(region_totals, "region").selectExpr(
        "principal", *region_totals.columns
    )
