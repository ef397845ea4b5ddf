"""PII masking for contact details. Malformed values are fully masked; nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Defined as SQL templates so that the column functions and the SQL UDFs share one definition.
_MASK_SQL = {
    "mask_email": """
        CASE WHEN locate('@', {v}, 2) > 0 THEN concat(left({v}, 1), '***', substr({v}, locate('@', {v}, 2)))
             WHEN {v} IS NOT NULL THEN '***' END""",
    "mask_postcode": """
        CASE WHEN contains({v}, ' ') THEN concat(substring_index({v}, ' ', 1), ' ***')
             WHEN {v} IS NOT NULL THEN '***' END""",
}


def mask_email(text: str) -> Column:
    """Mask all but the first character and the domain: 'ab@x.test' becomes 'a***@x.test'."""
    return expr(_MASK_SQL["mask_email"].format(v=text))


def mask_postcode(text: str) -> Column:
    """Mask everything after the first space: 'Q1 2ZZ' becomes 'Q1 ***'."""
    return expr(_MASK_SQL["mask_postcode"].format(v=text))


def register_mask_functions(spark: SparkSession, schema: str | None = None) -> None:
    """Register both masks as SQL UDFs: permanent in `schema` if given, otherwise temporary."""
    for name, body in _MASK_SQL.items():
        function_clause = (
            f"FUNCTION {schema}.{name}" if schema else f"TEMPORARY FUNCTION {name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function_clause}(v STRING) RETURNS STRING RETURN {body.format(v='v')}"
        )
