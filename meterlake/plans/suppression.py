"""Suppression of erased customers. Source deliveries still contain their data, so every load applies it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterlake.operators.subjects import flag_subjects, without_subjects
from meterlake.sources.lakehouse import Lakehouse
from meterlake.sources.tables import ERASURE_KEYS, Table


def flag_suppressed(lake: Lakehouse, table: Table, df: DataFrame) -> DataFrame:
    """Add an `is_subject` column that flags erased subjects in rows to be written to `table`."""
    if table.subject_key and lake.exists(ERASURE_KEYS):
        return flag_subjects(df, lake.read(ERASURE_KEYS), table.subject_key)
    return df.withColumn("is_subject", lit(False))


def drop_suppressed(lake: Lakehouse, table: Table, df: DataFrame) -> DataFrame:
    """Drop erased subjects from rows to be written to `table`, preserving any clustering by partition."""
    if table.subject_key and lake.exists(ERASURE_KEYS):
        return without_subjects(
            df, lake.read(ERASURE_KEYS), table.subject_key, table.partition_by
        )
    return df
