"""Output location for query results."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterlake.session import create_scratch_folder
from meterlake.sources.lakehouse import Lakehouse


def get_output_lakehouse(spark: SparkSession, target: str | None = None) -> Lakehouse:
    """Return the lakehouse at `target`, or a new one in a scratch directory if no target is given."""
    return Lakehouse(spark, target or create_scratch_folder(spark, "lake"))
