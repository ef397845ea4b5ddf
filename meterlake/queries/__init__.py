"""Built-in queries. Each takes a SparkSession and a data folder and returns a DataFrame.

The folder is either a loaded lakehouse or contains each feed as `<feed>.parquet`. Queries that also
write tables or files put them under `target`, which defaults to a scratch folder that lasts until the
application ends.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.queries import (
    billing,
    consumption,
    drills,
    governance,
    insights,
    layers,
    quality,
)

TOPICS = (layers, quality, consumption, billing, governance, drills, insights)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name and ordered by topic."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
