"""Normalisation of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Defined as a SQL template because the published views normalise regions in the same way.
PLACE_NAME_SQL = "initcap(trim({text}))"


def place_name(text: str) -> Column:
    """Trim and title-case space-separated words: ' NORTH vale' becomes 'North Vale'."""
    return expr(PLACE_NAME_SQL.format(text=text))


def normalise_text(text: str) -> Column:
    """Trim and lowercase the text."""
    return expr(f"lower(trim({text}))")


def email_address(text: str) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return expr(f"nullif(lower(trim({text})), '')")
