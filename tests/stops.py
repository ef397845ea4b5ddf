"""Test helpers for injecting job failures and detecting rewritten data files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from meterlake import Lakehouse
from meterlake.sources.tables import Table


@contextmanager
def stopped_before_writing(table: Table) -> Iterator[None]:
    """Inject a failure before `table` is published and assert that the block raises. Other tables publish normally."""
    original_publish = Lakehouse._publish_table

    def publish_or_fail(lake, target_table, *args):
        if target_table == table:
            raise RuntimeError("stopped by the test")
        original_publish(lake, target_table, *args)

    with (
        patch.object(Lakehouse, "_publish_table", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def list_data_files(directory: str) -> set[Path]:
    """Return all Parquet paths under `directory`. Spark names files uniquely, so equal sets imply no rewrites."""
    return set(Path(directory).rglob("*.parquet"))
