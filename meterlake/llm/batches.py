"""Helpers that split Arrow batches into chunks to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256


def iter_key_ranges(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) ranges of consecutive rows with equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else [])


def iter_text_ranges(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges with about `chunk_bytes` of text each. A longer text is never split.

    Unused pool memory from earlier batches is released to the OS first. Workers are reused, so their
    allocators would otherwise retain the peak memory of any previous task.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    return iter_key_ranges((np.cumsum(sizes) - sizes) // chunk_bytes)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in iter_text_ranges(batch["text"], chunk_bytes)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream each group's slices from batches sorted by integer keys, without buffering a whole group."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in iter_key_ranges(*(batch[key].to_numpy() for key in keys))
    )
    return (
        group
        for _, group in groupby(
            slices, lambda chunk: [chunk[key][0].as_py() for key in keys]
        )
    )
