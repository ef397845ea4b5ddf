"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = 0x20
_TAB = 0x09
_LINE_FEED = 0x0A
_CARRIAGE_RETURN = 0x0D
# Fibonacci hashing multiplier: the odd integer nearest to 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """An array of texts tokenized on ASCII whitespace. Null texts produce no words.

    Word indices run across the whole batch: text `i` covers `[bounds[i], bounds[i + 1])`. Words are
    dictionary-encoded, with word `w` at `vocabulary[codes[w]]`, so expensive work runs once per distinct word.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", " "
        )
        self._text_starts = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
        self._bytes = np.frombuffer(
            padded.buffers()[2], np.uint8, self._text_starts[-1]
        )
        is_word_byte = (self._bytes != _SPACE) & (
            (self._bytes < _TAB) | (self._bytes > _CARRIAGE_RETURN)
        )
        self._starts, self._ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )

        offsets = pa.py_buffer(
            np.append(0, np.cumsum(self._ends - self._starts)).astype(np.int32)
        )
        tokens = pa.StringArray.from_buffers(
            len(self._starts), offsets, pa.py_buffer(self._bytes[is_word_byte])
        )
        encoded = tokens.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(self._starts, self._text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def after_breaks(self, min_line_feeds: int) -> np.ndarray:
        """Return the indices of words that follow at least `min_line_feeds` line feeds, unioned with `bounds`."""
        next_word_indices = np.searchsorted(
            self._starts, np.flatnonzero(self._bytes == _LINE_FEED)
        )
        word_indices, counts = np.unique(next_word_indices, return_counts=True)
        return np.union1d(word_indices[counts >= min_line_feeds], self.bounds)

    def extents(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each inclusive word span `[first, last]` within its text."""
        continuation_offsets = np.flatnonzero(self._bytes >> 6 == 0b10)
        byte_offsets = np.array(
            [
                self._text_starts[self.text_of(first)],
                self._starts[first],
                self._ends[last],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)
        return start - text_start, end - text_start


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - window_size + 1)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        windows += hashes[offset : offset + num_windows]
        windows *= HASH_MULTIPLIER
    return windows
