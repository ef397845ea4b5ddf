"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterlake.llm.batches import iter_text_chunks
from meterlake.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")
# The cache takes about 40 bytes per word.
MAX_CACHED_WORDS = 1_200_000
WORDS_PER_CALL = 128

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_SEPARATOR = "`"
_PROBE_TEXT = "It's  a\ttest:\n12 34 . , naïve\r\n words ` x "


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when tokenization does not depend on whitespace."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.large_binary())
        separator_ids, probe_ids = self._encode_each([_SEPARATOR, _PROBE_TEXT])
        self._separator = np.frombuffer(separator_ids, TOKEN_DTYPE)
        self._by_word = len(self._separator) == 1 and probe_ids == b"".join(
            self._encode_each(_PROBE_TEXT.split())
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without special tokens. Null is treated as empty."""
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = Words(texts)
        ids = self._look_up(words.vocabulary).take(words.codes)
        offsets = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[words.bounds]
        return pa.Array.from_buffers(
            ids.type, len(texts), [None, pa.py_buffer(offsets), ids.buffers()[2]]
        ).to_pylist()

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids, caching new words until the cache is full. Frequent words appear early."""
        vocab_indices = pc.index_in(self._words, vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            word_list[start : start + WORDS_PER_CALL]
            for start in range(0, len(word_list), WORDS_PER_CALL)
        )
        new_ids = pa.array(
            chain.from_iterable(map(self._encode_words, word_batches)), self._ids.type
        )

        all_ids = pa.concat_arrays(
            [*self._ids.filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        if len(self._words) < MAX_CACHED_WORDS and len(new_words):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in a single call, which halves the cost, and split the ids on the separator token."""
        (joined_ids,) = self._encode_each([f" {_SEPARATOR} ".join([*words, ""])])
        ends = (
            np.flatnonzero(np.frombuffer(joined_ids, TOKEN_DTYPE) == self._separator)
            * TOKEN_DTYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return self._encode_each(words)
        return [
            joined_ids[prev_end + TOKEN_DTYPE.itemsize : end]
            for prev_end, end in zip([-TOKEN_DTYPE.itemsize, *ends], ends, strict=False)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into pieces of `max_tokens` plus a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `token_ids`
    (little-endian uint32). Every row is a document, even with a null or duplicate id; a null or empty text
    produces only `end_id`. The tokenizer's JSON file is read on the driver and broadcast.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    texts = docs.select(docs[id_column].cast("long"), docs[text_column]).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer_broadcast, max_tokens, end_id),
        _PIECES_SCHEMA,
    )


def _tokenize_batches(
    shared: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across a job's tasks, so storing the encoder in it preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()
    piece_bytes = max_tokens * TOKEN_DTYPE.itemsize
    for chunk in iter_text_chunks(batches):
        encoded_docs = [ids + end_token for ids in encoder.encode(chunk["text"])]
        piece_offsets = [
            (row, start)
            for row, ids in enumerate(encoded_docs)
            for start in range(0, len(ids), piece_bytes)
        ]
        pieces = [
            encoded_docs[row][start : start + piece_bytes]
            for row, start in piece_offsets
        ]
        row_indices, starts = np.array(piece_offsets).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": (starts // piece_bytes).astype(np.int32),
                "start": starts // TOKEN_DTYPE.itemsize,
                "length": [len(piece) // TOKEN_DTYPE.itemsize for piece in pieces],
                "token_ids": pieces,
            }
        )
