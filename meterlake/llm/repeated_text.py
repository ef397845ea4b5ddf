"""Corpus-wide deduplication of lines, paragraphs and passages.

Text units are normalised, hashed and grouped by digest across the corpus. Every occurrence except the
earliest is then removed using its offsets in the original text.

Line hashes miss passages embedded within a line, so sliding windows of words are compared too. To avoid
one row per word, each window gets an anchor (its minimum n-gram hash), and consecutive windows with the
same anchor are hashed together as a segment. Identical windows have identical anchors, so individual
windows are compared only where segments share an anchor but differ in content: at passage boundaries.
Windows repeated within a document are detected while it is scanned and flagged in the `echo` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, struct, when

from meterlake.llm.batches import iter_text_chunks
from meterlake.llm.frames import row_key, materialise_result
from meterlake.llm.words import Words, string_hashes, window_hashes
from meterlake.operators.frames import aggregate_by
from meterlake.session import materialize

# Number of line feeds that terminate each unit type.
UNIT_BREAKS = {"line": 1, "paragraph": 2}

_DOCUMENT_KEY = ["rank", "row_key"]
_CONTENT_KEY = ["anchor", "digest"]
_SPAN_TYPE = "struct<start: int, end: int>"
_UNITS_SCHEMA = f"rank long, row_key long, anchor long, digest long, span {_SPAN_TYPE}, words int, whole boolean, echo boolean"
_WINDOWS_SCHEMA = f"rank long, row_key long, anchor long, windows array<struct<digest: long, span: {_SPAN_TYPE}>>"
_MAX_RANK = 2**63 - 1


def remove_repeated_text(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 20,
    passage_words: int | None = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    rank_column: str | None = None,
) -> DataFrame:
    """Return each input row as a `document` struct, with its deduplicated `text` and the `removed` spans.

    A line or paragraph of any length is removed if it occurs earlier in the same document or in an earlier
    one. It is kept as a coincidental duplicate only if all its occurrences in the corpus total fewer than
    `min_words` words; pass 1 to remove every duplicate.

    Any run of `passage_words` consecutive words is removed if it occurs in an earlier document, or has an
    earlier, non-overlapping occurrence in the same document.

    Matching ignores case, whitespace and Unicode compatibility forms. Spans are (`start`, `end`) code point
    offsets into the original text, and include the whitespace on one side.

    Documents are ordered by the integer `rank_column` (the id by default), with nulls last and ties broken
    by a hash. Rows with the same id, rank and text count as one document and get identical results. Texts
    are never truncated; null and empty texts are returned unchanged. Empty input produces empty output.
    """
    if unit not in UNIT_BREAKS:
        raise ValueError(f"The unit must be one of {', '.join(UNIT_BREAKS)}.")
    rank = coalesce(docs[rank_column or id_column].cast("long"), lit(_MAX_RANK))
    rows = docs.select(
        rank.alias("rank"),
        row_key(docs[id_column], docs[text_column]),
        struct("*").alias("document"),
    )
    text = col("document")[text_column]
    texts = rows.select(*_DOCUMENT_KEY, text.alias("text"))

    find_spans = partial(
        _find_repeated_spans, texts, UNIT_BREAKS[unit], min_words, passage_words
    )
    with_spans = rows.join(
        materialise_result(docs.sparkSession, "repeats", find_spans),
        _DOCUMENT_KEY,
        "left",
    )
    deduplicated = with_spans.withColumn(
        "cut", _cut_spans_column(when(col("spans").isNotNull(), text), col("spans"))
    )
    return deduplicated.select(
        "document", coalesce("cut.text", text).alias("text"), "cut.removed"
    )


def _find_repeated_spans(
    texts: DataFrame, breaks: int, min_words: int, passage_words: int | None
) -> DataFrame:
    """Return the `spans` to remove from each document that has duplicate text. Spans may overlap."""
    units = texts.mapInArrow(
        partial(_extract_units, breaks, passage_words), _UNITS_SCHEMA
    )
    shared_units = materialise_result(
        texts.sparkSession, "shared", partial(_find_shared_units, units, min_words)
    )
    duplicates = shared_units.filter("later").select(*_DOCUMENT_KEY, "spans")
    if passage_words:
        candidates = texts.join(
            _collect_spans_by_document(shared_units.filter("varied AND NOT later")),
            _DOCUMENT_KEY,
        )
        duplicates = duplicates.union(
            _find_duplicate_windows(
                candidates.mapInArrow(
                    partial(_extract_windows, passage_words), _WINDOWS_SCHEMA
                )
            )
        )
    return _collect_spans_by_document(duplicates)


def _find_shared_units(units: DataFrame, min_words: int) -> DataFrame:
    """Return units that share an anchor, flagging multi-digest anchors (`varied`) and duplicates (`later`).

    Frequent units are partially aggregated in each task before the shuffle. Both sides of each join are
    materialised, so adaptive query execution can split a skewed key's rows across tasks.
    """
    all_units = materialize(units, "units")
    units = all_units.filter("NOT echo")
    intra_doc_repeats = all_units.filter("echo").selectExpr(
        *_DOCUMENT_KEY, "array(span) AS spans", "false AS varied", "true AS later"
    )
    anchors = aggregate_by(
        units, ["anchor"], uses="count(*)", varied="min(digest) != max(digest)"
    ).filter("uses > 1")
    shared_units = materialize(
        units.join(materialize(anchors.drop("uses"), "anchors"), "anchor"), "shared"
    )
    # Segments within a document may overlap, so duplicates among them are left to the intra-document check.
    occurrences = shared_units.withColumn(
        "place", expr("struct(rank, row_key, if(whole, span.start, 0))")
    )
    # Identical rows are one document, so count distinct positions, but only if two occurrences total under min_words.
    short_count_expr = (
        f"count(DISTINCT if(whole AND 2L * words < {min_words}, place, NULL))"
    )
    unit_stats = aggregate_by(
        occurrences,
        _CONTENT_KEY,
        earliest="min(place)",
        uses="count(*)",
        short_words=f"{short_count_expr} * max(words)",
    )
    repeated = unit_stats.filter(
        f"uses > 1 AND (short_words = 0 OR short_words >= {min_words})"
    ).drop("short_words")
    flagged = occurrences.join(
        materialize(repeated, "earliest"), _CONTENT_KEY, "left"
    ).selectExpr(
        *_DOCUMENT_KEY,
        "array(span) AS spans",
        "varied",
        "earliest IS NOT NULL AND place > earliest AS later",
    )
    return flagged.union(intra_doc_repeats)


def _find_duplicate_windows(segments: DataFrame) -> DataFrame:
    """Return, for each segment, the `spans` of its windows that occur in an earlier document.

    Each distinct window is joined back to its first document only, so frequent passages cannot skew the join.
    """
    segments = materialize(segments, "stretches")
    windows = segments.selectExpr(
        *_DOCUMENT_KEY, "anchor", "explode(windows.digest) AS digest"
    )
    first_occurrences = aggregate_by(
        windows, _CONTENT_KEY, first="min(struct(rank, row_key))"
    ).select("first.*", *_CONTENT_KEY)
    first_seen_digests = aggregate_by(
        first_occurrences, [*_DOCUMENT_KEY, "anchor"], own="collect_list(digest)"
    )
    duplicates_expr = "filter(windows, window -> own IS NULL OR NOT array_contains(own, window.digest)).span AS spans"
    return (
        segments.join(first_seen_digests, [*_DOCUMENT_KEY, "anchor"], "left")
        .selectExpr(*_DOCUMENT_KEY, duplicates_expr)
        .filter("size(spans) > 0")
    )


def _collect_spans_by_document(df: DataFrame) -> DataFrame:
    """Collect sorted spans per document. The array size is roughly bounded by the document's word count."""
    return aggregate_by(
        df, _DOCUMENT_KEY, spans="sort_array(flatten(collect_set(spans)))"
    )


def _hash_normalised_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts)
    return (
        words,
        string_hashes(pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC")))[
            words.codes
        ],
    )


def _extract_units(
    breaks: int, passage_words: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's lines or paragraphs (anchored by a second digest), segments and intra-document repeats."""
    for chunk in iter_text_chunks(batches):
        words, hashes = _hash_normalised_words(chunk["text"])
        unit_bounds = words.after_breaks(breaks)
        starts, ends = unit_bounds[:-1], unit_bounds[1:]
        anchors = _compute_digests(hashes, starts, ends, seed=1)
        line_count = len(starts)
        is_repeat = np.zeros(line_count, bool)
        if passage_words:
            window_starts, min_hashes = _anchored_windows(words, hashes, passage_words)
            is_run_start, *segments = _find_equal_runs(
                words, window_starts, min_hashes, passage_words
            )
            candidate_texts = _texts_with_distant_anchors(
                words, *segments, min_hashes[is_run_start], passage_words
            )
            intra_doc_repeats = _find_intra_document_repeats(
                words, hashes, window_starts, candidate_texts, passage_words
            )
            starts, ends = np.concatenate(
                [[starts, ends], segments, intra_doc_repeats], axis=1
            )
            anchors = np.append(anchors, min_hashes[is_run_start].view(np.int64))
            is_repeat = np.arange(len(starts)) >= len(anchors)
            anchors = np.pad(anchors, (0, is_repeat.sum()))
        yield _build_record_batch(
            chunk,
            words.text_of(starts),
            anchor=anchors,
            digest=_compute_digests(hashes, starts, ends, seed=0),
            span=_build_spans(words, starts, ends),
            words=(ends - starts).astype(np.int32),
            whole=np.arange(len(starts)) < line_count,
            echo=is_repeat,
        )


def _texts_with_distant_anchors(
    words: Words, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    """Return indices of texts where an anchor spans two disjoint windows. Only these can repeat a window."""
    text_indices = words.text_of(starts)
    return text_indices[
        ends - starts[_first_occurrence_indices(text_indices, anchors)] >= 2 * width
    ]


def _find_intra_document_repeats(
    words: Words,
    hashes: np.ndarray,
    window_starts: np.ndarray,
    texts: np.ndarray,
    width: int,
) -> list[np.ndarray]:
    """Return the bounds of window runs in `texts` that repeat an earlier, non-overlapping window of the same text."""
    word_mask = np.repeat(
        np.isin(np.arange(len(words.bounds) - 1), texts), np.diff(words.bounds)
    )
    window_starts = window_starts[word_mask[window_starts]]
    digests = window_hashes(hashes[word_mask], width)[
        np.searchsorted(np.flatnonzero(word_mask), window_starts)
    ]
    repeat_starts = window_starts[
        window_starts
        - window_starts[
            _first_occurrence_indices(words.text_of(window_starts), digests)
        ]
        >= width
    ]
    _, *runs = _find_equal_runs(
        words, repeat_starts, repeat_starts - np.arange(len(repeat_starts)), width
    )
    return runs


def _first_occurrence_indices(texts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence within the same text."""
    order = np.lexsort((values, texts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(texts[order]) != 0) | (np.diff(values[order]) != 0)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def _extract_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per entry in `spans`, listing its windows. Consecutive identical windows are merged."""
    for chunk in iter_text_chunks(batches):
        row_indices, spans = (
            pc.list_parent_indices(chunk["spans"]).to_numpy(),
            chunk["spans"].flatten(),
        )
        span_starts, span_ends = (
            spans.field(name).to_numpy() for name in ("start", "end")
        )
        texts = chunk["text"].to_pylist()
        segments = [
            texts[row][start:end]
            for row, start, end in zip(row_indices, span_starts, span_ends, strict=True)
        ]
        words, hashes = _hash_normalised_words(pa.array(segments, pa.string()))

        window_starts, anchors = _anchored_windows(words, hashes, width)
        digests = window_hashes(hashes, width)[window_starts].view(np.int64)
        is_run_start, run_starts, run_ends = _find_equal_runs(
            words, window_starts, digests, width
        )
        run_spans = _build_spans(
            words, run_starts, run_ends, span_starts[words.text_of(run_starts)]
        )
        windows = pa.StructArray.from_arrays(
            [digests[is_run_start], run_spans], ["digest", "span"]
        )
        offsets = np.searchsorted(run_starts, words.bounds).astype(np.int32)
        anchors = anchors[is_run_start][offsets[:-1]].view(np.int64)
        yield _build_record_batch(
            chunk,
            row_indices,
            anchor=anchors,
            windows=pa.ListArray.from_arrays(offsets, windows),
        )


def _find_equal_runs(
    words: Words, window_starts: np.ndarray, values: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find runs of equal values within each text. Return a run-start mask and start and end word indices."""
    is_run_start = np.ones(len(window_starts), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    is_run_start |= np.isin(window_starts, words.bounds, kind="table")
    return (
        is_run_start,
        window_starts[is_run_start],
        window_starts[np.roll(is_run_start, -1)] + width,
    )


def _anchored_windows(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and minimum n-gram hash of every window contained in a single text."""
    covered_words = max(1, width // 4)
    anchors = window_hashes(hashes, covered_words)
    ngram_count = 1
    while covered_words < width:
        step = min(ngram_count, width - covered_words)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_words = covered_words + step
        ngram_count = ngram_count + step
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= text_ends)
    return starts, anchors[starts]


def _compute_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    view = memoryview(hashes)
    runs = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = [xxhash.xxh3_64_intdigest(view[start:stop], seed) for start, stop in runs]
    return np.array(digests, np.uint64).view(np.int64)


def _build_spans(
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    base_offset: np.ndarray | int = 0,
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [offsets + base_offset for offsets in words.extents(starts, ends - 1)],
        ["start", "end"],
    )


def _build_record_batch(
    chunk: pa.RecordBatch, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: chunk[name].take(row_indices) for name in _DOCUMENT_KEY} | columns
    )


def _cut_spans_column(text: Column, spans: Column) -> Column:
    """Apply `cut_spans` as an Arrow UDF. Texts with nothing to remove are passed as null and stay in the JVM."""
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result_type = pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))])

    @arrow_udf(f"text string, removed array<{_SPAN_TYPE}>")
    def cut_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        results = (
            (
                cut_spans(original, [tuple(span.values()) for span in row_spans])
                if original
                else (None, [])
            )
            for original, row_spans in rows
        )
        return pa.array(results, result_type)

    # Mark as nondeterministic so a filter on the result does not re-evaluate the UDF in a second worker.
    return cut_spans_udf.asNondeterministic()(text, spans)


def cut_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove sorted `spans` from `text`, returning the remaining text and the removed ranges.

    Of the whitespace on either side of a span, the side with more line breaks is kept.
    """
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    text_parts, removed, position = [], [], 0
    for (start, end), next_start in zip(
        merged, [*(start for start, _ in merged[1:]), len(text)], strict=True
    ):
        left = position + len(text[position:start].rstrip())
        right = next_start - len(text[end:next_start].lstrip())
        if left == 0 or right == len(text):
            start, end = left, right
        elif text.count("\n", end, right) > text.count("\n", left, start):
            start = left
        else:
            end = right
        text_parts.append(text[position:start])
        removed.append((start, end))
        position = end
    return "".join([*text_parts, text[position:]]), removed
