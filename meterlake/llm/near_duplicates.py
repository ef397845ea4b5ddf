"""Cluster near-duplicate documents using HyperMinHash LSH bands, verifying matches on the full shingle sets.

Candidate pairs are never materialised, as their number is quadratic in the size of a duplicate cluster. Instead:

1. Deduplicate documents with identical shingle sets.
2. Select the most central member of each LSH bucket as its pivot. Buckets sharing a pivot form a neighbourhood.
3. Shuffle each text once, to the neighbourhood of its most frequent pivot. Split each neighbourhood into bounded
   blocks and replicate the pivot to each. A task compares the members of a block, skips pairs that are already
   connected, and returns only a spanning forest. This resolves a duplicate cluster in linear time.
4. Compare the remaining unconnected members of each neighbourhood across pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, desc, explode, expr

from meterlake.llm import hyperminhash
from meterlake.llm.batches import iter_sorted_groups, iter_text_chunks
from meterlake.llm.components import connected_components
from meterlake.llm.frames import fetch_rows, row_key, materialise_result
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.session import materialize

# Approximate block capacity, in short documents or in shingles.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 600_000
# A pair is verified unless its Jaccard estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.0
# Pruning documents can make others prunable. Any that remain after this many passes are compared directly.
MAX_PRUNING_PASSES = 2

_DOCUMENT_KEY = ["doc_id", "row_key"]
_TILE_KEY = ["pivot", "block", "other_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`shingle_words`) and minimum Jaccard similarity (`threshold`) for matching documents."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integers to avoid rounding errors."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id), `kept` and `row_key` for each row.

    Texts are compared in full, regardless of length. Rows with null or blank text or a null id never match
    and are always kept. Rows with the same id belong to the same cluster. Other columns are ignored, and
    empty input returns an empty result. `block_documents` affects only task size, never the result.
    """
    doc_id = docs[id_column].cast("long")
    text = docs[text_column]
    texts = docs.select(
        doc_id.alias("doc_id"), row_key(doc_id, text), text.alias("text")
    )

    def build_clusters() -> DataFrame:
        sketches = materialize(
            sketch_documents(texts, likeness.shingle_words), "sketches"
        )
        components = _find_components(texts, sketches, likeness, block_documents)
        return sketches.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(component_id = doc_id, true) AS kept",
            "row_key",
        )

    return materialise_result(docs.sparkSession, "near-duplicates", build_clusters)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all their columns, deduplicated by id and text."""
    clusters = find_near_duplicates(
        docs, likeness, id_column=id_column, text_column=text_column
    )
    doc_id = docs[id_column].cast("long")
    retained_keys = clusters.filter("kept").select(_DOCUMENT_KEY).distinct()
    return fetch_rows(docs, retained_keys, doc_id, row_key(doc_id, docs[text_column]))


def sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with the size of its shingle set, a 128-bit `digest` of the set, and its sketch `registers`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = hyperminhash.build_shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in _DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "registers": [
                        registers.tobytes()
                        for registers in hyperminhash.build_sketches(shingle_sets)
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_key long, n_shingles long, digest binary, registers binary",
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    likeness: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return every matched `doc_id` with its `component_id`."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_docs = materialize(
        _deduplicate_shingle_sets(valid_sketches, likeness), "bands"
    )
    canonical_ids = unique_docs.filter("copies > 1").selectExpr(
        "digest", "doc_id AS other_id"
    )
    exact_edges = lookup_join(
        valid_sketches, canonical_ids, "digest", spread="doc_id", how="inner"
    ).select("doc_id", "other_id")

    candidates = texts.join(_assign_pivots(unique_docs), _DOCUMENT_KEY).dropDuplicates(
        ["digest"]
    )
    candidates = materialize(candidates.drop("digest"), "candidates")
    members = candidates.selectExpr(
        "* EXCEPT (pivots)", "explode(pivots) AS pivot"
    ).selectExpr(
        "*",
        "pivot <=> home OR pivot = doc_id AS resides",
        f"1D / {block_documents} + n_shingles / {BLOCK_SHINGLES} AS load",
    )
    pivot_stats = aggregate_by(
        members,
        ["pivot"],
        blocks="ceil(sum(if(resides, load, 0)))",
        whole="every(resides)",
    )
    pending_pivots = materialize(
        pivot_stats.filter("blocks > 1 OR NOT whole"), "neighbourhoods"
    )

    components = connected_components(
        exact_edges.union(
            _compare_tiles(
                _assign_blocks(members.filter("resides"), pending_pivots), likeness
            )
        )
    )
    components = materialize(components, "components")
    unresolved = _find_multi_component_members(
        _lookup(members.drop("text"), pending_pivots, "pivot", "semi"), components
    )
    if unresolved.isEmpty():
        return components
    texts = candidates.select(*_DOCUMENT_KEY, "text")
    merged = connected_components(
        _compare_tiles(
            _block_pairs(_prune_candidates(unresolved, texts, likeness), texts),
            likeness,
        )
    )
    with_roots = _lookup(
        components, merged.toDF("component_id", "root"), "component_id"
    )
    return (
        with_roots.select(
            "doc_id", coalesce("root", "component_id").alias("component_id")
        )
        .union(merged)
        .distinct()
    )


def _lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    return lookup_join(
        rows, table, key, spread="doc_id", how=how, lanes=LOW_SALT_FACTOR
    )


def _deduplicate_shingle_sets(
    sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the first document per shingle set, with its occurrence count (`copies`) and LSH keys (`bands`)."""
    band_width = hyperminhash.choose_band_width(likeness.threshold)

    @arrow_udf("array<long>")
    def compute_band_keys(register_bytes: pa.Array) -> pa.Array:
        registers = np.frombuffer(
            b"".join(register_bytes.to_pylist()), np.uint16
        ).reshape(-1, hyperminhash.BUCKETS)
        return pa.array(
            list(hyperminhash.band_keys(registers, band_width)), pa.list_(pa.int64())
        )

    unique_docs = aggregate_by(
        sketches,
        ["digest", "n_shingles"],
        doc_id="min(doc_id)",
        row_key="min(struct(doc_id, row_key)).row_key",
        copies="count(*)",
        registers="first(registers)",
    )
    return unique_docs.withColumn("bands", compute_band_keys("registers")).drop(
        "registers"
    )


def _assign_pivots(unique_docs: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their `pivots` (at most one per band) and the most frequent as `home`.

    A bucket's pivot is the member with the largest total bucket size. Among edited copies this is their
    common original, which connects them all in one pass.
    """
    band_entries = unique_docs.select(*_DOCUMENT_KEY, explode("bands").alias("bucket"))
    buckets = materialize(
        band_entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions = _lookup(band_entries, buckets, "bucket", "inner")
    centrality = F.sum("count").over(Window.partitionBy(_DOCUMENT_KEY))
    collisions = materialize(
        collisions.select(*_DOCUMENT_KEY, "bucket", centrality.alias("centrality")),
        "entries",
    )
    bucket_pivots = aggregate_by(
        collisions, ["bucket"], pivot="min(struct(-centrality, doc_id)).doc_id"
    )
    with_pivots = _lookup(collisions, bucket_pivots, "bucket", "inner")
    doc_pivots = aggregate_by(
        with_pivots,
        _DOCUMENT_KEY,
        pivots="collect_set(pivot)",
        home="mode(nullif(pivot, doc_id), true)",
    )
    return doc_pivots.join(
        unique_docs.select(*_DOCUMENT_KEY, "digest", "n_shingles"), _DOCUMENT_KEY
    )


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood for within-block comparison, replicating the pivot to every block."""
    with_counts = _lookup(members, block_counts, "pivot").fillna({"blocks": 1})
    blocks_sql = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(row_key, pivot), blocks)))"
    with_blocks = with_counts.selectExpr("*", f"explode({blocks_sql}) AS block")
    return with_blocks.selectExpr(
        "*", "block AS other_block", "true AS leads", "doc_id AS component_id"
    )


def _find_multi_component_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-component neighbourhoods, flagging those outside the main component as `stray`."""
    labelled = members.join(components, "doc_id", "left")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    component_sizes = labelled.groupBy("pivot", "component_id").count()
    main_component_sql = (
        "max(if(count > 1, struct(count, component_id), NULL)).component_id"
    )
    pivot_stats = aggregate_by(
        component_sizes, ["pivot"], main=main_component_sql, parts="count(*)"
    )
    unresolved = _lookup(labelled, pivot_stats.filter("parts > 1"), "pivot", "inner")
    return materialize(
        unresolved.select(
            *labelled.columns, expr("NOT component_id <=> main AS stray")
        ),
        "divided",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune `stray` rows until they fit one block per neighbourhood, progress stops, or the pass limit is reached."""
    previous_count = math.inf
    for _ in range(MAX_PRUNING_PASSES):
        pivot_loads = aggregate_by(
            members.filter("stray"), ["pivot"], load="sum(load)", strays="count(*)"
        )
        pending_count = (
            pivot_loads.filter("load > 1").agg(F.sum("strays")).first()[0] or 0
        )
        if not 0 < pending_count < previous_count:
            break
        members = _drop_low_overlap_members(members, texts, likeness)
        previous_count = pending_count
    return members


def _drop_low_overlap_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop `stray` rows that share too few shingles with other components to meet the similarity threshold.

    This runs in linear time and removes heavily edited copies, related but distinct clusters, and texts that
    collide in a bucket only because of shared boilerplate.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = hyperminhash.build_shingle_sets(
                chunk["text"], likeness.shingle_words
            )
            rows = chunk.drop_columns("text").take(
                np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])
            )
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    def get_shingles(rows: DataFrame, *columns: str) -> DataFrame:
        member_texts = texts.join(
            rows.select(*_DOCUMENT_KEY, "component_id").distinct(), _DOCUMENT_KEY
        ).select(*columns, "text")
        return member_texts.mapInArrow(
            explode_shingles,
            ", ".join(f"{name} long" for name in (*columns, "shingle")),
        )

    shingle_stats = aggregate_by(
        get_shingles(members, "component_id"),
        ["shingle"],
        crosses="min(component_id) < max(component_id)",
    )
    shared_shingles = materialize(shingle_stats.filter("crosses"), "crossing")
    overlaps = _lookup(
        get_shingles(members.filter("stray"), *_DOCUMENT_KEY),
        shared_shingles,
        "shingle",
        "inner",
    )
    with_overlap = members.join(
        aggregate_by(overlaps, _DOCUMENT_KEY, shareable="count(*)"),
        _DOCUMENT_KEY,
        "left",
    )

    def filter_by_upper_bound(rows: DataFrame, min_union_sql: str) -> DataFrame:
        return materialize(
            rows.filter(
                ~rows.stray | likeness.reached(rows.shareable, expr(min_union_sql))
            ),
            "hopeful",
        )

    remaining = filter_by_upper_bound(with_overlap, "n_shingles")
    min_sizes = aggregate_by(
        remaining, ["pivot"], smallest="min(n_shingles)", open="any(stray)"
    ).filter("open")
    # Lower bound on the union size: the neighbourhood's smallest set plus this document's unshared shingles.
    remaining = filter_by_upper_bound(
        _lookup(remaining, min_sizes, "pivot", "inner"),
        "smallest + n_shingles - shareable",
    )
    return remaining.select(members.columns)


def _block_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each block of `stray` rows with every block. Blocks of the main component are never paired together."""
    block_counts = aggregate_by(
        members,
        ["pivot"],
        strays="ceil(sum(if(stray, load, 0)))",
        others="ceil(sum(if(stray, 0, load)))",
    )
    with_blocks = _lookup(
        members,
        materialize(block_counts.filter("strays > 0"), "blocks"),
        "pivot",
        "inner",
    ).withColumn(
        "own", expr("if(stray, pmod(row_key, strays), strays + pmod(row_key, others))")
    )
    paired = with_blocks.join(texts, _DOCUMENT_KEY).selectExpr(
        "*", "explode(sequence(0, strays + if(stray, others, 0) - 1)) AS met"
    )
    return paired.selectExpr(
        "*",
        "least(own, met) AS block",
        "greatest(own, met) AS other_block",
        "own <= met AS leads",
    )


def _compare_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return edges between components by comparing the `leads` rows of each tile (block pair) with all the others."""
    partitioned = tiles.select(
        *_TILE_KEY, "leads", "doc_id", "component_id", "text"
    ).repartition(*_TILE_KEY)
    ordered = partitioned.sortWithinPartitions(
        *_TILE_KEY, desc("leads"), expr("doc_id != pivot"), "doc_id"
    )
    return ordered.mapInArrow(
        partial(_link_tiles, likeness), "doc_id long, other_id long"
    )


def _link_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, _TILE_KEY):
        chunks = list(iter_text_chunks(tile))
        if len(members := pa.Table.from_batches(chunks)) == 1:
            continue
        shingle_sets = [
            s
            for chunk in chunks
            for s in hyperminhash.build_shingle_sets(
                chunk["text"], likeness.shingle_words
            )
        ]
        old_labels = members["component_id"].to_numpy()
        n_probes = members["leads"].to_numpy().sum()
        new_labels = _merge_labels(shingle_sets, old_labels, n_probes, likeness)
        if (changed := new_labels != old_labels).any():
            yield pa.record_batch(
                {"doc_id": old_labels[changed], "other_id": new_labels[changed]}
            )


def _merge_labels(
    shingle_sets: list[np.ndarray],
    labels: np.ndarray,
    n_probes: int,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Assign connected sets their smallest label. Filters run cheapest first, so costlier ones check fewer pairs."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = hyperminhash.build_sketches(shingle_sets)
    bands = hyperminhash.band_keys(
        registers, hyperminhash.choose_band_width(likeness.threshold)
    )
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
    in_probe = np.zeros(len(encoded.dictionary), bool)
    variance = likeness.threshold * (1 - likeness.threshold)

    labels = labels.copy()
    for probe in range(n_probes):
        start = probe + 1 if n_probes == len(shingle_sets) else n_probes
        candidates = start + np.flatnonzero(labels[start:] != labels[probe])
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if len(candidates):
            estimate, n_used = hyperminhash.estimate_jaccard(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                estimate
                >= likeness.threshold - ESTIMATE_MARGIN * np.sqrt(variance / n_used)
            ]
        if len(candidates):
            in_probe[codes[probe]] = True
            is_shared = in_probe[
                np.concatenate([codes[candidate] for candidate in candidates])
            ]
            in_probe[codes[probe]] = False
            n_shared = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matched_labels = labels[
                [
                    probe,
                    *candidates[
                        likeness.reached(
                            n_shared, sizes[probe] + sizes[candidates] - n_shared
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
