"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using built-in Spark functions.

Stop words are frequent in prose and rare in menus, lists and advertisements. A signature combines a stop
word (the anchor) with a chain of the content words that follow it. A fingerprint is the set of a text's
signatures, so it captures the prose and largely ignores the surrounding boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterlake.llm.frames import row_key
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.session import materialize

# Stop words by language: articles, auxiliaries, conjunctions and prepositions.
COMMON_WORDS = {
    "en": "a an and are as be by for from had has have in is it of that the this to was were will with",
    "de": "auf das dem den der die ein eine für ist mit nicht sich sind und von zu",
    "es": "con de del el en es la las los para por que se su un una y",
    "fr": "avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ANCHORS = tuple(
    sorted({word for words in COMMON_WORDS.values() for word in words.split()})
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that chains every `distance`-th content word after an anchor, up to `chain_words`."""

    anchors: Sequence[str] = ANCHORS
    chain_words: int = 2
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text, ignoring case and punctuation.

        The start of the text is also an anchor, and chains are truncated at its end. If there are no stop
        words, every word is an anchor. Null texts and texts without letters or digits have no signatures.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
        return sort_array(array_distinct(_evaluate_once(words, self._chains)))

    def _chains(self, words: Column) -> Column:
        anchors = list(self.anchors)
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(anchors), pos))
        )

        def build_signatures(content_words: Column) -> Column:
            def hash_chain(anchor: Column, offset: Column) -> Column:
                steps = range(1, self.chain_words + 1)
                return xxhash64(
                    anchor,
                    *(
                        get(content_words, offset + (step * self.distance - 1))
                        for step in steps
                    ),
                )

            # The n-th anchor, at index pos, is preceded by (pos - n) content words.
            anchored = transform(
                anchor_positions, lambda pos, n: hash_chain(get(words, pos), pos - n)
            )
            unanchored = transform(words, lambda word, pos: hash_chain(word, pos + 1))
            start_signature = when(
                F.size(words) > 0, array(hash_chain(lit(""), lit(0)))
            ).otherwise(array())
            return concat(
                start_signature,
                when(F.size(content_words) < F.size(words), anchored).otherwise(
                    unanchored
                ),
            )

        return _evaluate_once(
            F.filter(words, lambda word: ~word.isin(anchors)), build_signatures
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, so the optimizer cannot inline it into a lambda and recompute it per word."""
    return transform(array(value), lambda x: func(x))[0]


def fingerprint(signatures: Column) -> Column:
    """Encode the signatures as a string of 16 hexadecimal digits each."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return the bucket for a set size. Pairs that meet the threshold fall in the same or adjacent buckets."""
    return floor(log(greatest(size, lit(1))) / max(-math.log(threshold), 0.01)).cast(
        "int"
    )


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, short-circuiting to null if their sizes rule out the threshold.

    Two empty sets have a similarity of 1.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    jaccard = _evaluate_once(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(max_size == 0, 1.0).when(
        min_size + _EPSILON >= max_size * threshold, jaccard
    )


def compare_versions(
    docs: DataFrame,
    text_column: str,
    versions: Mapping[str, str],
    *,
    threshold: float = 0.8,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Fingerprint each row's text and compare it with other versions in the same row, such as later crawls.

    Returns the row as a `document` struct, its `fingerprint` and `length_partition`, and one struct per key
    in `versions` with the mapped column's `fingerprint`, exact Jaccard similarity (`likeness`) and
    near-duplicate flag (`near`). Null is treated as empty. Rows are processed independently, even duplicates.
    """
    with_signatures = docs.select(
        struct("*").alias("document"),
        array(
            *(
                method.signatures(docs[name])
                for name in [text_column, *versions.values()]
            )
        ).alias("sets"),
    )
    base_signatures = col("sets")[0]

    def compare_to_base(version_signatures: Column) -> Column:
        def build_result(similarity: Column) -> Column:
            is_near_duplicate = similarity >= threshold
            return struct(
                fingerprint(version_signatures).alias("fingerprint"),
                similarity.alias("likeness"),
                is_near_duplicate.alias("near"),
            )

        return _evaluate_once(
            pruned_jaccard(base_signatures, version_signatures), build_result
        )

    return with_signatures.select(
        "document",
        fingerprint(base_signatures).alias("fingerprint"),
        length_partition(F.size(base_signatures), threshold).alias("length_partition"),
        *(
            compare_to_base(col("sets")[index]).alias(name)
            for index, name in enumerate(versions, 1)
        ),
    )


def find_matches(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    threshold: float = 0.8,
    method: SpotSigs = SpotSigs(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (`query_id`, `doc_id`, `likeness`) for every pair whose similarity meets the threshold.

    The corpus is indexed by length partition and signature. Each query probes only size-compatible
    partitions, using just enough of its rarest signatures to find every match (prefix filtering). Null or
    wordless texts match nothing, duplicate rows count once, and null ids are preserved.
    """

    def compute_signature_sets(df: DataFrame, label: str) -> DataFrame:
        doc_id = df[id_column].cast("long")
        text = df[text_column]
        key = struct(doc_id.alias("id"), row_key(doc_id, text))
        signature_sets = materialize(
            df.select(key.alias(label), method.signatures(text).alias(f"{label}_set")),
            label,
        )
        return signature_sets.dropDuplicates([label])

    doc_sets = compute_signature_sets(corpus, "doc")
    query_sets = compute_signature_sets(queries, "query")
    partition = length_partition(F.size("doc_set"), threshold)
    index = doc_sets.select(
        "doc", partition.alias("partition"), explode("doc_set").alias("signature")
    )

    probes = query_sets.select(
        "query",
        F.size("query_set").alias("size"),
        explode("query_set").alias("signature"),
    )
    probes = lookup_join(
        probes,
        index.groupBy("signature").count(),
        "signature",
        spread="query",
        lanes=LOW_SALT_FACTOR,
    )
    frequency_rank = row_number().over(
        Window.partitionBy("query").orderBy("count", "signature")
    )
    min_size = ceil(col("size") * threshold - _EPSILON)
    max_size = floor(col("size") / threshold + _EPSILON)
    probes = probes.withColumn("rarity", frequency_rank).filter(
        col("rarity") <= col("size") - min_size + 1
    )
    partition_range = sequence(
        length_partition(min_size, threshold), length_partition(max_size, threshold)
    )
    probes = probes.select(
        "query", explode(partition_range).alias("partition"), "signature"
    )

    join_key = struct("partition", "signature").alias("entry")
    candidates = lookup_join(
        index.select("doc", join_key),
        probes.select("query", join_key),
        "entry",
        spread="doc",
        how="inner",
    )
    pairs = lookup_join(
        candidates.select("query", "doc").distinct(),
        query_sets,
        "query",
        spread="doc",
        lanes=LOW_SALT_FACTOR,
    )
    similarity = pruned_jaccard(col("query_set"), col("doc_set"), threshold)
    scored = pairs.join(doc_sets, "doc").select(
        col("query.id").alias("query_id"),
        col("doc.id").alias("doc_id"),
        similarity.alias("likeness"),
    )
    return scored.filter(col("likeness") >= threshold)
