"""Word-level language identification that labels spans in mixed-language text.

A word's candidates are the languages written in its scripts. Candidates are scored with character n-grams,
and Viterbi decoding selects the highest-scoring label sequence, with a penalty for each language switch.
Text is tokenized on whitespace only. Detection is a column expression and requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, create_map, lit, struct

from meterlake.functions.hashing import uniform
from meterlake.llm.batches import CHUNK_BYTES, iter_text_chunks, iter_text_ranges
from meterlake.llm.scripts import (
    NOT_A_LETTER,
    SCRIPT_COUNT,
    script_table,
    word_character_table,
)
from meterlake.llm.viterbi import viterbi_decode
from meterlake.llm.words import HASH_MULTIPLIER, Words

UNDETERMINED = "und"
DETECTION_SCHEMA = "lang string, score double, letters long, spans array<struct<start: int, end: int, lang: string>>"

# The model has 2 ** NGRAM_HASH_BITS weights per language, so these two limits bound the data
# collected to the driver and shipped to executors.
MAX_LANGUAGES = 256
NGRAM_HASH_BITS = 16
# Each letter yields four n-grams, built by successively adding the characters at these offsets.
NGRAM_OFFSETS = (0, -1, 1, -2)
# Interpolation weight for smoothing a language's n-gram frequencies towards the mean of all languages.
SMOOTHING = 0.1
# A language uses a script if that script accounts for more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# Cap, in nats, on one word's evidence against a candidate, so a name or loanword does not start a new span.
MAX_WORD_EVIDENCE = 6.0
UNITS_PER_NAT = 64

_SCRIPT_OF = script_table()
_IS_SPELT = word_character_table()


class _LetterFeatures:
    """Per-letter features of a lowercased vocabulary: `word` index, `script` and hashed n-grams (`grams`)."""

    def __init__(self, vocabulary: pa.Array):
        lowercase_words = pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False)
        code_points = np.frombuffer(
            "\n ".join(["", *lowercase_words, ""]).encode("utf-32-le"), np.uint32
        )
        is_word_char = _IS_SPELT[code_points]
        positions = np.flatnonzero(is_word_char)
        self.word = np.cumsum(code_points == ord("\n"))[positions] - 1
        self.script = _SCRIPT_OF[code_points[positions]]

        code_points = code_points * is_word_char
        ngram_hashes = np.zeros(len(positions), np.uint64)
        self.grams = []
        for offset in NGRAM_OFFSETS:
            ngram_hashes = (
                ngram_hashes + code_points[positions + offset]
            ) * HASH_MULTIPLIER
            self.grams.append(
                (ngram_hashes >> np.uint64(64 - NGRAM_HASH_BITS)).view(np.int64)
            )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log-likelihoods and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray

    def detect(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct column of detection results. Texts are never truncated; `switch_penalty` is in nats.

        `spans` gives the language of each run of words, with offsets in code points. `lang` is the
        language with the most `letters`, with ties broken by name. `score` is its fraction of the letters
        times its probability on those words; letters in scripts the model has not learned lower the score.
        Null text, text without letters, or an empty model yields `und`, a score of 0 and no spans.
        """
        max_chunk_bytes = 4 * CHUNK_BYTES // max(4, len(self.languages))

        @arrow_udf(DETECTION_SCHEMA)
        def detect_language(texts: pa.Array) -> pa.Array:
            ranges = iter_text_ranges(texts, max_chunk_bytes)
            return pa.concat_arrays(
                [
                    self._describe(texts[start:end], switch_penalty)
                    for start, end in ranges
                ]
            )

        return detect_language(text)

    def _describe(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = Words(texts)
        penalty = round(switch_penalty * UNITS_PER_NAT)
        scores, coverage, word_lengths = self._score(words.vocabulary, penalty)
        scores = scores.take(words.codes, axis=1)
        labels = viterbi_decode(scores, words.bounds, penalty)

        num_texts, num_langs = len(texts), len(scores)
        text_ids = np.repeat(np.arange(num_texts), np.diff(words.bounds))
        letter_counts = np.bincount(
            text_ids, word_lengths[words.codes], num_texts
        ).astype(np.int64)
        letters_by_lang = np.bincount(
            text_ids * num_langs + labels,
            coverage[labels, words.codes],
            num_texts * num_langs,
        ).reshape(num_texts, num_langs)
        top_lang = letters_by_lang.argmax(axis=1)
        is_top_lang = labels == top_lang[text_ids]
        log_scores = (
            np.array(
                [np.bincount(text_ids, row * is_top_lang, num_texts) for row in scores]
            )
            / UNITS_PER_NAT
        )
        odds = np.exp(log_scores - log_scores.max(axis=0))
        confidence = (
            letters_by_lang.max(axis=1)
            / np.maximum(letter_counts, 1)
            * odds[top_lang, np.arange(num_texts)]
            / odds.sum(axis=0)
        )

        lang_names = pa.array([*self.languages, UNDETERMINED])
        is_detected = (letter_counts > 0) & bool(self.languages)
        lang = lang_names.take(np.where(is_detected, top_lang, len(self.languages)))
        columns = [
            lang,
            pa.array(confidence),
            pa.array(letter_counts),
            _build_language_spans(words, labels, is_detected, lang_names),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "letters", "spans"]
        )

    def _score(
        self, vocabulary: pa.Array, penalty: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return scores and in-script letter counts per (language, word), and the total letter count per word."""
        features = _LetterFeatures(vocabulary)
        vocab_size = len(vocabulary)
        log_scores, coverage = np.zeros((2, max(1, len(self.languages)), vocab_size))
        for lang_index, (weights, scripts) in enumerate(
            zip(self.weights, self.scripts, strict=True)
        ):
            log_scores[lang_index] = np.bincount(
                features.word,
                sum(weights[ngrams] for ngrams in features.grams),
                vocab_size,
            )
            coverage[lang_index] = np.bincount(
                features.word, scripts[features.script], vocab_size
            )

        is_candidate = coverage == coverage.max(axis=0)
        log_ratios = np.maximum(
            log_scores - np.where(is_candidate, log_scores, -np.inf).max(axis=0),
            -MAX_WORD_EVIDENCE,
        )
        # A non-candidate language costs more than switching to the best candidate and back.
        scores = np.where(
            is_candidate,
            np.rint(log_ratios * UNITS_PER_NAT) * (coverage > 0),
            -2 * penalty - 1,
        )
        return (
            scores.astype(np.int32),
            coverage,
            np.bincount(features.word, features.script != NOT_A_LETTER, vocab_size),
        )


def _build_language_spans(
    words: Words, labels: np.ndarray, is_detected: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    """Merge consecutive words with the same label into spans, for each text with a detected language."""
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    span_mask = is_detected[words.text_of(boundaries[:-1])]
    first_words = boundaries[:-1][span_mask]
    last_words = boundaries[1:][span_mask] - 1
    fields = [
        *words.extents(first_words, last_words),
        lang_names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.bounds).astype(np.int32), spans
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    documents_per_language: int = 10_000,
) -> LanguageModel:
    """Train a language identification model on the full text of labelled documents.

    Languages with more than `documents_per_language` rows are downsampled to about that many, using a hash
    of id and text. The id is only used for sampling and may be null. Rows with a null label or no letters
    are ignored, duplicate rows are each counted, and empty input produces an empty model.
    """
    training_df = labelled_df.select(id_column, text_column, lang_column).toDF(
        "doc_id", "text", "lang"
    )
    training_df = training_df.filter("lang IS NOT NULL")
    doc_counts = training_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} holds more than {MAX_LANGUAGES} languages.")
    if doc_counts:
        sample_rates = create_map(
            *(
                lit(item)
                for lang, count in doc_counts
                for item in (lang, documents_per_language / count)
            )
        )
        training_df = training_df.filter(
            uniform(["doc_id", "text"], 0, "language") < sample_rates[col("lang")]
        )

    partial_counts_df = training_df.select("text", "lang").mapInArrow(
        _count_features, "lang string, feature long, count double"
    )
    totals_df = partial_counts_df.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    counts_by_lang_df = totals_df.groupBy("lang").agg(
        collect_list(struct("feature", "count")).alias("counts")
    )
    counts_table = counts_by_lang_df.toArrow().sort_by("lang")
    counts = np.zeros((len(counts_table), SCRIPT_COUNT + 2**NGRAM_HASH_BITS))
    for row, entries in zip(counts, counts_table["counts"], strict=True):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()

    script_counts = counts[:, :SCRIPT_COUNT]
    ngram_counts = counts[:, SCRIPT_COUNT:]
    script_counts[:, NOT_A_LETTER] = 0
    ngram_freqs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background_freqs = ngram_freqs.sum(axis=0) / max(1, len(counts_table)) + 1 / max(
        1, ngram_counts.sum()
    )
    weights = np.log(
        (1 - SMOOTHING) * ngram_freqs / background_freqs + SMOOTHING
    ) / len(NGRAM_OFFSETS)
    script_mask = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        tuple(counts_table["lang"].to_pylist()), weights.astype(np.float32), script_mask
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language feature counts for one partition. Scripts are indexed first, followed by n-grams."""
    totals = defaultdict(lambda: np.zeros(SCRIPT_COUNT + 2**NGRAM_HASH_BITS))
    for chunk in iter_text_chunks(batches):
        for lang in chunk["lang"].unique():
            words = Words(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            features = _LetterFeatures(words.vocabulary)
            occurrences = np.bincount(words.codes)[features.word]
            ngram_counts = sum(
                np.bincount(ngrams, occurrences, 2**NGRAM_HASH_BITS)
                for ngrams in features.grams
            )
            totals[lang.as_py()] += np.append(
                np.bincount(features.script, occurrences, SCRIPT_COUNT), ngram_counts
            )
    for lang, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )
