"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
preserve their input columns. Every stage processes texts without truncation, tolerates extra columns
with any name, and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from meterlake.llm.frames import materialise_result
from meterlake.llm.language_id import fit_language_model
from meterlake.llm.mixing import mix_sources
from meterlake.llm.near_duplicates import drop_near_duplicates
from meterlake.llm.packing import pack_pieces
from meterlake.llm.queries import SEQUENCE_TOKENS, read_table, build_training_pieces
from meterlake.llm.repeated_text import remove_repeated_text

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language detector on the labelled documents and keep documents mostly in one known language.

    Null texts and texts without letters are dropped. A null label does not exclude a document, and if none
    is labelled, all documents with letters are kept. Duplicate rows get the same result.
    """
    model = fit_language_model(docs)
    detection = model.detect(docs["text"])
    return docs.filter(
        detection["score"] >= MIN_LANGUAGE_SCORE
        if model.languages
        else detection["letters"] > 0
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each group.

    Duplicate rows are reduced to one. Documents with a null id or no words are never matched and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that occurred earlier, and update `n_chars`. Null ids sort last.

    A document is dropped only if all its text was removed; null and empty texts are kept. Duplicate rows
    get the same edits.
    """
    deduped_df = remove_repeated_text(docs).filter("size(removed) = 0 OR text != ''")
    columns = {name: col("document")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(size("removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones, preserving the total word count.

    Upsampled documents keep their ids. Null is treated as its own source, and sources with no words are dropped.
    """
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, sequence and offset in that sequence.

    All rows are packed, including duplicates and rows with a null id. A null text yields only the end token.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_first_of_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
