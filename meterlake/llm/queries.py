"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from meterlake.llm.html_text import extract_text
from meterlake.llm.language_id import fit_language_model
from meterlake.llm.mixing import plan_mix
from meterlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from meterlake.llm.neighbours import nearest_neighbours
from meterlake.llm.packing import pack_pieces
from meterlake.llm.repeated_text import remove_repeated_text
from meterlake.llm.sharding import assign_shards, equal_key_links
from meterlake.llm.tokens import tokenize_pieces
from meterlake.llm.warc import read_warc, write_warc
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.session import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Storage overhead per document, excluding its text.
RECORD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that each fit one sequence. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(
        docs, tokenizer_path, max_tokens=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language and language spans of every document. A third are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    prediction = fit_language_model(docs.filter(~is_held_out)).detect("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every page, preserving text layout."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_text("html").alias("page")
    )
    return pages.selectExpr(
        "page_id", "url", "page.*", "bigint(length(page.text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.85 on three-word shingles, flagging the first of each cluster."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config).drop(
        "row_key"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from every document, and report the removed spans."""
    return remove_repeated_text(read_table(spark, data_dir, "documents")).selectExpr(
        "document.doc_id",
        "text",
        "aggregate(removed, 0L, (chars, span) -> chars + span.end - span.start) AS removed_chars",
        "removed AS removed_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read order of a corpus-sized data mixture in which no source dominates, one row per sample."""
    return plan_mix(read_table(spark, data_dir, "documents")).drop("row_key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of those whose id is divisible by `every`."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % every == 0, k
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign every document a shard and slot, balancing shards by byte size and co-locating identical texts.

    The shard depends on the whole corpus rather than on a key, so `grown_shard` is always null.
    """
    doc_stats = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "unhex(sha2(coalesce(text, ''), 256)) AS digest",
    )
    doc_stats = materialize(doc_stats, "sizes")
    return assign_shards(
        doc_stats.drop("digest"), equal_key_links(doc_stats, "digest"), shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages as WARC files under `target` or a scratch directory, then read back their record metadata."""
    output_dir = target or create_scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        "bigint(length(payload)) AS stored_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "coalesce(headers['warc-refers-to'], record_id) AS response_id",
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    return lookup_join(
        records,
        responses.distinct(),
        "response_id",
        spread="record_id",
        lanes=LOW_SALT_FACTOR,
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )
