"""Defect manifests: JSON documents in which a data collector declares the defects in its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, inline, lit, xxhash64

from meterlake.session import create_scratch_folder
from meterlake.sources.folders import HadoopFileSystem

# Entries are parsed individually so that one malformed entry does not invalidate the rest.
MANIFEST_SCHEMA = "total_clean_readings bigint, defects map<string, string>"
ENTRY_SCHEMA = "count bigint, rule string, sample_ids array<string>, file string"


def find_manifest_paths(spark: SparkSession, source_dir: str) -> list[str]:
    """Find the `dq_manifests` directory and any `*manifest.json` files in a source directory."""
    return HadoopFileSystem(spark, source_dir).matches(
        source_dir, "{dq_manifests,*manifest.json}"
    )


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file or directory, returning one (`manifest_id`, `body`) row per file.

    Spark silently skips files whose names start with an underscore, so if `path` points to such
    a file, it is first copied to a scratch directory under a non-hidden name.
    """
    source_path_col = col("_metadata.file_path")
    if path.rsplit("/", 1)[-1].startswith("_") and path.endswith(".json"):
        source_path_col = lit(path)
        scratch_path = f"{create_scratch_folder(spark, 'manifest')}/manifest.json"
        HadoopFileSystem(spark, path).copy(path, scratch_path)
        path = scratch_path
    return (
        spark.read.text(path, wholetext=True)
        .select(xxhash64(source_path_col), "value")
        .toDF("manifest_id", "body")
    )


def parse_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Return one row per manifest and declared defect, skipping manifests that are not valid JSON."""
    # Spark stops parsing after the first JSON value. Wrapping the body in an array with a required
    # second element exposes any trailing content, so the manifest is rejected.
    parsed_json = from_json(
        expr("concat('[', body, ', null]')"),
        f"array<struct<{MANIFEST_SCHEMA}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return (
        manifests_df.filter("json_array_length(concat('[', body, ', null]')) = 2")
        .select("manifest_id", inline(parsed_json))
        .selectExpr(
            "manifest_id", "total_clean_readings", "explode(defects) AS (defect, entry)"
        )
        .withColumn("entry", from_json("entry", ENTRY_SCHEMA))
        .selectExpr(
            "manifest_id",
            "defect",
            "entry.count AS declared_count",
            "entry.rule AS rule",
            "entry.file AS file",
            "coalesce(array_size(entry.sample_ids), 0) AS sample_count",
            "total_clean_readings",
        )
    )


def write_manifest(defect_summary_df: DataFrame, path: str) -> None:
    """Write a single manifest from a summary with one row per defect type."""
    entry_expr = (
        "named_struct('count', injected_count, 'rule', rule, 'sample_ids', sample_ids)"
    )
    manifest_df = defect_summary_df.selectExpr(
        "max(total_clean_readings) AS total_clean_readings",
        f"map_from_entries(sort_array(collect_list(struct(defect, {entry_expr})))) AS defects",
    )
    manifest_df.selectExpr("to_json(struct(*))").write.mode("overwrite").text(path)
