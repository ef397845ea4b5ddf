"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.compare import as_arrow
from tests.made_up import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "hill": "ka ko ku ta to tu pa po pu kra tro".split(),
    "lake": "li lé mi mé ni né vi vé elle ille".split(),
    "steppe": "жа жо ши ща да до бы вя".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key row_id rank size shard slot block pivot digest spans removed document cut tokens origin
    length piece offset sequence_id score vector key count weight page _range _lane""".split()


def generate_text(seed: int, num_words: int, language: str = "hill") -> str:
    rng = Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_table(data_dir: Path, name: str, schema: str, rows: list[tuple]) -> str:
    pq.write_table(table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(text: str, data_dir: str, name: str) -> pa.Table:
    """Run DuckDB SQL over the named Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return as_arrow(pa.table(connection.sql(text)))
