"""Tests for cluster execution: task code serialization and recovery from executor loss."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

from meterlake.llm.html_text import render
from meterlake.llm.mixing import MixConfig, plan_mix
from meterlake.llm.packing import pack_pieces
from meterlake.llm.repeated_text import remove_repeated_text
from meterlake.llm.sharding import assign_shards, equal_key_links
from tests.llm.made_up import generate_text
from tests.made_up import create_dataframe as frame_in
from tests.test_scale import collect_with_shuffle_loss

OPERATORS = {
    "mixing": lambda df: plan_mix(df, MixConfig(block_tokens=200)),
    "packing": lambda df: pack_pieces(
        df.selectExpr("doc_id", "0 AS piece", "size AS length"), 64
    ),
    "repeats": lambda df: remove_repeated_text(df).selectExpr(
        "document.doc_id", "text"
    ),
    "sharding": lambda df: assign_shards(df, equal_key_links(df, "text"), 4),
}


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<li>item')[1], 'meterlake' in sys.modules)"
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(render), cwd=tmp_path
    )
    assert stdout == b"- item False\n"


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_loss(spark, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n, generate_text(n % 90, 25), "web" if n % 5 else "books", 1 + n % 40)
        for n in range(200)
    ]
    result_df = OPERATORS[name](
        frame_in(session, "doc_id long, text string, source string, size long", rows)
    )
    assert collect_with_shuffle_loss(result_df) == Counter(
        map(tuple, result_df.collect())
    )
