"""Temperature-based mixing of data sources, using built-in Spark functions.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. Its quota of the token budget is then filled with blocks of its documents, in a new random
order each epoch. Blocks from all sources are interleaved so that the mix is consistent throughout the output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    regexp_count,
    row_number,
    to_json,
    xxhash64,
)

from meterlake.llm.frames import fetch_rows, row_key, with_running_total
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import lookup_join
from meterlake.operators.numbering import add_row_numbers
from meterlake.session import materialize

BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for source mixing.

    Weights are flattened just enough to reach `target_entropy`, a fraction of the entropy of uniform
    weights, subject to a limit of `max_repeats` epochs per source. `budget` is in tokens and defaults
    to the size of the corpus.
    """

    target_entropy: float = 0.98
    max_repeats: float = 4.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def choose_exponent(
    source_counts_by_size: Mapping[int, int], budget: int, config: MixConfig
) -> float:
    """Return the sampling exponent for `config`, given the number of sources with each positive token count."""
    sizes, source_counts = (
        np.array(sorted(source_counts_by_size.items()), float).reshape(-1, 2).T
    )
    if budget > config.max_repeats * (sizes @ source_counts):
        raise ValueError(
            f"{budget} tokens need more than {config.max_repeats} passes over the corpus."
        )
    if len(sizes) < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= config.target_entropy * math.log(source_counts.sum())

    def meets_repeat_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= config.max_repeats

    return max(
        _bisect(meets_target_entropy, holds_at=0.0, towards=1.0),
        _bisect(meets_repeat_limit, holds_at=1.0, towards=0.0),
    )


def _bisect(
    predicate: Callable[[float], bool], holds_at: float, towards: float
) -> float:
    """Find the value closest to `towards` that satisfies a monotonic predicate known to be true at `holds_at`."""
    if predicate(towards):
        return towards
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (holds_at + towards) / 2
        holds_at, towards = (
            (midpoint, towards) if predicate(midpoint) else (holds_at, midpoint)
        )
    return holds_at


def plan_mix(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    Read the plan in order of `block` and `slot`, both zero-based. The other columns are `doc_id`, `source`,
    `tokens`, `epoch` (number of earlier passes over the source), the source's `weight`, `exponent` and
    `row_key`. Each source meets its quota to within half a document. Token counts default to the word count
    of the full text; pass `tokens` to override them.

    A null source is treated as a separate source. Null or blank text has zero tokens and is sampled with its
    block, but sources with no tokens are excluded. Every row counts as a document, even with a null or
    duplicate id. Empty input produces an empty plan. Raises ValueError if the budget cannot be filled within
    `max_repeats` epochs.
    """
    doc_id = docs[id_column].cast("long")
    source = docs[source_column]
    text = docs[text_column]
    token_counts_df = docs.select(
        doc_id.alias("doc_id"),
        row_key(doc_id, source, text),
        source.alias("source"),
        to_json(array(source)).alias("origin"),
        coalesce(
            regexp_count(text, lit(r"\S+")) if tokens is None else tokens, lit(0)
        ).alias("tokens"),
    )
    token_counts_df = materialize(
        token_counts_df.withColumn("tokens", col("tokens").cast("long")), "tokens"
    )
    quotas_df = _compute_quotas(token_counts_df, config)
    assigned_df = lookup_join(
        token_counts_df,
        quotas_df.select("origin", "blocks"),
        "origin",
        spread="row_key",
        how="inner",
    )
    assigned_df = assigned_df.withColumn(
        "home", pmod(xxhash64("row_key", lit(config.seed)), "blocks")
    )

    sampled_df = assigned_df.join(
        _order_blocks(assigned_df, quotas_df, config.seed), ["origin", "home"]
    )
    block_window = Window.partitionBy("origin", "home", "epoch").orderBy(
        xxhash64("row_key", "turn"), "row_key"
    )
    cumulative_tokens = col("before") + F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sampled_df.withColumns(
            {"reached": cumulative_tokens, "slot": row_number().over(block_window) - 1}
        )
        .filter("reached - tokens / 2 <= quota")
        .select(
            "doc_id",
            "source",
            "tokens",
            "epoch",
            "block",
            "slot",
            "weight",
            "exponent",
            "row_key",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `plan_mix` samples it. Output is unordered."""
    plan_df = plan_mix(
        docs,
        config,
        id_column=id_column,
        source_column=source_column,
        text_column=text_column,
    )
    doc_id = docs[id_column].cast("long")
    return fetch_rows(
        docs, plan_df, doc_id, row_key(doc_id, docs[source_column], docs[text_column])
    )


def _compute_quotas(token_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's weight, token quota, block count and epoch count."""
    sources_df = aggregate_by(
        token_counts_df, ["origin"], size="sum(tokens)", documents="count(*)"
    ).filter("size > 0")
    sources_df = materialize(sources_df, "sources")
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct sizes, regardless of the source count.
    counts_by_size = dict(sources_df.groupBy("size").count().collect())
    budget = (
        sum(size * count for size, count in counts_by_size.items())
        if config.budget is None
        else config.budget
    )
    exponent = choose_exponent(counts_by_size, budget, config)
    weight = F.pow("size", lit(exponent)) / math.fsum(
        size**exponent * count for size, count in counts_by_size.items()
    )
    return (
        sources_df.withColumns(
            {
                "weight": weight,
                "exponent": lit(exponent),
                "quota": F.round(weight * budget),
            }
        )
        .filter("quota > 0")
        .withColumn("epochs", expr("int(ceil(quota / size))"))
        .withColumn(
            "blocks", ceil((col("size") + col("documents")) / config.block_tokens)
        )
    )


def _order_blocks(assigned_df: DataFrame, quotas_df: DataFrame, seed: int) -> DataFrame:
    """Select blocks that start within their source's quota and number them by midpoint as a fraction of that quota."""
    blocks_df = aggregate_by(assigned_df, ["origin", "home"], held="sum(tokens)")
    epoch_blocks_df = lookup_join(
        blocks_df, quotas_df, "origin", spread="home"
    ).selectExpr("*", "explode(sequence(0, epochs - 1)) epoch")
    epoch_blocks_df = epoch_blocks_df.withColumn(
        "turn", xxhash64("origin", "home", "epoch", lit(seed))
    )
    selected_df = with_running_total(
        epoch_blocks_df, "before", "held", ["origin"], ["epoch", "turn", "home"]
    ).filter("before <= quota")
    selected_df = selected_df.withColumn(
        "progress", expr("(before + least(before + held, quota)) / 2 / quota")
    )
    return add_row_numbers(
        selected_df, "place", ["progress", "turn", "origin"]
    ).selectExpr(
        "origin",
        "home",
        "epoch",
        "turn",
        "before",
        "quota",
        "weight",
        "exponent",
        "place - 1 AS block",
    )
