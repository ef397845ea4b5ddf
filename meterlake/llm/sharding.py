"""Size-balanced sharding that co-locates linked documents, using built-in Spark functions.

Implements balanced label propagation (Ugander and Backstrom, 2013). Documents start in random shards. Each
step proposes moving a document to the shard with most of its neighbours, and accepts the highest-gain moves
within quotas. Unlinked documents are excluded from propagation and used afterwards to rebalance the shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterlake.functions.hashing import uniform
from meterlake.llm.frames import count_below, with_running_total
from meterlake.operators.frames import aggregate_by
from meterlake.operators.joins import LOW_SALT_FACTOR, lookup_join
from meterlake.operators.numbering import add_row_numbers
from meterlake.session import materialize

# Propagation stops once two consecutive steps together reduce the edge cut by less than this fraction.
MIN_PROGRESS = 0.02
# Moving a large document can overfill its target shard, which then needs another pass to evict small ones.
MAX_REBALANCE_PASSES = 4
TOLERANCE = 0.005


def equal_key_links(
    docs: DataFrame, key_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return (`doc_id`, `other_id`) links from each document to the lowest id with its key, ignoring null keys."""
    doc_keys = docs.select(id_column, key_column).toDF("doc_id", "key")
    min_ids = aggregate_by(
        doc_keys, ["key"], other_id="min(doc_id)", last="max(doc_id)"
    ).filter("other_id < last")
    linked_docs = lookup_join(
        doc_keys, min_ids, "key", spread="doc_id", how="inner", lanes=LOW_SALT_FACTOR
    )
    return linked_docs.filter("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    id_column: str = "doc_id",
    size_column: str = "size",
    max_steps: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and `slot`. Shard sizes are within one document of the mean.

    `links` holds undirected (`doc_id`, `other_id`) edges; duplicates, self-loops and unknown ids are ignored.
    Balance takes priority, so a group too large for one shard is split. Slots are ordered by id.

    Other columns are preserved and shuffled with the rows, so drop text columns first. Every row gets its
    own slot, even with a null or duplicate id. A null size counts as 0. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough_columns = [
        docs[f"`{name}`"]
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    rows = docs.select(
        docs[id_column].cast("long").alias("doc_id"),
        coalesce(docs[size_column].cast("long"), lit(0)).alias("size"),
        struct(*passthrough_columns).alias("row"),
        monotonically_increasing_id().alias("row_id"),
    )
    rows = materialize(rows, "documents")
    capacity = (rows.agg(F.sum("size")).first()[0] or 0) / num_shards
    random_shard = pmod(xxhash64("doc_id", lit(seed)), lit(num_shards)).cast("int")

    pairs = links.selectExpr("bigint(doc_id)", "bigint(other_id)").filter(
        "doc_id != other_id"
    )
    bidirectional_expr = "inline(array(struct(doc_id, other_id), struct(other_id AS doc_id, doc_id AS other_id)))"
    edges = materialize(pairs.selectExpr(bidirectional_expr).distinct(), "edges")
    linked_docs = aggregate_by(
        rows.join(edges.select("doc_id").distinct(), "doc_id", "semi"),
        ["doc_id"],
        size="sum(size)",
    )
    labels = _propagate_labels(
        linked_docs.withColumn("shard", random_shard),
        edges,
        num_shards,
        capacity,
        max_steps,
        seed,
    )

    assignments = rows.join(labels.select("doc_id", "shard"), "doc_id", "left")
    assignments = assignments.withColumns(
        {"unlinked": col("shard").isNull(), "shard": coalesce("shard", random_shard)}
    )
    for _ in range(MAX_REBALANCE_PASSES):
        assignments = _rebalance_shards(assignments, num_shards, capacity)
        if all(
            load <= (1 + TOLERANCE) * capacity
            for _, load in assignments.groupBy("shard").sum("size").collect()
        ):
            break
    numbered = add_row_numbers(assignments, "number", ["doc_id", "row_id"], ["shard"])
    return numbered.select("row.*", "shard", expr("number - 1 AS slot"))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_steps: int,
    seed: int,
) -> DataFrame:
    """Run label propagation and return the labels from the step with the smallest edge cut."""
    history: list[tuple[int, DataFrame]] = []
    for step in range(max_steps + 1):
        labels = materialize(labels, "labels")
        proposals = materialize(_propose_moves(labels, edges, step), "wishes")
        totals = aggregate_by(
            proposals, ["shard"], load="sum(size)", cut="sum(cut)"
        ).collect()
        edge_cut = sum(total.cut for total in totals)
        history.append((edge_cut, labels))
        if not edge_cut or step >= 2 and edge_cut > (1 - MIN_PROGRESS) * history[-3][0]:
            break
        loads = {total.shard: total.load for total in totals}
        labels = _apply_moves_within_quota(
            proposals,
            [max(0.0, capacity - loads.get(shard, 0)) for shard in range(num_shards)],
            seed,
            step,
        )
    return min(history, key=lambda entry: entry[0])[1]


def _propose_moves(labels: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Return each document's `cut` edge count, best `target` shard (if any) and `gain` in co-located neighbours.

    Steps alternate between following lower and higher ids, so that two neighbours do not just swap shards.
    """
    neighbour_shards = labels.selectExpr("doc_id AS other_id", "shard AS target")
    labelled_edges = lookup_join(
        edges,
        neighbour_shards,
        "other_id",
        spread="doc_id",
        how="inner",
        lanes=LOW_SALT_FACTOR,
    )
    direction_predicate = "other_id > doc_id" if step % 2 else "other_id < doc_id"
    votes = aggregate_by(
        labelled_edges,
        ["doc_id", "target"],
        votes="count(*)",
        leads=f"any({direction_predicate})",
        first="min(other_id)",
    )
    vote_totals = aggregate_by(
        votes.join(labels, "doc_id"),
        ["doc_id", "size", "shard"],
        own="sum(if(target = shard, votes, 0))",
        cut="sum(if(target = shard, 0, votes))",
        best="max(struct(votes, ~first, target)) FILTER (WHERE leads AND target != shard)",
    )
    target_expr = "if(best.votes > own, best.target, NULL) AS target"
    return vote_totals.selectExpr(
        "doc_id", "size", "shard", "cut", target_expr, "best.votes - own AS gain"
    )


def _apply_moves_within_quota(
    proposals: DataFrame, free_capacities: list[float], seed: int, step: int
) -> DataFrame:
    """Apply proposed moves up to each shard pair's quota, highest gain first.

    Two shards exchange the smaller of their requested byte totals, and a shard's free capacity is split
    among the remaining requests. A gain bucket that only partly fits the quota is randomly sampled.
    """
    proposals = proposals.withColumn(
        "request", expr("struct(shard, target, int(log2(greatest(gain, 1))) AS class)")
    )
    requests = aggregate_by(
        proposals.filter("target IS NOT NULL"), ["request"], bytes="sum(size)"
    )
    source = col("request.shard")
    target = col("request.target")
    requested_bytes = F.sum("bytes")
    shard_pair = [least(source, target), greatest(source, target)]
    direction_window = Window.partitionBy(source, target)
    higher_gain_window = direction_window.orderBy(desc("request.class")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    quotas = (
        requests.withColumn(
            "both", requested_bytes.over(Window.partitionBy(*shard_pair))
        )
        .withColumns(
            {
                "asked": requested_bytes.over(direction_window),
                "ahead": coalesce(requested_bytes.over(higher_gain_window), lit(0)),
            }
        )
        .withColumn("traded", expr("least(asked, both - asked)"))
        .withColumn(
            "unmet",
            expr(
                "sum(bytes * (1 - try_divide(traded, asked))) OVER (PARTITION BY request.target)"
            ),
        )
        .withColumn("room", lit(free_capacities)[target])
        .withColumn(
            "quota",
            expr("traded + (asked - traded) * least(1, try_divide(room, unmet))"),
        )
        .selectExpr(
            "request", "coalesce(try_divide(quota - ahead, bytes), 1) AS chance"
        )
    )
    is_accepted = uniform(["doc_id"], seed, f"move {step}") < col("chance")
    with_quotas = lookup_join(proposals, quotas, "request", spread="doc_id")
    return with_quotas.select(
        "doc_id",
        "size",
        when(is_accepted, col("target")).otherwise(col("shard")).alias("shard"),
    )


def _rebalance_shards(
    assignments: DataFrame, num_shards: int, capacity: float
) -> DataFrame:
    """Move overflow to shards with free capacity, starting with the smallest unlinked documents."""
    order = ["unlinked", desc("size"), "doc_id", "row_id"]
    with_offsets = with_running_total(
        assignments, "below", "size", ["shard"], order
    ).withColumn("middle", expr("below + size / 2"))
    with_offsets = with_offsets.withColumn("stays", col("middle") <= capacity)
    totals = aggregate_by(
        with_offsets,
        ["shard"],
        kept="sum(if(stays, size, 0))",
        spilt="sum(if(stays, 0, size))",
    ).collect()
    retained_sizes = [0] * num_shards
    overflow_sizes = [0] * num_shards
    for total in totals:
        retained_sizes[total.shard], overflow_sizes[total.shard] = (
            total.kept,
            total.spilt,
        )

    # Range-partition the overflow documents by cumulative size so that each shard reaches the target load.
    target_load = min(
        (sum(overflow_sizes) + retained) / count
        for count, retained in enumerate(accumulate(sorted(retained_sizes)), 1)
    )
    boundaries = [
        *accumulate(
            max(0.0, target_load - retained) for retained in retained_sizes[:-1]
        ),
        float("inf"),
    ]
    base_offsets = lit(
        [
            float(offset - retained)
            for offset, retained in zip(
                accumulate(overflow_sizes, initial=0), retained_sizes, strict=False
            )
        ]
    )
    target_shard = count_below(boundaries, base_offsets[col("shard")] + col("middle"))
    shard = when(col("stays"), col("shard")).otherwise(target_shard)
    return with_offsets.withColumn("shard", shard).select(assignments.columns)
