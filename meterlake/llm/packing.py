"""Pack document pieces into training sequences with little padding.

Spark computes a histogram of piece lengths, from which one packing plan is built for the whole corpus. Each
piece then gets a row number, partitioned by length, that determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id, struct

from meterlake.llm.packing_plan import Pattern, plan_sequences
from meterlake.operators.frames import aggregate_by
from meterlake.operators.numbering import add_row_numbers
from meterlake.session import materialize

_PLACEMENT_COLUMNS = (
    "size",
    "first_number",
    "last_number",
    "uses",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a contiguous, zero-based `sequence_id` and `offset` to rows with a `doc_id`, `piece` and `length`.

    Other columns are preserved. Pieces of equal length are assigned slots in document and piece order, null
    ids first, and each duplicate row gets its own slot. Empty input returns an empty result. Raises ValueError
    if a length is null or outside 1 to `capacity`; `tokenize_pieces` never produces such lengths.
    """
    # Materialise to keep row ids stable. Separate key columns let planning avoid reading the tokens.
    payload_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    payload = struct(*(pieces[f"`{name}`"] for name in payload_columns))
    rows = pieces.select(
        "doc_id",
        "piece",
        "length",
        payload.alias("row"),
        monotonically_increasing_id().alias("row_id"),
    )
    rows = materialize(rows, "pieces", compression="zstd")

    length_counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placements(plan_sequences(length_counts, capacity))
        )
    )
    numbered = add_row_numbers(
        rows.drop("row"), "number", ["doc_id", "piece", "row_id"], ["length"]
    )
    assignments = numbered.join(
        placements,
        expr("length = size AND number BETWEEN first_number AND last_number"),
    ).selectExpr(
        "row_id",
        "first_sequence + (number - first_number) DIV uses AS sequence_id",
        "first_offset + (number - first_number) % uses * length AS offset",
    )
    return rows.join(assignments.hint("shuffle_hash"), "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and its pieces' `doc_ids` and `offsets`, in order."""
    sorted_pieces_sql = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    return aggregate_by(packed, ["sequence_id"], pieces=sorted_pieces_sql).selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_placements(plan: list[Pattern]) -> pa.Table:
    """Build a table of row number ranges for each pattern and length. Its size is bounded by the sequence capacity."""
    rows, assigned, sequence_id = [], Counter(), 0
    for lengths, n_sequences in plan:
        offset = 0
        for length, count in lengths.items():
            values = (
                length,
                assigned[length] + 1,
                assigned[length] + count * n_sequences,
                count,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_PLACEMENT_COLUMNS, values, strict=True)))
            assigned[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )
