"""Bin-pack document pieces into as few training sequences as possible without splitting them further."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelhouse.llm.packing_plan import plan_layouts
from reelhouse.operators.numbering import number_rows
from reelhouse.sources.scratch import materialize

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first", "stop", "copies", "first_sequence", "first_offset"),
        pa.int64(),
    )
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces by ``length``, assigning each a zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    Only the length histogram (at most ``capacity`` rows) is collected to the driver for planning. The plan is
    broadcast as a slot table whose size depends only on the capacity. Pieces are matched to slots by rank, and
    a range-partitioned sort distributes the ranking across tasks even when lengths are heavily skewed.

    Ties on length are broken by a hash of the whole row, so the result is deterministic. Duplicate rows and all
    input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Empty
    input yields empty output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    nested = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = when(
        col("piece.length").between(1, capacity), col("piece.length").cast("long")
    )
    materialized = materialize(
        nested.withColumns({"length": length, "tie": xxhash64(to_json("piece"))})
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked = number_rows(materialized, ["length", "tie"], "rank", first=0)
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )
    assigned = ranked.join(slots, "length").where("first <= rank AND rank < stop")
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first) DIV copies AS sequence_id",
        "first_offset + (rank - first) % copies * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids`` and the pieces' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the slot table that maps rank ranges to sequence positions.

    Each row assigns ``copies`` pieces per sequence at ``first_offset``, starting with ``first_sequence``.
    """
    lengths = sorted(histogram)
    next_rank = Counter(
        dict(
            zip(
                lengths,
                accumulate((histogram[length] for length in lengths), initial=0),
            )
        )
    )
    rows, sequence_id = [], 0
    for layout in plan_layouts(histogram, capacity):
        offset = 0
        for length, copies in layout.pieces.items():
            start = next_rank[length]
            next_rank[length] += copies * layout.sequences
            rows.append(
                dict(
                    zip(
                        _SLOTS_SCHEMA.names,
                        (length, start, next_rank[length], copies, sequence_id, offset),
                    )
                )
            )
            offset += copies * length
        sequence_id += layout.sequences
    return pa.Table.from_pylist(rows, _SLOTS_SCHEMA)
