"""Consecutive row numbers and ranks for tables of any size, without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from reelhouse.operators.joins import skew_aware_join
from reelhouse.sources.scratch import materialize

# monotonically_increasing_id stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first`` as ``output_col``. The sort key must be unique.

    Range partitioning distributes the rows evenly and each task numbers its own partition. The sorted rows
    are materialized before the partitions are counted, so executor loss cannot move a row to another one.
    Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
            initial=first,
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add each row's rank as ``output_col``: one plus the number of rows in its group with a higher value.

    Unlike a rank window, this distributes a large group across many tasks. ``id_cols`` uniquely identify
    a row within its group. Keys and values must not be null.
    """
    numbered = number_rows(df, [*keys, desc(value_col), *id_cols], "_position")
    tie_starts = numbered.groupBy(*keys, value_col).agg(
        F.min("_position").alias("_tie_start")
    )
    group_starts = numbered.groupBy(*keys).agg(F.min("_position").alias("_group_start"))
    joined = skew_aware_join(
        skew_aware_join(numbered, tie_starts, [*keys, value_col]),
        materialize(group_starts),
        keys,
    )
    return joined.select(
        *df.columns, (col("_tie_start") - col("_group_start") + 1).alias(output_col)
    )
