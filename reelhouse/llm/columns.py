"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build the non-null key for joining results back to the input. It distinguishes texts that share an id."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("digest"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters and array loops."""
    return explode(array(value))


def running_totals(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sums, or maxima, of an array of counts.

    A prefix scan that doubles its stride takes O(n log n), whereas appending one total at a time would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda total, i: combine(total, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda v: aggregate(
            sequence(lit(0), log2(size(v) + 1).cast("int")), v, scan_step
        ),
    )


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if the range is empty."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())
