"""Top-N per group and deduplication.

Spark applies a rank filter in every map task before the shuffle (``WindowGroupLimit``), so even for
a heavily skewed key, each task sends only its local top rows to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, rank, row_number

type Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    place: str = "place",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``. With ``keep_ties``, tied rows share a rank."""
    rank_expr = rank() if keep_ties else row_number()
    ranked = df.withColumn(
        place, rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(place) <= n)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Keep the first row per key, treating null as a key value. ``order_by`` should break every tie that matters."""
    return top_per_group(df, keys, order_by, 1, place="_place").drop("_place")


def keep_latest(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> DataFrame:
    """Return the latest row per key. Rows from one load share a timestamp, so the other columns break ties, ascending."""
    tiebreak_cols = [
        name for name in df.columns if name != timestamp_col and name not in keys
    ]
    return deduplicate_by_order(df, keys, [desc(timestamp_col), *tiebreak_cols])
