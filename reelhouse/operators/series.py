"""Resampling of irregular observations into daily time series without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    last,
    lead,
    posexplode,
    sequence,
)


def forward_fill_daily(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return one row per key and day between the key's first and last observation, forward-filling values.

    ``df`` must have at most one row per key and day, so window size is bounded by the date range rather
    than the raw row count. Each observation is exploded into the days up to the next one, which avoids
    building and joining a date spine. Nulls are filled with the last non-null value.
    The added ``carried`` column is true on days without an observation.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value_cols = [name for name in df.columns if name != date_col and name not in keys]
    spans = df.select(
        *keys,
        sequence(
            date_col, coalesce(date_sub(lead(date_col).over(window), 1), date_col)
        ).alias("_days"),
        *(
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in value_cols
        ),
    )
    daily_df = spans.select(
        *keys, posexplode("_days").alias("_age", date_col), *value_cols
    )
    return daily_df.select(
        *keys, date_col, *value_cols, (col("_age") > 0).alias("carried")
    )
