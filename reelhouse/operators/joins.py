"""Join and union helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not
from pyspark.sql.types import IntegralType


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``left`` to ``right`` so that Spark's skew join optimization can apply.

    Adaptive query execution (AQE) broadcasts ``right`` if its runtime size allows. Otherwise it splits
    skewed partitions, but only when both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Grouping by the join key just before the join breaks
    the first condition, and grouping by it afterwards breaks the second. Joining on a derived key gives
    the join its own partitioning, so both always hold. A single integer key is bitwise inverted, which
    keeps Spark's fast paths for integers; any other key is joined together with its hash.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_types = [left.schema[key].dataType for key in keys]
    if key_types != [right.schema[key].dataType for key in keys]:
        raise TypeError(
            f"the key columns {keys} must have the same types on both sides"
        )
    if len(keys) == 1 and isinstance(key_types[0], IntegralType):
        inverted_key = (keys[0], bitwise_not(keys[0]))
        return (
            left.withColumn(*inverted_key)
            .join(right.withColumn(*inverted_key), keys, how)
            .withColumn(*inverted_key)
        )
    hash_key = ("_route", F.hash(*keys))
    return (
        left.withColumn(*hash_key)
        .join(right.withColumn(*hash_key), ["_route", *keys], how)
        .drop("_route")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
