"""Film-level change detection between two builds of the star schema.

Surrogate keys are not stable across builds, so films are compared by content. A film's rows in each table
are reduced to one 64-bit digest before the shuffle, which avoids shuffling long synopses or cast lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    equal_null,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelhouse.bronze.tables import LOADED_AT
from reelhouse.gold.tables import DIM_MOVIES, FACT, PARENTS, PRIMARY_KEYS
from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.sources.lakehouse import Lakehouse, Table

_FILM_TABLES = sorted([DIM_MOVIES, *PARENTS], key=lambda table: table.name)


def compute_film_digests(lake: Lakehouse) -> DataFrame:
    """Return each stored film's ``id_filme``, ``receita_usd`` and one digest column named after each table."""

    def compute_row_digests(table: Table) -> DataFrame:
        df = lake.read_or_empty(table)
        for dimension in set(PARENTS.get(table, ())) - {DIM_MOVIES}:
            df = skew_aware_join(
                df,
                lake.read_or_empty(dimension).drop(LOADED_AT),
                PRIMARY_KEYS[dimension],
            )
        return df.select(
            "sk_movie_id",
            lit(table.name).alias("table"),
            _content_digest(df).alias("digest"),
        )

    digest_aggs = (
        bit_xor(when(col("table") == t.name, col("digest"))).alias(t.name)
        for t in _FILM_TABLES
    )
    film_digests = (
        union_by_name(map(compute_row_digests, _FILM_TABLES))
        .groupBy("sk_movie_id")
        .agg(*digest_aggs)
    )
    films = lake.read_or_empty(DIM_MOVIES).select(
        "sk_movie_id", col("id_filme").cast("bigint")
    )
    revenues = lake.read_or_empty(FACT).select("sk_movie_id", "receita_usd")
    return (
        films.join(revenues, "sk_movie_id", "left")
        .join(film_digests, "sk_movie_id")
        .drop("sk_movie_id")
    )


def detect_film_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return films added, removed or changed between two ``compute_film_digests`` results, with both revenues."""
    is_added = isnull(f"old.{DIM_MOVIES.name}")
    is_removed = isnull(f"new.{DIM_MOVIES.name}")
    table_diffs = [
        when(~equal_null(f"old.{t.name}", f"new.{t.name}"), t.name)
        for t in _FILM_TABLES
    ]
    changed_tables = array_compact(array(*table_diffs))
    joined_df = old_df.alias("old").join(new_df.alias("new"), "id_filme", "full")
    return joined_df.where(size(changed_tables) > 0).select(
        "id_filme",
        when(is_added, "added")
        .when(is_removed, "removed")
        .otherwise("changed")
        .alias("change_type"),
        when(is_added | is_removed, array())
        .otherwise(changed_tables)
        .alias("changed_tables"),
        col("old.receita_usd").alias("old_receita_usd"),
        col("new.receita_usd").alias("new_receita_usd"),
    )


def _content_digest(df: DataFrame) -> Column:
    """Hash content columns as JSON so that null positions affect the hash. Adding zero normalises -0.0 to 0.0."""
    content_columns = [
        (col(name) + 0.0).alias(name) if data_type == "double" else name
        for name, data_type in df.dtypes
        if name != LOADED_AT and not name.startswith("sk_")
    ]
    return xxhash64(to_json(struct(*content_columns)))
