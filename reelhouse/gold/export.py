"""Denormalised catalogue export for consumers that cannot join the star schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, sort_array

from reelhouse.gold.catalogue import FILM_KEY, extend, open_catalogue, review_scores
from reelhouse.silver.credits import DIRECTOR
from reelhouse.silver.layer import open_silver
from reelhouse.sources.lakehouse import Lakehouse, Table

WIDE_MOVIES = Table(
    "exports",
    "movies_wide",
    """id_filme bigint, titulo string, ano_lancamento int, status_filme string, genres array<string>,
    directors array<string>, companies array<string>, receita_usd decimal(18,2), lucro_usd decimal(18,2),
    popularidade double, reviews bigint""",
    partition_by=("ano_lancamento",),
)


def movie_wide_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return a wide table with one row per film, partitioned by release year.

    One-to-many relationships are aggregated to one row per film before joining to avoid fan-out.
    The rebalance hint produces one file for a small partition and splits a large one across tasks.
    """
    catalogue = open_catalogue(spark, data_dir)

    def collect_per_film(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.groupBy(FILM_KEY).agg(
            sort_array(collect_list(input_col)).alias(output_col)
        )

    wide_df = extend(
        catalogue.films(),
        catalogue.genre_lists(),
        collect_per_film(catalogue.people([DIRECTOR]), "nome_pessoa", "directors"),
        collect_per_film(catalogue.companies(), "nome_produtora", "companies"),
        catalogue.money(),
        catalogue.audience(),
    ).join(review_scores(open_silver(spark, data_dir)), "id_filme", "left")
    filled_df = wide_df.withColumns(
        {name: coalesce(name, array()) for name in ("genres", "directors", "companies")}
    )
    export_df = filled_df.select(WIDE_MOVIES.schema.names).fillna({"reviews": 0})
    return Lakehouse(spark, lake_dir).replace(
        WIDE_MOVIES, export_df.hint("rebalance", "ano_lancamento")
    )
