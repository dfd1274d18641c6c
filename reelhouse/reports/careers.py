"""Track records of people and production companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    when,
)

from reelhouse.functions.money import MONEY_TOTAL, total
from reelhouse.gold.catalogue import FILM_KEY, PERSON_COLUMNS, extend, open_catalogue
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.numbering import rank_descending
from reelhouse.silver.movies import RELEASED
from reelhouse.sources.scratch import materialize


def person_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, active period, revenue, rating and top-grossing film per actor, director and writer."""
    catalogue = open_catalogue(spark, data_dir)
    films = extend(catalogue.films(), catalogue.money(), catalogue.audience())
    revenue_desc_key = when(
        isnotnull("receita_usd"), struct(-col("receita_usd"), "id_filme")
    )
    return (
        skew_aware_join(catalogue.people(), films, FILM_KEY)
        .groupBy(*PERSON_COLUMNS)
        .agg(
            count("*").alias("films"),
            F.min("data_lancamento").alias("first_release"),
            F.max("data_lancamento").alias("last_release"),
            total("receita_usd").alias("receita_usd"),
            avg("nota_media_imdb").alias("mean_rating"),
            min_by("id_filme", revenue_desc_key).alias("top_film_id"),
        )
    )


def company_yearly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's profit by release year, with a trailing five-year total and its rank within the year."""
    catalogue = open_catalogue(spark, data_dir)
    released_films = catalogue.films().where(
        (col("status_filme") == RELEASED) & isnotnull("ano_lancamento")
    )
    profits = extend(released_films, catalogue.money()).where(isnotnull("lucro_usd"))
    trailing_5y_window = (
        Window.partitionBy("nome_produtora")
        .orderBy("ano_lancamento")
        .rangeBetween(-4, 0)
    )
    yearly_profits = (
        skew_aware_join(catalogue.companies(), profits, FILM_KEY)
        .groupBy("nome_produtora", "ano_lancamento")
        .agg(count("*").alias("films"), total("lucro_usd").alias("lucro_usd"))
        .withColumn(
            "trailing_5y_usd",
            F.sum("lucro_usd").over(trailing_5y_window).try_cast(MONEY_TOTAL),
        )
    )
    ranked = rank_descending(
        yearly_profits, ["ano_lancamento"], "lucro_usd", ["nome_produtora"], "year_rank"
    )
    return ranked.withColumn("year_rank", col("year_rank").cast("int"))


def coproduction_profit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's profit on released films, both attributed in full and split equally among co-producers.

    The full amounts count a co-production once per company. The shares sum to the films' total profit,
    apart from rounding to cents.
    """
    catalogue = open_catalogue(spark, data_dir)
    released_films = catalogue.films().where(col("status_filme") == RELEASED)
    profits = extend(released_films, catalogue.money()).where(isnotnull("lucro_usd"))
    company_films = materialize(
        skew_aware_join(catalogue.companies(), profits, FILM_KEY).select(
            FILM_KEY, "nome_produtora", "lucro_usd"
        )
    )
    producer_counts = company_films.groupBy(FILM_KEY).agg(count("*").alias("producers"))
    return (
        skew_aware_join(company_films, producer_counts, FILM_KEY)
        .groupBy("nome_produtora")
        .agg(
            count("*").alias("films"),
            count_if(col("producers") > 1).alias("coproductions"),
            total("lucro_usd").alias("full_profit_usd"),
            total(F.round(col("lucro_usd") / col("producers"), 2)).alias(
                "shared_profit_usd"
            ),
        )
    )
