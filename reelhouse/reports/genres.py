"""Reports by genre. One genre can hold a third of the films, so no report sorts a whole genre in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    grouping,
    isnotnull,
    lit,
    posexplode,
)

from reelhouse.functions.money import total
from reelhouse.functions.numbers import correlation
from reelhouse.functions.text import first_matching_label
from reelhouse.gold.catalogue import FILM_KEY, extend, open_catalogue, review_scores
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.survivors import top_per_group
from reelhouse.silver.layer import open_silver
from reelhouse.sources.scratch import materialize


def genre_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, financials and ratings by genre and year, with subtotals that never double-count.

    Each film is exploded into one row per genre for the genre-level grains, plus one row for the other grains.
    """
    catalogue = open_catalogue(spark, data_dir)
    films = extend(
        catalogue.films(),
        catalogue.money(),
        catalogue.audience(),
        catalogue.genre_lists(),
    )
    null_genre = array(lit(None).cast("string"))
    genre_keys = concat(null_genre, coalesce("genres", null_genre))
    exploded_films = films.select(
        "*", posexplode(genre_keys).alias("no", "nome_genero")
    )
    is_per_genre = col("per_genre")
    is_per_year = grouping("ano_lancamento") == 0
    grain = first_matching_label(
        {
            "genre_year": is_per_genre & is_per_year,
            "genre": is_per_genre,
            "year": is_per_year,
            "total": lit(True),
        }
    )
    group_keys = ["per_genre", "nome_genero", "ano_lancamento"]
    measures = {
        "films": F.count("*"),
        "receita_usd": total("receita_usd"),
        "lucro_usd": total("lucro_usd"),
        "mean_rating": avg("nota_media_imdb"),
    }
    return (
        exploded_films.withColumn("per_genre", col("no") > 0)
        .groupingSets([group_keys, group_keys[:2]], *group_keys)
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "nome_genero", "ano_lancamento", *measures)
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the highest-grossing films per genre and year, including ties, with their share of the group's revenue."""
    catalogue = open_catalogue(spark, data_dir)
    revenue = col("receita_usd")
    group_keys = ["nome_genero", "ano_lancamento"]
    films_with_revenue = extend(catalogue.films(), catalogue.money()).where(
        isnotnull("ano_lancamento") & (revenue > 0)
    )
    genre_films = materialize(
        films_with_revenue.join(catalogue.genres(), FILM_KEY).select(
            *group_keys, "id_filme", "titulo", revenue
        )
    )
    top_films = top_per_group(
        genre_films,
        group_keys,
        [revenue.desc()],
        count,
        "posicao_ranking",
        keep_ties=True,
    )
    totals = genre_films.groupBy(*group_keys).agg(
        F.sum(revenue).cast("double").alias("group_revenue")
    )
    share = (revenue.cast("double") / col("group_revenue")).alias("revenue_share")
    return skew_aware_join(top_films, totals, group_keys).select(
        *group_keys, "id_filme", "titulo", "posicao_ranking", revenue, share
    )


def rating_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user ratings with TMDB and IMDb per genre, by mean and correlation. Films are weighted equally."""
    catalogue = open_catalogue(spark, data_dir)
    scores = review_scores(open_silver(spark, data_dir))
    films = extend(catalogue.film_ids(), catalogue.audience()).join(scores, "id_filme")
    rated_films = films.select(
        FILM_KEY,
        col("mean_rating").cast("double").alias("users"),
        col("nota_media_tmdb").alias("tmdb"),
        col("nota_media_imdb").alias("imdb"),
    ).dropna()
    return (
        rated_films.join(catalogue.genres(), FILM_KEY)
        .groupBy("nome_genero")
        .agg(
            F.count("*").alias("films"),
            avg("users").alias("mean_user"),
            avg("tmdb").alias("mean_tmdb"),
            avg("imdb").alias("mean_imdb"),
            correlation("users", "tmdb").alias("corr_user_tmdb"),
            correlation("users", "imdb").alias("corr_user_imdb"),
        )
    )
