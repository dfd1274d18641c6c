"""Collaborative filtering: predict user ratings and recommend films that users have not reviewed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    avg,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from reelhouse.bronze.tables import LOADED_AT, Bronze
from reelhouse.functions.dates import to_utc_date
from reelhouse.gold.catalogue import open_catalogue
from reelhouse.learning.features import clamp
from reelhouse.operators.factors import factorise
from reelhouse.operators.inner_products import find_top_k_items
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.schemas import select_non_null
from reelhouse.silver.engagement import RATING_SCALE
from reelhouse.silver.layer import open_silver
from reelhouse.silver.reviews import cleaned_rating_columns
from reelhouse.sources.scratch import (
    materialize,
    materialize_all,
    release_materialized,
    replace_materialized,
)

USER, MOVIE = "nome_usuario", "id_filme"
NUM_FACTORS = 8
ALS_ITERATIONS = 8

# Pseudo-counts that shrink biases towards zero for films and users with few ratings.
FILM_DAMPING, USER_DAMPING = 1.5, 3.0
# Regularisation strength for the latent factors, scaled by the number of ratings.
REG_PARAM = 0.3


def _factor_dot_product() -> Column:
    return expr(
        "coalesce("
        + " + ".join(f"taste[{i}] * traits[{i}]" for i in range(NUM_FACTORS))
        + ", 0)"
    )


@dataclass(frozen=True)
class BiasedALSModel:
    """Biased matrix factorisation model: ``rating = mean + user_bias + film_bias + dot(taste, traits)``."""

    mean: float
    users: DataFrame
    films: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to user-film pairs. Cold-start users and films get zero bias and factors."""
        joined_df = skew_aware_join(
            skew_aware_join(pairs, self.users, USER, "left"), self.films, MOVIE, "left"
        )
        rating = (
            self.mean
            + zeroifnull("user_bias")
            + zeroifnull("film_bias")
            + _factor_dot_product()
        )
        return joined_df.select(
            *pairs.columns, clamp(rating, *RATING_SCALE).alias("predicted_rating")
        )


def fit_rating_model(ratings: DataFrame) -> BiasedALSModel | None:
    """Fit biases by aggregation, then latent factors by ALS on the residuals. Return None if there are no ratings."""
    count, mean = ratings.agg(F.count("rating"), avg("rating")).first()
    if not count:
        return None

    def compute_biases(
        df: DataFrame, key: str, bias_col: str, damping: float
    ) -> DataFrame:
        return df.groupBy(key).agg(
            (F.sum("rating") / (F.count("*") + damping)).alias(bias_col)
        )

    def init_factors(film_col: str) -> list[Column]:
        return [xxhash64(film_col, lit(i)) / 2.0**63 for i in range(NUM_FACTORS)]

    rating = col("rating")
    centred_df = ratings.select(USER, MOVIE, (rating - mean).alias("rating"))
    films = materialize(compute_biases(centred_df, MOVIE, "film_bias", FILM_DAMPING))
    film_residuals = materialize(
        skew_aware_join(centred_df, films, MOVIE).select(
            USER, MOVIE, (rating - col("film_bias")).alias("rating")
        )
    )
    users = compute_biases(film_residuals, USER, "user_bias", USER_DAMPING)
    users = materialize(users.withColumn("key", monotonically_increasing_id()))
    residuals = skew_aware_join(film_residuals, users, USER).select(
        "key", MOVIE, rating - col("user_bias")
    )
    residuals = replace_materialized(
        film_residuals, residuals.toDF("user", "item", "rating")
    )

    user_factors, film_factors = factorise(
        residuals, init_factors, ALS_ITERATIONS, REG_PARAM
    )
    model_dfs = materialize_all(
        users.join(user_factors.toDF("key", "taste"), "key").drop("key"),
        films.join(film_factors.toDF(MOVIE, "traits"), MOVIE),
    )
    release_materialized(residuals, users, films)
    return BiasedALSModel(mean, *model_dfs)


def _with_prediction(pairs: DataFrame, model: BiasedALSModel | None) -> DataFrame:
    return (
        model.predict(pairs)
        if model
        else pairs.withColumn("predicted_rating", lit(None).cast("double"))
    )


def predict_user_ratings(
    spark: SparkSession, data_dir: str, held_out_days: int = 3
) -> DataFrame:
    """Predict ratings for all rated user-film pairs, training only on those first seen before the holdout period."""
    raw_reviews = Bronze.open(spark, data_dir)["movies_reviews"]
    cutoff = raw_reviews.agg(
        date_sub(to_utc_date(F.max(LOADED_AT)), held_out_days)
    ).scalar()
    valid_ratings = select_non_null(
        raw_reviews, *cleaned_rating_columns(), LOADED_AT
    ).where(col(USER) != "")
    distinct_ratings = valid_ratings.groupBy(USER, MOVIE, "nota_usuario").agg(
        F.min(LOADED_AT).alias(LOADED_AT)
    )
    pairs = distinct_ratings.groupBy(USER, MOVIE).agg(
        F.min(LOADED_AT).alias(LOADED_AT), avg("nota_usuario").alias("rating")
    )
    pairs = materialize(
        pairs.select(
            USER, MOVIE, (to_utc_date(LOADED_AT) > cutoff).alias("held_out"), "rating"
        )
    )
    return _with_prediction(pairs, fit_rating_model(pairs.where(~col("held_out"))))


def recommend_top_unseen(
    model: BiasedALSModel | None, seen_pairs: DataFrame, films: DataFrame, count: int
) -> DataFrame:
    """Return the exact top ``count`` unseen films by model score for each user in ``seen_pairs``.

    The film bias is treated as an extra latent factor with a user weight of 1. Without a model, all films tie.
    """
    users = seen_pairs.select(USER).distinct()
    items = films.select(MOVIE)
    user_vector = film_vector = array(lit(0.0))
    if model:
        users = users.join(model.users, USER, "left")
        items = items.join(model.films, MOVIE, "left")
        zero_vector = array_repeat(lit(0.0), NUM_FACTORS)
        user_vector = array_prepend(coalesce("taste", zero_vector), 1.0)
        film_vector = array_prepend(
            coalesce("traits", zero_vector), zeroifnull("film_bias")
        )
    top_items = find_top_k_items(
        users.select(USER, user_vector).toDF("asker", "vector"),
        items.select(MOVIE, film_vector).toDF("item", "vector"),
        seen_pairs.select(USER, MOVIE).toDF("asker", "item"),
        count,
    )
    return top_items.select("asker", "place", "item").toDF(USER, "place", MOVIE)


def recommend_movies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Recommend ``count`` catalogue films that each reviewer has not reviewed, ranked by predicted rating."""
    reviews = (
        open_silver(spark, data_dir).reviews(distinct=False).where(col(USER) != "")
    )
    seen_pairs, films = materialize_all(
        reviews.groupBy(USER, MOVIE).agg(expr("avg(DISTINCT nota_usuario) AS rating")),
        open_catalogue(spark, data_dir).films().select(MOVIE, "titulo"),
    )
    model = fit_rating_model(seen_pairs.dropna())
    recommendations = materialize(recommend_top_unseen(model, seen_pairs, films, count))
    # Few distinct films are recommended, so the filtered film tables are usually small enough to broadcast.
    films = materialize(
        films.join(recommendations.select(MOVIE).distinct(), MOVIE, "semi")
    )
    model = model and replace(
        model, films=materialize(model.films.join(films, MOVIE, "semi"))
    )
    enriched_df = skew_aware_join(
        _with_prediction(recommendations, model), films, MOVIE
    )
    return enriched_df.select(USER, "place", MOVIE, "titulo", "predicted_rating")
