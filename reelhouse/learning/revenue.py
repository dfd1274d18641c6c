"""Estimate missing revenue for released films."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, log

from reelhouse.gold.catalogue import extend, open_catalogue
from reelhouse.learning.features import clamp, is_holdout_film
from reelhouse.silver.credits import KNOWN_GENRES
from reelhouse.silver.engagement import AUDIENCE_COLUMNS
from reelhouse.silver.movies import RELEASED
from reelhouse.sources.scratch import materialize

# Natural logs of one cent and of the maximum value of the money type.
LOG_REVENUE_RANGE = (-4.6, 36.8)


def add_revenue_features(films: DataFrame) -> DataFrame:
    """Add a ``features`` vector of log-transformed metrics, missing-value indicators and multi-hot encoded genres.

    Audience features are repeated as interaction terms for films with no budget, where they
    need different weights to compensate for the missing predictor.
    """

    def build_numeric_features(name: str) -> list[str]:
        return [f"coalesce(log1p({name}), 0)", f"double({name} IS NULL)"]

    audience_exprs = [
        expr for name in AUDIENCE_COLUMNS for expr in build_numeric_features(name)
    ]
    feature_exprs = [
        *build_numeric_features("orcamento_usd"),
        *audience_exprs,
        *(f"if(orcamento_usd IS NULL, {expr}, 0)" for expr in audience_exprs),
        *(
            f"double(array_contains(genres, '{genre}') IS TRUE)"
            for genre in KNOWN_GENRES
        ),
    ]
    feature_names = [f"term_{i}" for i in range(len(feature_exprs))]
    features_df = films.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(feature_exprs, feature_names))
    )
    return (
        VectorAssembler(inputCols=feature_names, outputCol="features")
        .transform(features_df)
        .drop(*feature_names)
    )


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every released film's revenue from its budget, audience metrics and genres.

    The model is a ridge regression in log space, because revenues span many orders of magnitude.
    """
    catalogue = open_catalogue(spark, data_dir)
    released_films = catalogue.films().where(col("status_filme") == RELEASED)
    features_df = add_revenue_features(
        extend(
            released_films,
            catalogue.money(),
            catalogue.audience(),
            catalogue.genre_lists(),
        )
    )
    films = materialize(
        features_df.select("id_filme", is_holdout_film(), "receita_usd", "features")
    )

    train_df = films.where(~col("held_out") & (col("receita_usd") > 0)).withColumn(
        "label", log("receita_usd")
    )
    if train_df.isEmpty():
        return films.drop("features").withColumn(
            "estimated_usd", lit(None).cast("double")
        )
    predictions = (
        LinearRegression(regParam=0.05, solver="normal").fit(train_df).transform(films)
    )
    estimated_revenue = exp(clamp("prediction", *LOG_REVENUE_RANGE))
    return predictions.select(
        "id_filme", "held_out", "receita_usd", estimated_revenue.alias("estimated_usd")
    )
