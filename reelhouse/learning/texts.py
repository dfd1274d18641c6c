"""Text models: genre classification from synopses and rating prediction from review comments."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
)

from reelhouse.bronze.tables import LOADED_AT
from reelhouse.functions.text import words
from reelhouse.gold.catalogue import extend, open_catalogue
from reelhouse.learning.features import clamp, is_holdout_film
from reelhouse.operators.joins import skew_aware_join
from reelhouse.silver.credits import KNOWN_GENRES
from reelhouse.silver.engagement import RATING_SCALE
from reelhouse.silver.layer import open_silver
from reelhouse.silver.reviews import NO_COMMENT
from reelhouse.sources.scratch import materialize

NUM_COMMENT_FEATURES = 2**16


def suggest_genre_from_synopsis(
    spark: SparkSession, data_dir: str, smoothing: float = 8.0
) -> DataFrame:
    """Suggest a genre for every film with a synopsis, using naive Bayes over the synopsis words.

    The model is a DataFrame with one row per word that is joined to the films, so the vocabulary does not
    have to fit on one machine. Each film's weight is split evenly across its genres. Each word gets
    ``smoothing`` pseudo-counts distributed by the genre priors, which limits the influence of rare words.
    """
    catalogue = open_catalogue(spark, data_dir)
    films_with_synopsis = extend(
        catalogue.films(synopsis=True).where(isnotnull("sinopse")),
        catalogue.genre_lists(),
    )
    films = materialize(
        films_with_synopsis.select(
            "id_filme",
            is_holdout_film(),
            coalesce("genres", array()).alias("genres"),
            array_distinct(words("sinopse")).alias("words"),
        )
    )
    train_df = films.where(~col("held_out")).select(
        "words", "genres", explode("genres").alias("genre")
    )
    train_df = train_df.withColumn("vote", 1 / size("genres"))
    totals = dict(train_df.groupBy("genre").sum("vote").collect())
    priors = {
        genre: totals[genre] / sum(totals.values())
        for genre in KNOWN_GENRES
        if genre in totals
    }
    if not priors:
        return films.drop("words").withColumn(
            "suggested_genre", lit(None).cast("string")
        )

    # Scale log weights by 1e6 to integers so identical synopses score the same regardless of summation order.
    log_weights = [
        expr(
            f"bigint(1e6 * ln(1 + sum(if(genre = '{genre}', vote, 0)) / {smoothing * prior}D)) AS `{genre}`"
        )
        for genre, prior in priors.items()
    ]
    model = (
        train_df.select(explode("words").alias("word"), "genre", "vote")
        .groupBy("word")
        .agg(*log_weights)
    )
    scores = [
        expr(
            f"struct(coalesce(sum(`{genre}`), 0) + bigint(1e6 * ln({prior}D)), '{genre}' AS genre)"
        )
        for genre, prior in priors.items()
    ]
    return (
        skew_aware_join(
            films.withColumn("word", explode_outer("words")),
            materialize(model),
            "word",
            "left",
        )
        .groupBy("id_filme", "held_out", "genres")
        .agg(array_max(array(scores))["genre"].alias("suggested_genre"))
    )


def with_term_frequencies(df: DataFrame, text_col: str) -> DataFrame:
    """Add a sparse ``features`` vector with the L1-normalised term frequencies of ``text_col``.

    Counts are normalised so that a longer comment does not read as a more positive one.
    Feature hashing bounds the model size without truncating the vocabulary.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_COMMENT_FEATURES
    )
    counts_df = hashing_tf.transform(df.withColumn("words", words(text_col)))
    return (
        Normalizer(inputCol="counts", outputCol="features", p=1)
        .transform(counts_df)
        .drop("words", "counts")
    )


def estimate_rating_from_comment(
    spark: SparkSession, data_dir: str, iterations: int = 15
) -> DataFrame:
    """Estimate each commented review's rating from its comment alone, using ridge regression on term frequencies."""
    reviews = open_silver(spark, data_dir).reviews(distinct=False).drop(LOADED_AT)
    comments_df = reviews.where(
        isnotnull("id_filme") & (col("comentario_usuario") != NO_COMMENT)
    ).distinct()
    features_df = materialize(
        with_term_frequencies(
            comments_df.select("*", is_holdout_film()), "comentario_usuario"
        )
    )

    train_df = features_df.where(~col("held_out") & isnotnull("nota_usuario"))
    if train_df.isEmpty():
        return features_df.drop("features").withColumn(
            "estimated_rating", lit(None).cast("double")
        )
    regression = LinearRegression(
        labelCol="nota_usuario",
        regParam=0.02,
        maxIter=iterations,
        tol=1e-4,
        solver="l-bfgs",
    )
    predictions = regression.fit(train_df).transform(features_df)
    return predictions.withColumn(
        "estimated_rating", clamp("prediction", *RATING_SCALE)
    ).drop("features", "prediction")
