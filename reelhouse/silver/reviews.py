"""Clean and deduplicate user reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trim

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, LOADED_AT, Bronze, film_id
from reelhouse.functions.numbers import number, within
from reelhouse.functions.text import fingerprint, trim_or_default
from reelhouse.silver.engagement import RATING_SCALE
from reelhouse.silver.tables import REVIEWS
from reelhouse.sources.lakehouse import Lakehouse

# Placeholder for a missing comment.
NO_COMMENT = "Sem comentário"


def parse_user_rating(text: Column | str) -> Column:
    """Parse a user rating, returning null if out of range. Unlike site ratings, it cannot use a decimal comma."""
    return within(number(text), *RATING_SCALE)


def cleaned_rating_columns() -> list[Column]:
    """Return the cleaned film ID, user name and rating columns for a raw review."""
    return [
        film_id(),
        trim("nome").alias("nome_usuario"),
        parse_user_rating("nota").alias("nota_usuario"),
    ]


def cleaned_review_columns() -> list[Column]:
    """Return the cleaned film ID, user name, rating and comment columns for a raw review."""
    return [
        *cleaned_rating_columns(),
        trim_or_default("comentario", NO_COMMENT).alias("comentario_usuario"),
    ]


def reviews(raw: DataFrame) -> DataFrame:
    """Deduplicate raw reviews, then clean them. Shuffling on all content columns avoids skew from popular films."""
    deduplicated_df = raw.groupBy(*CATALOGUE_COLUMNS["movies_reviews"]).agg(
        F.max(LOADED_AT).alias(LOADED_AT)
    )
    return deduplicated_df.select(*cleaned_review_columns(), LOADED_AT)


def ratings(raw: DataFrame) -> DataFrame:
    """Like ``reviews``, but omit the comment and shuffle only its hash for deduplication."""
    deduplicated_df = raw.groupBy("id", "nome", "nota", fingerprint("comentario")).agg(
        F.max(LOADED_AT).alias(LOADED_AT)
    )
    return deduplicated_df.select(*cleaned_rating_columns(), LOADED_AT)


def silver_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated reviews, with ratings validated and missing comments filled in."""
    return Lakehouse(spark, lake_dir).replace(
        REVIEWS, reviews(Bronze.open(spark, data_dir)["movies_reviews"])
    )
