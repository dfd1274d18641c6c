"""Engagement metrics: type casting, range validation and column shift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, trim, when

from reelhouse.bronze.tables import LOADED_AT, RAW_DDL, Bronze, film_id
from reelhouse.functions.numbers import (
    normalise_decimal_separator,
    integer,
    number,
    within,
)
from reelhouse.functions.text import first_matching_label
from reelhouse.operators.survivors import keep_latest
from reelhouse.session import built_once
from reelhouse.silver.tables import ENGAGEMENT
from reelhouse.sources.lakehouse import Lakehouse, Table

RATING_SCALE = (0, 10)
AUDIENCE_COLUMNS = (
    "popularidade",
    "nota_media_tmdb",
    "qtd_votos_tmdb",
    "nota_media_imdb",
    "qtd_votos_imdb",
)

# A popularity that looks like a year (1800 to 2099) is rejected if the vote count is below MIN_CREDIBLE_VOTES.
YEAR_PATTERN = r"\A(?:18|19|20)\d\d\z"
MIN_CREDIBLE_VOTES = 30

SHIFTED_METRICS = Table(
    "quarantine", "shifted_metrics", f"{RAW_DDL['movies_metrics']}, reason string"
)


@built_once
def shift_sign() -> Column:
    """Return the label of the first column shift rule that a raw record matches, or null if none does."""
    letter_pattern = "[A-Za-z]"
    return first_matching_label(
        {
            "text_in_popularity": col("popularity").rlike(letter_pattern),
            "text_in_rating": col("average_rating").rlike(letter_pattern),
            "text_in_votes": col("num_votes").rlike(letter_pattern),
            "year_as_popularity": trim("popularity").rlike(YEAR_PATTERN)
            & (integer("vote_count") < MIN_CREDIBLE_VOTES),
        }
    )


def parse_valid_popularity() -> Column:
    """Parse a raw record's popularity; null if it is unparseable, negative or in a row with shifted columns."""
    return when(
        shift_sign().isNull(),
        within(number(normalise_decimal_separator("popularity")), 0),
    ).alias("popularidade")


def parse_site_rating(column: Column | str) -> Column:
    """Parse a site's mean rating, accepting a decimal point or comma; null if it is outside ``RATING_SCALE``."""
    return within(number(normalise_decimal_separator(column)), *RATING_SCALE)


def votes(column: Column | str) -> Column:
    """Parse a vote count; null if it is negative or not formatted as an integer."""
    return within(integer(column), 0)


@built_once
def cleaned_reading() -> tuple[Column | str, ...]:
    """Return the column expressions that convert a raw metrics record to the Silver schema."""
    return (
        film_id(),
        parse_valid_popularity(),
        parse_site_rating("vote_average").alias("nota_media_tmdb"),
        votes("vote_count").alias("qtd_votos_tmdb"),
        parse_site_rating("average_rating").alias("nota_media_imdb"),
        votes("num_votes").alias("qtd_votos_imdb"),
        LOADED_AT,
    )


def engagement(raw: DataFrame) -> DataFrame:
    """Return the cleaned latest record for each raw id. Invalid values are never filled from older records."""
    return keep_latest(raw, ["id"], LOADED_AT).select(*cleaned_reading())


def silver_engagement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the latest engagement metrics for each catalogue id."""
    return Lakehouse(spark, lake_dir).replace(
        ENGAGEMENT, engagement(Bronze.open(spark, data_dir)["movies_metrics"])
    )


def column_shift_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the raw records with shifted columns, with the reason each was flagged."""
    metrics_with_reason = Bronze.open(spark, data_dir)["movies_metrics"].withColumn(
        "reason", shift_sign()
    )
    return Lakehouse(spark, lake_dir).replace(
        SHIFTED_METRICS, metrics_with_reason.where(isnotnull("reason"))
    )
