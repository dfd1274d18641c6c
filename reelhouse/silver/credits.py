"""Genres, people and companies, extracted from the delimited list columns of every load."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from reelhouse.bronze.tables import LOADED_AT, Bronze, film_id
from reelhouse.functions.text import (
    capitalise_words,
    first_matching_label,
    is_placeholder,
    split_delimited_list,
)
from reelhouse.session import built_once
from reelhouse.silver.tables import CREDITS, GENRES
from reelhouse.sources.lakehouse import Lakehouse

# Allowed genres. Source values must match these spellings exactly.
KNOWN_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science Fiction",
    "TV Movie",
    "Thriller",
    "War",
    "Western",
)

# Credit roles and the source list column for each.
ACTOR = "Ator"
DIRECTOR = "Diretor"
WRITER = "Roteirista"
COMPANY = "Produtora"
ROLE_COLUMNS = {
    ACTOR: "cast_names",
    DIRECTOR: "directors",
    WRITER: "writers",
    COMPANY: "production_companies",
}
PERSON_ROLES = (ACTOR, DIRECTOR, WRITER)
CREDIT_KEY = ("id_filme", "nome_entidade", "tipo_entidade")

# Values that shift into name lists from adjacent columns: numbers, image files and URLs.
NUMERIC_PATTERN = r"\A[\d. -]++\z"
IMAGE_PATTERN = r"(?i)\.(?:jpg|jpeg|png|webp)"
URL_PATTERN = r"(?i)\A(?:http|www\.)"

# Two or more capitalised words in Latin letters: such a name is already valid and normalised.
_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+"
_PLAIN_NAME = rf"\A(?!Http|N[aã]o Informado){_WORD}(?: {_WORD})++\z"


def name_rejection_reason(item: Column) -> Column:
    """Return the reason a list item is rejected as a name, or null if it is valid."""
    return first_matching_label(
        {
            "placeholder": is_placeholder(item),
            "numeric": item.rlike(NUMERIC_PATTERN),
            "image": item.contains(".") & item.rlike(IMAGE_PATTERN),
            "link": item.rlike(URL_PATTERN),
            "too_short": length(item) < 2,
        }
    )


def genre_rejection_reason(item: Column) -> Column:
    """Return the reason a list item is rejected as a genre, or null if it is valid."""
    return first_matching_label(
        {
            "placeholder": is_placeholder(item),
            "unknown_genre": ~item.isin(*KNOWN_GENRES),
        }
    )


def explode_list_columns(
    raw: DataFrame, columns_by_label: Mapping[str, str]
) -> DataFrame:
    """Explode several list columns in one scan into a row per non-empty ``item``, with its column's ``label``."""
    labelled_lists = [
        struct(lit(label).alias("label"), col(name).alias("list"))
        for label, name in columns_by_label.items()
    ]
    return (
        raw.select(film_id(), LOADED_AT, array(labelled_lists).alias("lists"))
        .select("id_filme", LOADED_AT, inline("lists"))
        .select(
            "id_filme",
            LOADED_AT,
            "label",
            explode(split_delimited_list("list")).alias("item"),
        )
        .withColumn("item", trim("item"))
        .where(col("item") != "")
    )


def genres(raw: DataFrame) -> DataFrame:
    """Return one row per film id and known genre across all loads."""
    valid_genres = explode_list_columns(raw, {"genre": "genres"}).where(
        col("item").isin(*KNOWN_GENRES)
    )
    return valid_genres.groupBy("id_filme", col("item").alias("nome_genero")).agg(
        F.max(LOADED_AT).alias(LOADED_AT)
    )


@built_once
def _explode_valid_name() -> Column:
    """Return a generator column that emits the capitalised name for a valid ``item`` and no row for an invalid one.

    Most items are already well-formed names, so one regex match lets them skip validation and case conversion.
    With a separate filter, the optimizer would repeat that match.
    """
    item = col("item")
    name_array = when(item.rlike(_PLAIN_NAME), array(item)).when(
        name_rejection_reason(item).isNull(), array(capitalise_words(item))
    )
    return explode(name_array).alias("nome_entidade")


def extract_credited_names(
    raw: DataFrame, roles: Iterable[str] = ROLE_COLUMNS
) -> DataFrame:
    """Extract and capitalise every valid name in the given roles, including duplicates."""
    items = explode_list_columns(raw, {role: ROLE_COLUMNS[role] for role in roles})
    return items.select(
        "id_filme",
        _explode_valid_name(),
        col("label").alias("tipo_entidade"),
        LOADED_AT,
    )


def credits(raw: DataFrame, roles: Iterable[str] = ROLE_COLUMNS) -> DataFrame:
    """Return one row per film id, name and role, with its latest load timestamp.

    All rows of all loads are used: a long cast list continues in a second row, so keeping one row per
    film would lose names.
    """
    return deduplicate_credits(extract_credited_names(raw, roles))


def deduplicate_credits(names: DataFrame) -> DataFrame:
    """Deduplicate the output of ``extract_credited_names`` by credit key, keeping the latest load timestamp."""
    return names.groupBy(*CREDIT_KEY).agg(F.max(LOADED_AT).alias(LOADED_AT))


def silver_genres(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return one row per film id and known genre."""
    return Lakehouse(spark, lake_dir).replace(
        GENRES, genres(Bronze.open(spark, data_dir)["credits_and_tags"])
    )


def silver_people_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the cleaned names of actors, directors, writers and companies by film id."""
    return Lakehouse(spark, lake_dir).replace(
        CREDITS, credits(Bronze.open(spark, data_dir)["credits_and_tags"])
    )


def rejected_credit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items rejected by genre and name validation, with the reason and occurrence count."""
    columns = ["genres", *ROLE_COLUMNS.values()]
    items = explode_list_columns(
        Bronze.open(spark, data_dir)["credits_and_tags"], dict(zip(columns, columns))
    )
    item = col("item")
    items_with_reason = items.withColumn(
        "reason",
        when(col("label") == "genres", genre_rejection_reason(item)).otherwise(
            name_rejection_reason(item)
        ),
    )
    rejected = items_with_reason.where(isnotnull("reason")).groupBy(
        col("label").alias("column_name"), "item", "reason"
    )
    return rejected.agg(count("*").alias("occurrences"))
