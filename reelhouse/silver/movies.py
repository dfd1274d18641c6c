"""Deduplicate repeated loads and catalogue entries into one cleaned row per film."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    year,
)

from reelhouse.bronze.tables import LOADED_AT, Bronze
from reelhouse.functions.dates import parse_date_with_fallbacks, parse_date_strict
from reelhouse.functions.numbers import whole_value
from reelhouse.functions.text import (
    clean_text,
    first_matching_label,
    repair_prose,
    translate_label,
)
from reelhouse.operators.survivors import keep_latest
from reelhouse.session import built_once
from reelhouse.silver.tables import MOVIES
from reelhouse.sources.lakehouse import Lakehouse

# Release date formats in priority order. Day-first takes precedence over month-first.
RELEASE_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "MM-dd-yyyy",
)

# Portuguese labels for the production statuses, followed by the fallback for unrecognised values.
STATUS_LABELS = {
    "RELEASED": "Lançado",
    "POST PRODUCTION": "Pós-Produção",
    "IN PRODUCTION": "Em Produção",
    "PLANNED": "Planejado",
    "RUMORED": "Rumores",
    "CANCELED": "Cancelado",
}
UNKNOWN_STATUS = "Não Informado"
RELEASED = STATUS_LABELS["RELEASED"]


def status_label(status: Column | str) -> Column:
    """Normalize a production status and map it to its Portuguese label."""
    return translate_label(status, STATUS_LABELS, UNKNOWN_STATUS)


def known_status_label(status: Column | str) -> Column:
    """Like ``status_label``, but return null for an unrecognised status."""
    return nullif(status_label(status), lit(UNKNOWN_STATUS))


def release_date(text: Column | str) -> Column:
    """Parse a release date using the first matching format in ``RELEASE_DATE_FORMATS``."""
    return parse_date_with_fallbacks(text, RELEASE_DATE_FORMATS)


def running_minutes(text: Column | str) -> Column:
    """Parse a runtime as an integer number of minutes."""
    return whole_value(text, "int")


@built_once
def work_key() -> Column:
    """Return the deduplication key for a film: its cleaned ``tconst``, falling back to the raw ID."""
    return coalesce(clean_text("tconst"), "id").alias("work_key")


# Maps each raw column to its Silver column name and cleaning function.
_CLEANING_RULES: dict[str, tuple[str, Callable[[str], Column]]] = {
    "id": ("id_filme", whole_value),
    "title": ("titulo", clean_text),
    "original_title": ("titulo_original", clean_text),
    "release_date": ("data_lancamento", release_date),
    "runtime": ("duracao_minutos", running_minutes),
    "original_language": ("idioma_original", clean_text),
    "status": ("status_filme", status_label),
    "overview": ("sinopse", repair_prose),
    "tagline": ("frase_divulgacao", clean_text),
}


@built_once
def _clean_column(raw_column: str) -> Column:
    silver_column, clean_fn = _CLEANING_RULES[raw_column]
    return clean_fn(raw_column).alias(silver_column)


def deduplicate_works(raw: DataFrame) -> DataFrame:
    """Add ``work_key`` and keep the latest raw row per key, breaking ties by ascending values in column order."""
    return keep_latest(raw.select(work_key(), "*"), ["work_key"], LOADED_AT)


def clean_entries(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the cleaned Silver columns for the raw columns present in ``df``."""
    raw_columns = df.columns
    cleaned_df = df.select(
        *keep,
        *(_clean_column(column) for column in _CLEANING_RULES if column in raw_columns),
        LOADED_AT,
    )
    return (
        cleaned_df.withColumn("ano_lancamento", year("data_lancamento"))
        if "release_date" in raw_columns
        else cleaned_df
    )


def movie_info(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per film. Deduplication runs first, so only a fraction of the history needs cleaning."""
    return clean_entries(deduplicate_works(raw))


def silver_movie_info(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return one cleaned, typed row per film."""
    return Lakehouse(spark, lake_dir).replace(
        MOVIES, movie_info(Bronze.open(spark, data_dir)["movies_info"])
    )


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct release date string is parsed, and whether another format gives a different date."""
    raw = Bronze.open(spark, data_dir)["movies_info"]
    counts_df = (
        raw.where(isnotnull("release_date"))
        .groupBy("release_date")
        .agg(count("*").alias("row_count"))
    )
    parsed_df = counts_df.withColumn(
        "dates",
        array([parse_date_strict("release_date", fmt) for fmt in RELEASE_DATE_FORMATS]),
    )
    date_by_format = {
        fmt: col("dates")[i] for i, fmt in enumerate(RELEASE_DATE_FORMATS)
    }
    parsed_date = coalesce(*date_by_format.values())
    return parsed_df.select(
        "release_date",
        parsed_date.alias("data_lancamento"),
        year(parsed_date).alias("ano_lancamento"),
        first_matching_label(
            {fmt: date.isNotNull() for fmt, date in date_by_format.items()}
        ).alias("matched_format"),
        (~array_min("dates").eqNullSafe(array_max("dates"))).alias("ambiguous"),
        "row_count",
    )


def translate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label and row count for each distinct raw production status."""
    counts_df = (
        Bronze.open(spark, data_dir)["movies_info"]
        .groupBy("status")
        .agg(count("*").alias("row_count"))
    )
    return counts_df.select(
        "status", status_label("status").alias("status_filme"), "row_count"
    )


def clean_synopses(
    spark: SparkSession, data_dir: str, keep_closing_numbers: bool = False
) -> DataFrame:
    """Clean the synopsis of every raw catalogue row."""
    raw = Bronze.open(spark, data_dir)["movies_info"]
    return raw.select(
        "id", LOADED_AT, repair_prose("overview", keep_closing_numbers).alias("sinopse")
    )
