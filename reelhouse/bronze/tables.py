"""Bronze table definitions, with readers for a lakehouse or a directory of exported history."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, timestamp_seconds, unix_date

from reelhouse.functions.dates import SECONDS_PER_DAY, to_utc_date
from reelhouse.functions.numbers import whole_value
from reelhouse.operators.joins import union_by_name
from reelhouse.session import built_once
from reelhouse.sources.files import Location
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.sources.landing import CORRUPT_RECORD_COLUMN

LOADED_AT = "ingestion_datetime"

# The five catalogue sources with their columns in header order. All columns are strings.
CATALOGUE_COLUMNS = {
    "movies_info": (
        "id",
        "tconst",
        "title",
        "original_title",
        "release_date",
        "runtime",
        "original_language",
        "status",
        "overview",
        "tagline",
    ),
    "movies_financials": ("id", "budget", "revenue"),
    "movies_metrics": (
        "id",
        "popularity",
        "vote_average",
        "vote_count",
        "average_rating",
        "num_votes",
    ),
    "credits_and_tags": (
        "id",
        "genres",
        "cast_names",
        "directors",
        "writers",
        "production_companies",
    ),
    "movies_reviews": ("id", "nome", "nota", "comentario"),
}
QUOTES = "dollar_quotes"


def source_columns_ddl(source: str) -> str:
    """Return the DDL for a catalogue source's columns, excluding ingestion metadata."""
    return ", ".join(f"{column} string" for column in CATALOGUE_COLUMNS[source])


RAW_DDL = {
    source: f"{source_columns_ddl(source)}, {LOADED_AT} timestamp"
    for source in CATALOGUE_COLUMNS
}
RAW_DDL[QUOTES] = (
    f"cotacao_compra double, data_hora_cotacao string, {LOADED_AT} timestamp"
)

# Stored rows also have lineage columns that identify their source file or API response.
_LINEAGE_DDL = (
    f"file string, {CORRUPT_RECORD_COLUMN} string, drop string, rows_before bigint"
)
BRONZE_TABLES = {
    source: Table(
        "bronze", source, f"{RAW_DDL[source]}, {_LINEAGE_DDL}", ("drop", "rows_before")
    )
    for source in CATALOGUE_COLUMNS
}
BRONZE_TABLES[QUOTES] = Table(
    "bronze", QUOTES, f"{RAW_DDL[QUOTES]}, response_id bigint"
)
LINEAGE_COLUMNS = ("file", CORRUPT_RECORD_COLUMN, "drop", "rows_before", "response_id")

_HISTORY_POINTER = "bronze/_history"
_RETRACTIONS = "bronze/_retractions"


@built_once
def film_id() -> Column:
    """Parse the raw ``id`` column into a numeric ``id_filme``, or null if it is invalid."""
    return whole_value("id").alias("id_filme")


def get_latest_load_days(raw_df: DataFrame, num_days: int = 1) -> list[Column]:
    """Return the UTC start-of-day timestamps of the latest ``num_days`` load days, in descending order.

    The values are literals, which allows predicate pushdown. If there are too few load days, the list is
    padded with the oldest one, so the extra intervals are empty.
    """
    days_df = raw_df.select(unix_date(to_utc_date(LOADED_AT)).alias("day")).distinct()
    epoch_days = [row.day for row in days_df.orderBy(desc("day")).take(num_days)] or [0]
    epoch_days += epoch_days[-1:] * (num_days - len(epoch_days))
    return [timestamp_seconds(lit(day * SECONDS_PER_DAY)) for day in epoch_days]


def get_history_dir(lake: Lakehouse) -> str:
    """Return the registered Bronze history directory, or an empty string if there is none."""
    pointer = lake.root / _HISTORY_POINTER
    return pointer.read_text() if pointer.exists() else ""


def register_history(lake: Lakehouse, history_dir: str) -> None:
    """Register a directory of ``<table>.parquet`` exports as the initial Bronze history, without copying it."""
    registered_uri = get_history_dir(lake)
    requested_uri = Location(lake.spark, history_dir).absolute_uri()
    if not registered_uri:
        lake.create_layer("bronze")
        (lake.root / _HISTORY_POINTER).write_text(requested_uri)
    elif registered_uri != requested_uri:
        raise ValueError(
            f"this lakehouse already continues the history in {registered_uri}"
        )


def record_retraction(lake: Lakehouse, first_micros: int, last_micros: int) -> None:
    """Retract a time range of loads from all six tables. The marker file is empty, so the write is atomic."""
    (lake.root / _RETRACTIONS / f"{first_micros}_{last_micros}").write_text()


def not_retracted_predicate(lake: Lakehouse) -> str:
    """Return a SQL predicate that excludes rows from retracted loads."""
    ranges = re.findall(
        r"(-?\d+)_(-?\d+)", " ".join((lake.root / _RETRACTIONS).entries())
    )
    predicates = (
        f"{LOADED_AT} NOT BETWEEN timestamp_micros({lo}) AND timestamp_micros({hi})"
        for lo, hi in ranges
    )
    return " AND ".join(predicates) or "true"


def _read_exported_table(
    spark: SparkSession, folder: str, as_declared: bool, name: str
) -> DataFrame:
    reader = spark.read.schema(RAW_DDL[name]) if as_declared else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class Bronze:
    """Reader for the six raw tables, accessed by name: ``bronze["movies_info"]``."""

    read: Callable[[str], DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def where(self, condition: Column) -> Bronze:
        """Return a Bronze reader that applies a filter, such as a load time cutoff, to every table."""
        return Bronze(lambda name: self[name].where(condition))

    def load_times(self) -> DataFrame:
        """Return the load time of every row across all six tables."""
        return union_by_name(self[name].select(LOADED_AT) for name in BRONZE_TABLES)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_declared: bool = True
    ) -> Bronze:
        """Open a lakehouse root, or a directory with one ``<table>.parquet`` per table.

        Exports are read with the declared schema if ``as_declared`` is true; otherwise the schema is inferred.
        """
        lake = Lakehouse(spark, data_dir)
        if lake.has_layer("bronze"):
            return cls.of(lake, as_declared)
        return cls(partial(_read_exported_table, spark, data_dir, as_declared))

    @classmethod
    def of(cls, lake: Lakehouse, as_declared: bool = True) -> Bronze:
        """Return a batch reader over the registered history and appended loads, excluding retracted loads."""
        history_dir = get_history_dir(lake)

        def read_table(name: str) -> DataFrame:
            appended_df = lake.read_or_empty(BRONZE_TABLES[name]).drop(*LINEAGE_COLUMNS)
            if not history_dir:
                return appended_df
            history_df = _read_exported_table(
                lake.spark, history_dir, as_declared, name
            )
            return history_df.unionByName(appended_df, allowMissingColumns=True)

        return cls(read_table).where(expr(not_retracted_predicate(lake)))

    @classmethod
    def stream(cls, lake: Lakehouse, bytes_per_batch: int = 64 * 2**30) -> Bronze:
        """Return a streaming reader over the registered history and each new load as it is appended.

        Stored loads are immutable, so each file is processed exactly once.
        """
        history_dir = get_history_dir(lake)

        def stream_files(name: str, path: str, file_format: str) -> DataFrame:
            reader = lake.spark.readStream.options(
                recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
            )
            return reader.load(path, file_format, RAW_DDL[name])

        def read_table(name: str) -> DataFrame:
            appended_df = stream_files(
                name, lake.location(BRONZE_TABLES[name]).make_folder().uri, lake.format
            )
            if not history_dir:
                return appended_df
            # The streaming file source accepts a single file only if the path is a glob pattern.
            return stream_files(
                name, f"{history_dir}/{{{name}.parquet}}", "parquet"
            ).unionByName(appended_df)

        return cls(read_table).where(expr(not_retracted_predicate(lake)))
