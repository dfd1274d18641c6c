"""Incremental catalogue processing: upserts into the film table, and production status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, isnull, lag, lead, row_number

from reelhouse.bronze.tables import (
    CATALOGUE_COLUMNS,
    LOADED_AT,
    Bronze,
    film_id,
    get_latest_load_days,
)
from reelhouse.operators.schemas import select_non_null
from reelhouse.silver.movies import clean_entries, known_status_label, deduplicate_works
from reelhouse.silver.tables import MOVIES
from reelhouse.sources.keyed_table import MergeOnReadTable
from reelhouse.sources.lakehouse import Lakehouse, Table

# Cleaning discards the tie-breakers between rows of the same load, so ``delivered`` keeps each row's raw values.
CURRENT_MOVIES = Table(
    "silver",
    "current_movies",
    f"work_key string, {MOVIES.ddl}, delivered array<string>",
)


def merge_loads(lake: Lakehouse, *batches: DataFrame) -> DataFrame:
    """Upsert batches of raw catalogue rows into the stored film table sequentially, and return the table.

    A stored row is replaced only by one that a full rebuild would prefer, so late or replayed batches are safe.
    """
    table = MergeOnReadTable(
        lake, CURRENT_MOVIES, ["work_key"], [desc(LOADED_AT), "delivered"]
    )
    raw_values = array(*CATALOGUE_COLUMNS["movies_info"]).alias("delivered")
    for batch in batches:
        table.merge(
            clean_entries(deduplicate_works(batch), keep=["work_key", raw_values])
        )
    return table.read().drop("delivered")


def merge_movie_info(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the film table by upserting older loads, the latest day, the previous day (late), then the latest again."""
    raw = Bronze.open(spark, data_dir)["movies_info"]
    latest_day, previous_day = get_latest_load_days(raw, 2)
    loaded_at = col(LOADED_AT)
    latest_batch = raw.where(loaded_at >= latest_day)
    delayed_batch = raw.where((loaded_at >= previous_day) & (loaded_at < latest_day))
    return merge_loads(
        Lakehouse(spark, lake_dir),
        raw.where(loaded_at < previous_day),
        latest_batch,
        delayed_batch,
        latest_batch,
    )


def movie_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 validity periods for each film's production status from the load history.

    Rows are first aggregated to one per film and load, which bounds each window partition by the number of loads.
    """
    raw = Bronze.open(spark, data_dir)["movies_info"]
    statuses = select_non_null(
        raw, film_id(), known_status_label("status").alias("status_filme"), LOADED_AT
    )
    status_per_load = statuses.groupBy("id_filme", LOADED_AT).agg(
        F.min("status_filme").alias("status_filme")
    )
    film_window = Window.partitionBy("id_filme").orderBy(LOADED_AT)
    status_changed = ~col("status_filme").eqNullSafe(
        lag("status_filme").over(film_window)
    )
    periods = (
        status_per_load.withColumn("changed", status_changed)
        .where("changed")
        .select(
            "id_filme",
            row_number().over(film_window).alias("period_no"),
            "status_filme",
            col(LOADED_AT).alias("valid_from"),
            lead(LOADED_AT).over(film_window).alias("valid_to"),
        )
    )
    return periods.withColumn("is_current", isnull("valid_to"))
