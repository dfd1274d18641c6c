"""Daily popularity trend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, struct

from reelhouse.bronze.tables import LOADED_AT, Bronze, film_id
from reelhouse.functions.dates import to_utc_date
from reelhouse.gold.catalogue import open_catalogue
from reelhouse.operators.schemas import select_non_null
from reelhouse.operators.series import forward_fill_daily
from reelhouse.operators.survivors import top_per_group
from reelhouse.silver.engagement import parse_valid_popularity


def daily_popularity(raw: DataFrame) -> DataFrame:
    """Return the latest valid popularity per film id and load day, taking the highest if a load has several."""
    valid_metrics = select_non_null(raw, film_id(), parse_valid_popularity(), LOADED_AT)
    by_film_day = valid_metrics.groupBy(
        "id_filme", to_utc_date(LOADED_AT).alias("load_day")
    )
    return by_film_day.agg(
        F.max(struct(LOADED_AT, "popularidade"))["popularidade"].alias("popularidade")
    )


def popularity_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily popularity series for each film id, forward-filling gaps with the last valid value."""
    return forward_fill_daily(
        daily_popularity(Bronze.open(spark, data_dir)["movies_metrics"]),
        ["id_filme"],
        "load_day",
    )


def popularity_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the catalogue films with the largest popularity gains on each day.

    Forward-filled values never show a gain, so gains are computed between observed values without filling gaps.
    """
    previous_popularity = lag("popularidade").over(
        Window.partitionBy("id_filme").orderBy("load_day")
    )
    gains = (
        daily_popularity(Bronze.open(spark, data_dir)["movies_metrics"])
        .withColumn("gain", col("popularidade") - previous_popularity)
        .where(col("gain") > 0)
        .join(open_catalogue(spark, data_dir).films(), "id_filme")
    )
    top_gains = top_per_group(gains, ["load_day"], [desc("gain"), "id_filme"], count)
    return top_gains.select(
        "load_day", "place", "id_filme", "titulo", "popularidade", "gain"
    )
