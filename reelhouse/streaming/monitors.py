"""Streaming monitors for the data quality of engagement metrics and the timeliness of the financials feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from reelhouse.bronze.tables import LOADED_AT, Bronze, film_id
from reelhouse.functions.dates import SECONDS_PER_DAY, to_utc_date
from reelhouse.operators.joins import union_by_name
from reelhouse.silver.engagement import shift_sign
from reelhouse.sources.keyed_table import MergeOnReadTable
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.streaming.runner import run_available_now, replay

# A window raises an alert if more than this fraction of its rows have shifted columns.
ALERT_SHARE = 0.05

READING_QUALITY = Table(
    "monitoring",
    "reading_quality",
    "window_start timestamp, row_count bigint, no_id_rows bigint, shifted_rows bigint, alert boolean",
)
FEED_LOADS = Table(
    "monitoring",
    "feed_loads",
    f"id_filme bigint, {LOADED_AT} timestamp, is_money boolean",
)


def follow_reading_quality(
    lake: Lakehouse, alert_share: float, raw: DataFrame
) -> DataFrame:
    """Update data quality counts per three-day sliding window from a raw metrics stream and return all windows.

    Counts are partially aggregated before the shuffle and there is one window per day, so the state is small
    enough for complete output mode.
    """
    counts_df = raw.groupBy(
        window(LOADED_AT, "3 days", "1 day")["start"].alias("window_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(film_id().isNull()).alias("no_id_rows"),
        count(shift_sign()).alias("shifted_rows"),
    )
    alert_threshold = col("row_count") * lit(alert_share).cast("decimal(10,9)")
    quality_df = counts_df.withColumn("alert", col("shifted_rows") > alert_threshold)

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        lake.replace(READING_QUALITY, batch_df)

    run_available_now(
        quality_df,
        lake,
        READING_QUALITY,
        overwrite_table,
        "complete",
        state_partitions=1,
    )
    return lake.read_or_empty(READING_QUALITY)


def feed_load_table(lake: Lakehouse) -> MergeOnReadTable:
    """Return the feed loads table, keyed by film, load time and feed."""
    return MergeOnReadTable(lake, FEED_LOADS, FEED_LOADS.schema.names, ["is_money"])


def follow_feed_arrival(
    lake: Lakehouse, raw_info: DataFrame, raw_financials: DataFrame
) -> DataFrame:
    """Upsert each film's load times from both raw streams and return ``feed_arrivals`` for the whole table.

    A stream-stream outer join would drop late rows and produce a many-to-many blowup for frequently loaded films.
    """
    feeds = [(raw_info, False), (raw_financials, True)]
    loads_df = union_by_name(
        df.select(film_id(), LOADED_AT, lit(is_financials).alias("is_money"))
        for df, is_financials in feeds
    )
    table = feed_load_table(lake)
    run_available_now(
        loads_df,
        lake,
        FEED_LOADS,
        lambda batch_df, _: table.merge(batch_df.dropna().distinct()),
    )
    return feed_arrivals(table.read())


def feed_arrivals(loads_df: DataFrame) -> DataFrame:
    """For each film info load, return the earliest time and count of financials loads in the next 24 hours.

    A running count of financials loads is computed in descending time order. The match count is the difference
    between its values at the info load and just after the deadline. Each window partition holds two days of one
    film's loads and is scanned once.
    """
    load_date = to_utc_date(LOADED_AT)
    load_micros = unix_micros(LOADED_AT)
    is_financials = col("is_money")
    # Copy financials loads to the previous day's partition; give info loads a second event just past the deadline.
    extra_event = when(
        is_financials,
        struct(date_sub(load_date, 1).alias("day"), load_micros.alias("time")),
    ).otherwise(
        struct(
            load_date.alias("day"),
            (load_micros + SECONDS_PER_DAY * 1_000_000 + 1).alias("time"),
        )
    )
    events_df = loads_df.select(
        "*",
        inline(
            array(
                struct(load_date.alias("day"), load_micros.alias("time")), extra_event
            )
        ),
    )
    window_spec = Window.partitionBy("id_filme", "day").orderBy(desc("time"))
    running_aggs = {
        "later_loads": count_if(is_financials),
        "next_load": F.min(when(is_financials, col(LOADED_AT))),
    }
    info_events_df = events_df.withColumns(
        {name: agg.over(window_spec) for name, agg in running_aggs.items()}
    ).where(~is_financials)
    match_count = F.max("later_loads") - F.min("later_loads")
    return info_events_df.groupBy("id_filme", col(LOADED_AT).alias("info_at")).agg(
        when(match_count > 0, F.min("next_load")).alias("financials_at"),
        match_count.alias("matched_loads"),
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    alert_share: float = ALERT_SHARE,
) -> DataFrame:
    """Replay the engagement metrics as a stream, flagging three-day windows with too many column-shifted rows."""
    job = partial(follow_reading_quality, Lakehouse(spark, lake_dir), alert_share)
    return replay(job, Bronze.open(spark, data_dir)["movies_metrics"])


def stream_feed_arrival(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the film info and financials feeds as streams, reporting which info loads get financials within a day."""
    bronze = Bronze.open(spark, data_dir)
    job = partial(follow_feed_arrival, Lakehouse(spark, lake_dir))
    return replay(
        job,
        *(
            bronze[source].select("id", LOADED_AT)
            for source in ("movies_info", "movies_financials")
        ),
    )
