"""Streaming upserts of Silver engagement and financials, with the same deduplication rules as the daily rebuild."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, LOADED_AT, QUOTES, Bronze
from reelhouse.operators.survivors import keep_latest
from reelhouse.silver.engagement import cleaned_reading
from reelhouse.silver.financials import (
    financials_priority_order,
    dollar_figures,
    with_brl_amounts,
)
from reelhouse.silver.rates import get_closing_quotes, latest_rate
from reelhouse.silver.tables import ENGAGEMENT, FINANCIALS
from reelhouse.sources.keyed_table import MergeOnReadTable
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.streaming.runner import run_available_now, replay

# Cleaning loses the values that break ties within a load, so each row keeps its raw strings in ``delivered``.
CURRENT_ENGAGEMENT = Table(
    "silver",
    "current_engagement",
    f"raw_id string, {ENGAGEMENT.ddl}, delivered array<string>",
)
# Only USD amounts are stored, because BRL amounts would go stale with the next exchange rate quote.
CURRENT_FINANCIALS = Table(
    "silver",
    "current_financials",
    f"""raw_id string, id_filme bigint, orcamento_usd decimal(18,2), receita_usd decimal(18,2), lucro_usd decimal(18,2),
    margem_lucro_percentual decimal(18,2), {LOADED_AT} timestamp""",
)


def engagement_table(lake: Lakehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        lake, CURRENT_ENGAGEMENT, ["raw_id"], [desc(LOADED_AT), "delivered"]
    )


def dollar_table(lake: Lakehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        lake, CURRENT_FINANCIALS, ["raw_id"], financials_priority_order()
    )


def follow_engagement(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Upsert a raw metrics stream, keeping the latest record per id, and return the table."""
    table = engagement_table(lake)
    raw_values = array(*CATALOGUE_COLUMNS["movies_metrics"]).alias("delivered")
    columns = [col("id").alias("raw_id"), *cleaned_reading(), raw_values]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(keep_latest(batch_df, ["id"], LOADED_AT).select(columns))

    run_available_now(raw, lake, CURRENT_ENGAGEMENT, upsert_batch)
    return table.read().drop("delivered")


def follow_financials(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Upsert a raw financials stream, keeping the highest-priority record per id, and return the table in USD."""
    table = dollar_table(lake)
    run_available_now(
        raw,
        lake,
        CURRENT_FINANCIALS,
        lambda batch_df, _: table.merge(dollar_figures(batch_df)),
    )
    return table.read()


def convert_at_latest_rate(usd_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Add BRL amounts at the latest exchange rate and return ``raw_id`` plus the Silver financials columns."""
    return with_brl_amounts(usd_df, latest_rate(get_closing_quotes(quotes_df))).select(
        "raw_id", *FINANCIALS.schema.names
    )


def stream_engagement_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the engagement metrics as a stream, keeping the latest record per id regardless of arrival order."""
    job = partial(follow_engagement, Lakehouse(spark, lake_dir))
    return replay(job, Bronze.open(spark, data_dir)["movies_metrics"])


def stream_financials_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the financials as a stream and return each id's highest-priority record, converted at the latest rate."""
    bronze = Bronze.open(spark, data_dir)
    usd_df = replay(
        partial(follow_financials, Lakehouse(spark, lake_dir)),
        bronze["movies_financials"],
    )
    return convert_at_latest_rate(usd_df, bronze[QUOTES])
