"""Daily USD to BRL exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct

from reelhouse.bronze.tables import LOADED_AT, QUOTES, Bronze
from reelhouse.functions.dates import opening_date
from reelhouse.functions.money import RATE
from reelhouse.operators.series import forward_fill_daily
from reelhouse.silver.tables import RATES
from reelhouse.sources.lakehouse import Lakehouse


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each day's last quote. Invalid rates become null."""
    closing_quotes = (
        quotes.groupBy(opening_date("data_hora_cotacao").alias("data_cotacao"))
        .agg(
            F.max(struct("data_hora_cotacao", LOADED_AT, "cotacao_compra")).alias(
                "quote"
            )
        )
        .where(isnotnull("data_cotacao"))
    )
    rate = col("quote.cotacao_compra").try_cast(RATE)
    return closing_quotes.select(
        "data_cotacao", rate.alias("cotacao_compra"), f"quote.{LOADED_AT}"
    )


def build_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return one rate per calendar day, forward-filling weekends, holidays and invalid quotes."""
    return forward_fill_daily(get_closing_quotes(quotes), [], "data_cotacao").drop(
        "carried"
    )


def latest_rate(rates: DataFrame) -> Column:
    """Return the latest non-null rate in daily rates or closing quotes as a scalar subquery (null if there is none)."""
    non_null_rates = rates.where(isnotnull("cotacao_compra"))
    return (
        non_null_rates.orderBy(desc("data_cotacao"))
        .select("cotacao_compra")
        .limit(1)
        .scalar()
    )


def silver_dollar_rates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the forward-filled daily exchange rates."""
    return Lakehouse(spark, lake_dir).replace(
        RATES, build_daily_rates(Bronze.open(spark, data_dir)[QUOTES])
    )
