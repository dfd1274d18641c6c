"""Budgets and revenues, deduplicated per catalogue id, in USD and BRL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reelhouse.bronze.tables import LOADED_AT, QUOTES, Bronze, film_id
from reelhouse.functions.money import (
    convert_currency,
    dollar_amount,
    percentage,
    profit,
)
from reelhouse.operators.survivors import Order, deduplicate_by_order
from reelhouse.session import built_once
from reelhouse.silver.rates import get_closing_quotes, latest_rate
from reelhouse.silver.tables import FINANCIALS
from reelhouse.sources.lakehouse import Lakehouse


@built_once
def amounts() -> tuple[Column, Column]:
    """Parse a raw row's budget and revenue as USD amounts."""
    return dollar_amount("budget").alias("orcamento_usd"), dollar_amount(
        "revenue"
    ).alias("receita_usd")


def financials_priority_order() -> Order:
    """Return the deduplication order: highest revenue, then highest budget, then latest load.

    Sources resend films with zeroed or unknown amounts, so the latest row is often the least reliable.
    """
    return [desc("receita_usd"), desc("orcamento_usd"), desc(LOADED_AT)]


def deduplicate_financials(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in ``financials_priority_order``."""
    return deduplicate_by_order(df, [key], financials_priority_order())


def dollar_figures(raw: DataFrame, key: str = "raw_id") -> DataFrame:
    """Return USD budget, revenue, profit and margin, deduplicated by ``key`` (``raw_id`` or ``id_filme``)."""
    parsed = raw.select(col("id").alias("raw_id"), film_id(), *amounts(), LOADED_AT)
    deduplicated = deduplicate_financials(parsed, key).withColumn(
        "lucro_usd", profit("receita_usd", "orcamento_usd")
    )
    return deduplicated.withColumn(
        "margem_lucro_percentual", percentage(col("lucro_usd"), col("receita_usd"))
    )


def with_brl_amounts(df: DataFrame, rate: Column | str) -> DataFrame:
    """Add budget, revenue and profit in BRL. Profit is computed from the rounded amounts, so the three reconcile."""
    converted = df.withColumn(
        "_rate", col(rate) if isinstance(rate, str) else rate
    ).withColumns(
        {
            "orcamento_brl": convert_currency("orcamento_usd", "_rate"),
            "receita_brl": convert_currency("receita_usd", "_rate"),
        }
    )
    return converted.withColumn(
        "lucro_brl", profit("receita_brl", "orcamento_brl")
    ).drop("_rate")


def financials(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the Silver financials table, converted at the latest of the given exchange rates."""
    return with_brl_amounts(dollar_figures(raw), latest_rate(rates)).drop("raw_id")


def silver_financials(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the deduplicated financials for each catalogue id, converted at the latest exchange rate."""
    bronze = Bronze.open(spark, data_dir)
    df = financials(bronze["movies_financials"], get_closing_quotes(bronze[QUOTES]))
    return Lakehouse(spark, lake_dir).replace(FINANCIALS, df)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw budget and revenue alongside its exact parsed USD amount."""
    return Bronze.open(spark, data_dir)["movies_financials"].select(
        "id", "budget", "revenue", *amounts()
    )
