"""Reports that convert amounts to BRL at each film's release-date exchange rate instead of the latest rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from reelhouse.functions.money import convert_currency, total
from reelhouse.gold.catalogue import REAIS_COLUMNS, extend, open_catalogue
from reelhouse.operators.joins import skew_aware_join
from reelhouse.silver.financials import with_brl_amounts
from reelhouse.silver.layer import open_silver
from reelhouse.silver.rates import latest_rate


def with_release_rate(films: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``cotacao_compra`` for each film's release date. The series has no gaps, so an equi-join suffices."""
    daily_rates = rates.select(
        col("data_cotacao").alias("data_lancamento"), "cotacao_compra"
    )
    return skew_aware_join(films, daily_rates, "data_lancamento", "left")


def financials_at_release_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's budget, revenue and profit in BRL at its release-date rate; null outside the rate series."""
    catalogue = open_catalogue(spark, data_dir)
    films = with_release_rate(
        extend(catalogue.films(), catalogue.money()),
        open_silver(spark, data_dir).rates(),
    )
    return with_brl_amounts(films, "cotacao_compra").select(
        "id_filme", "data_lancamento", "cotacao_compra", *REAIS_COLUMNS
    )


def revenue_by_rate_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BRL revenue per release year at three rates: latest, latest rounded to cents, and release-date."""
    catalogue = open_catalogue(spark, data_dir)
    rates = open_silver(spark, data_dir).rates()
    films_with_revenue = extend(catalogue.films(), catalogue.money()).where(
        isnotnull("receita_usd")
    )
    return (
        with_release_rate(films_with_revenue, rates)
        .withColumn("latest_rate", latest_rate(rates))
        .groupBy("ano_lancamento")
        .agg(
            count("*").alias("films"),
            total("receita_usd").alias("receita_usd"),
            total(convert_currency("receita_usd", "latest_rate")).alias(
                "brl_latest_rate"
            ),
            total(convert_currency("receita_usd", F.round("latest_rate", 2))).alias(
                "brl_rounded_rate"
            ),
            total(convert_currency("receita_usd", "cotacao_compra")).alias(
                "brl_release_rate"
            ),
            count_if(isnull("cotacao_compra")).alias("films_without_release_rate"),
        )
    )
