"""Approximate aggregations using mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
)

from reelhouse.bronze.tables import Bronze
from reelhouse.functions.text import clean_text
from reelhouse.gold.catalogue import FILM_KEY, extend, open_catalogue
from reelhouse.operators.joins import union_by_name
from reelhouse.operators.pairs import tiled_join
from reelhouse.silver.layer import open_silver
from reelhouse.sources.scratch import materialize_all

QUANTILE_METRICS = ("orcamento_usd", "receita_usd", "popularidade", "duracao_minutos")
MONITORED_KEYS = {"movies_reviews": ("id", "nome"), "movies_info": ("tconst",)}


def approx_reviewer_reach(
    spark: SparkSession, data_dir: str, precision_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct reviewers per genre and company, to within about 1%.

    One HyperLogLog sketch is built per film and the sketches are merged per label, so reviews never
    fan out across a film's genres and companies. A sketch is much larger than a label, so for films
    with many labels, the labels are distributed across tasks by row count rather than byte size.
    """
    catalogue = open_catalogue(spark, data_dir)
    reviews_with_user = (
        open_silver(spark, data_dir).ratings().where(col("nome_usuario") != "")
    )
    film_sketches = (
        reviews_with_user.groupBy("id_filme")
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("nome_usuario", precision_bits).alias("users"),
        )
        .join(catalogue.film_ids(), "id_filme")
    )
    genres = catalogue.genres().select(FILM_KEY, lit("genre"), "nome_genero")
    companies = catalogue.companies().select(FILM_KEY, lit("company"), "nome_produtora")
    labels, film_sketches = materialize_all(
        genres.union(companies).toDF(FILM_KEY, "kind", "label"), film_sketches
    )
    review_count = F.sum("reviews")
    reviewer_estimate = hll_sketch_estimate(hll_union_agg("users"))
    by_label = tiled_join(labels, film_sketches, [FILM_KEY]).groupBy("kind", "label")
    return by_label.agg(
        review_count.alias("reviews"),
        least(reviewer_estimate, review_count).alias("reviewers"),
    )


def approx_metric_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate budget, revenue, popularity and runtime quantiles per genre, with a rank error of at most 1/accuracy."""
    catalogue = open_catalogue(spark, data_dir)
    films = extend(catalogue.films(), catalogue.money(), catalogue.audience()).join(
        catalogue.genres(), FILM_KEY
    )
    probabilities = [percent / 100 for percent in percents]
    estimates = (
        films.select(
            "nome_genero", *(col(metric).cast("double") for metric in QUANTILE_METRICS)
        )
        .unpivot("nome_genero", list(QUANTILE_METRICS), "metric", "value")
        .dropna()
        .groupBy("nome_genero", "metric")
        .agg(
            count("*").alias("films"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "quantile_pct", "estimate"
    )
    return estimates.select("*", quantiles).select(
        "nome_genero", "metric", "quantile_pct", "films", "estimate"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the film, user and work keys that account for at least ``share`` of a raw table's rows, in a single scan.

    The frequent-items sketch has an error of at most ``0.1 * share``, so a reporting threshold of
    ``0.75 * share`` includes every hot key and excludes all keys below ``0.5 * share``.
    """
    reporting_threshold = 0.75 * share
    frequent_items = call_function(
        "approx_top_k", col("value"), lit(round(2 / share)), lit(round(40 / share))
    )
    bronze = Bronze.open(spark, data_dir)
    key_values = union_by_name(
        bronze[table]
        .unpivot([], list(columns), "column", "value")
        .select(
            concat(lit(f"{table}."), "column").alias("column_name"),
            clean_text("value").alias("value"),
        )
        for table, columns in MONITORED_KEYS.items()
    )
    return (
        key_values.dropna()
        .groupBy("column_name")
        .agg(count("*").alias("total_rows"), frequent_items.alias("frequent"))
        .select(
            "column_name",
            "total_rows",
            inline("frequent").alias("key_value", "estimated_rows"),
        )
        .where(col("estimated_rows") >= reporting_threshold * col("total_rows"))
        .select("column_name", "key_value", "total_rows", "estimated_rows")
    )
