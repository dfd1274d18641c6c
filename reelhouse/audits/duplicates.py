"""Audits of works listed under multiple film ids, and of the data lost by deduplicating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from reelhouse.bronze.tables import LOADED_AT, Bronze, film_id
from reelhouse.functions.money import MONEY_TOTAL, total
from reelhouse.functions.text import clean_text, fingerprint
from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.operators.schemas import select_non_null
from reelhouse.operators.survivors import deduplicate_by_order, keep_latest
from reelhouse.silver.credits import ACTOR
from reelhouse.silver.layer import open_silver
from reelhouse.silver.movies import deduplicate_works, work_key
from reelhouse.sources.lakehouse import Lakehouse, Table

CROSSWALK = Table(
    "gold",
    "movie_id_crosswalk",
    "id_filme bigint NOT NULL, canonical_id bigint, kept boolean",
)


def get_film_id_dedup_status(raw_df: DataFrame) -> DataFrame:
    """Return each film id in the raw catalogue with a ``kept`` flag for whether deduplication retained it."""
    movies_df = raw_df.select("id", "tconst", LOADED_AT)
    all_ids_df = movies_df.select(film_id(), lit(False).alias("kept"))
    kept_ids_df = deduplicate_works(movies_df).select(
        film_id(), lit(True).alias("kept")
    )
    status_df = (
        union_by_name([all_ids_df, kept_ids_df])
        .groupBy("id_filme")
        .agg(F.max("kept").alias("kept"))
    )
    return status_df.where(isnotnull("id_filme"))


def build_id_crosswalk(raw_df: DataFrame) -> DataFrame:
    """Map each film id to its canonical id: itself if kept, otherwise the id kept for its latest work key."""
    movies_df = raw_df.select("id", "tconst", LOADED_AT)
    canonical_df = deduplicate_works(movies_df).select(
        "work_key", film_id().alias("canonical_id")
    )
    keys_df = select_non_null(movies_df, film_id(), work_key(), LOADED_AT)
    work_mapping_df = skew_aware_join(
        keep_latest(keys_df, ["id_filme"], LOADED_AT), canonical_df, "work_key", "left"
    )
    self_mapping_df = canonical_df.dropna().withColumn("id_filme", col("canonical_id"))
    candidates_df = union_by_name(
        df.select("id_filme", "canonical_id", lit(is_kept).alias("kept"))
        for df, is_kept in ((work_mapping_df, False), (self_mapping_df, True))
    )
    canonical_id = max_by("canonical_id", "kept").alias("canonical_id")
    return candidates_df.groupBy("id_filme").agg(
        canonical_id, F.max("kept").alias("kept")
    )


def movie_id_crosswalk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the mapping from each catalogue id to its canonical film id in Gold."""
    return Lakehouse(spark, lake_dir).replace(
        CROSSWALK, build_id_crosswalk(Bronze.open(spark, data_dir)["movies_info"])
    )


def duplicate_work_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ``tconst`` that has multiple film ids, with its cluster size and the record that is kept."""
    raw_df = Bronze.open(spark, data_dir)["movies_info"]
    clusters_df = (
        raw_df.groupBy(clean_text("tconst").alias("work_key"), film_id())
        .count()
        .groupBy("work_key")
        .agg(count("id_filme").alias("id_count"), F.sum("count").alias("row_count"))
        .where(col("id_count") > 1)
    )
    return clusters_df.join(
        deduplicate_works(raw_df.select("id", "tconst", "title", LOADED_AT)), "work_key"
    ).select(
        col("work_key").alias("tconst"),
        "id_count",
        (col("id_count") - 1).alias("redundant_ids"),
        "row_count",
        film_id().alias("kept_id"),
        clean_text("title").alias("titulo"),
    )


def duplicate_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate film ids would inflate the film count of each affected genre and actor."""
    silver = open_silver(spark, data_dir)
    genres_df = silver.genres().select("id_filme", lit("genre"), "nome_genero")
    actors_df = silver.credits([ACTOR]).select(
        "id_filme", lit("actor"), "nome_entidade"
    )
    labels_df = genres_df.union(actors_df).toDF("id_filme", "kind", "label")
    return (
        skew_aware_join(
            labels_df,
            get_film_id_dedup_status(Bronze.open(spark, data_dir)["movies_info"]),
            "id_filme",
        )
        .groupBy("kind", "label")
        .agg(count("*").alias("films_by_id"), count_if("kept").alias("films_by_work"))
        .withColumn("inflation", col("films_by_id") - col("films_by_work"))
        .where(col("inflation") > 0)
    )


def _financials_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film id that has a canonical id, left-joined to its own USD financials."""
    crosswalk_df = build_id_crosswalk(
        Bronze.open(spark, data_dir)["movies_info"]
    ).where(isnotnull("canonical_id"))
    return crosswalk_df.join(
        open_silver(spark, data_dir).best_figures(reais=False), "id_filme", "left"
    )


def duplicate_money_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the budget and revenue removed by deduplication per work, and flag works left without revenue."""
    is_kept = col("kept")
    zero = lit(0).cast(MONEY_TOTAL)
    works_df = (
        _financials_by_work(spark, data_dir)
        .groupBy("canonical_id")
        .agg(
            count_if(~is_kept).alias("discarded_ids"),
            coalesce(total(when(~is_kept, col("orcamento_usd"))), zero).alias(
                "removed_budget_usd"
            ),
            coalesce(total(when(~is_kept, col("receita_usd"))), zero).alias(
                "removed_revenue_usd"
            ),
            F.max(when(is_kept, col("receita_usd"))).alias("kept_revenue_usd"),
        )
        .where(col("discarded_ids") > 0)
    )
    return works_df.withColumn(
        "revenue_lost", isnull("kept_revenue_usd") & (col("removed_revenue_usd") > 0)
    )


def financials_remapped_to_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each work's financials by highest revenue, then budget, including duplicate ids dropped from Gold.

    ``source_id`` is the id that supplied the values. Ties prefer the canonical id, then the smallest id.
    """
    sort_order = [desc("receita_usd"), desc("orcamento_usd"), desc("kept"), "id_filme"]
    return deduplicate_by_order(
        _financials_by_work(spark, data_dir), ["canonical_id"], sort_order
    ).select(
        "canonical_id",
        col("id_filme").alias("source_id"),
        "orcamento_usd",
        "receita_usd",
        "lucro_usd",
        (~col("kept")).alias("recovered"),
    )


def reviews_remapped_to_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct reviews per work, including reviews of duplicate ids dropped from Gold."""
    df = open_silver(spark, data_dir).reviews(distinct=False)
    hashed_df = df.select(
        "id_filme",
        fingerprint("nome_usuario", "comentario_usuario").alias("text"),
        "nota_usuario",
    )
    return (
        skew_aware_join(
            hashed_df,
            build_id_crosswalk(Bronze.open(spark, data_dir)["movies_info"]).dropna(),
            "id_filme",
        )
        .groupBy("canonical_id", "text", "nota_usuario")
        .agg(F.max("kept").alias("kept"))
        .groupBy("canonical_id")
        .agg(
            count("*").alias("reviews"),
            count_if(~col("kept")).alias("recovered_reviews"),
            avg("nota_usuario").alias("mean_rating"),
        )
    )
