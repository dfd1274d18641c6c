"""Entity resolution for duplicate films, people and companies that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    lower,
    struct,
)

from reelhouse.bronze.tables import Bronze, film_id
from reelhouse.functions.text import clean_text, spelling_key
from reelhouse.gold.catalogue import open_catalogue
from reelhouse.operators.graphs import connected_components
from reelhouse.operators.joins import skew_aware_join
from reelhouse.operators.pairs import find_pairs_within_one_edit
from reelhouse.operators.survivors import deduplicate_by_order
from reelhouse.silver.layer import open_silver
from reelhouse.sources.scratch import materialize


def work_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue ids that are transitively connected by shared ``tconst`` keys.

    Each id is linked only to the smallest id for its key, giving the same components without generating all pairs.
    """
    raw = Bronze.open(spark, data_dir)["movies_info"]
    film_keys = (
        raw.select(film_id(), clean_text("tconst").alias("tconst"))
        .distinct()
        .where(isnotnull("id_filme"))
    )
    min_ids = film_keys.groupBy("tconst").agg(F.min("id_filme").alias("anchor"))
    edges = materialize(
        skew_aware_join(film_keys, min_ids, "tconst", "left").select(
            "id_filme", "anchor"
        )
    )
    is_min_id = col("anchor") == col("id_filme")

    components = connected_components(edges.where(~is_min_id).toDF("a", "b")).toDF(
        "id_filme", "component"
    )
    singleton = struct(lit(-1).alias("step"), col("id_filme").alias("merged"))
    ids = edges.groupBy("id_filme").agg(count_if(is_min_id).alias("anchored_keys"))
    ids = materialize(
        ids.join(components, "id_filme", "left").withColumn(
            "component", coalesce("component", singleton)
        )
    )
    groups = ids.groupBy("component").agg(
        F.min("id_filme").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("anchored_keys").alias("group_keys"),
    )
    return skew_aware_join(ids, groups, "component").select(
        "id_filme", "group_id", "group_size", "group_keys"
    )


def suspected_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films with the same release date whose lowercased titles have an edit distance of at most 1."""
    films = (
        open_catalogue(spark, data_dir)
        .films()
        .select("id_filme", "data_lancamento", lower("titulo"))
    )
    return find_pairs_within_one_edit(
        films.toDF("id", "block", "text").dropna()
    ).withColumnRenamed("block", "data_lancamento")


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names within a role that differ only in accents, spacing or punctuation to their preferred spelling."""
    credits = open_silver(spark, data_dir).credits()
    spellings = credits.groupBy("tipo_entidade", "nome_entidade").agg(
        count("id_filme").alias("films")
    )
    keyed = materialize(
        spellings.withColumn("match_key", spelling_key("nome_entidade"))
    )
    keys = ["tipo_entidade", "match_key"]
    duplicate_keys = (
        keyed.groupBy(*keys)
        .count()
        .where((col("count") > 1) & (col("match_key") != ""))
    )
    variants = skew_aware_join(keyed, materialize(duplicate_keys), keys, "semi")
    preferred = deduplicate_by_order(variants, keys, [desc("films"), "nome_entidade"])
    resolved = skew_aware_join(
        variants,
        preferred.select(*keys, col("nome_entidade").alias("preferred_name")),
        keys,
    )
    return resolved.select(
        "tipo_entidade", "nome_entidade", "match_key", "films", "preferred_name"
    )
