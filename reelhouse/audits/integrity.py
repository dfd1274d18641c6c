"""Referential integrity audits: Gold key constraints and orphaned Silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from reelhouse.audits.duplicates import get_film_id_dedup_status
from reelhouse.bronze.tables import Bronze
from reelhouse.gold.star import rebuild_star
from reelhouse.gold.tables import PARENTS, PRIMARY_KEYS, STAR_TABLES
from reelhouse.operators.checks import check_foreign_key
from reelhouse.operators.joins import union_by_name
from reelhouse.silver.layer import open_silver
from reelhouse.silver.tables import CREDITS, ENGAGEMENT, FINANCIALS, GENRES, REVIEWS
from reelhouse.sources.lakehouse import Lakehouse

# Silver tables that reference a film, keyed by the name of the job that builds them.
LINKED_TABLES = {
    "silver_financials": FINANCIALS,
    "silver_engagement": ENGAGEMENT,
    "silver_reviews": REVIEWS,
    "silver_genres": GENRES,
    "silver_people_companies": CREDITS,
}


def check_foreign_keys(lake: Lakehouse) -> DataFrame:
    """Check the foreign keys of the stored star schema and return one result row per key."""
    return union_by_name(
        check_foreign_key(
            lake.read(child),
            PRIMARY_KEYS[child],
            lake.read(parent),
            PRIMARY_KEYS[parent][0],
        ).select(
            lit(child.name).alias("child_table"),
            lit(PRIMARY_KEYS[parent][0]).alias("key_column"),
            lit(parent.name).alias("parent_table"),
            "*",
        )
        for child, parents in PARENTS.items()
        for parent in parents
    )


def gold_integrity_checks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the primary and foreign keys of the star schema, building it first if any table is missing."""
    lake = Lakehouse(spark, data_dir)
    if not all(map(lake.has, STAR_TABLES)):
        lake = Lakehouse(spark, lake_dir)
        rebuild_star(open_silver(spark, data_dir), lake)
    return check_foreign_keys(lake)


def orphan_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each Silver table that match a catalogue film, and the orphaned rows by reason."""
    silver = open_silver(spark, data_dir)
    ids_df = union_by_name(
        silver.film_ids(table).withColumn("table_name", lit(job))
        for job, table in LINKED_TABLES.items()
    )
    match_status = (
        when(isnull("id_filme"), "no_id")
        .when(isnull("kept"), "unknown_id")
        .when(col("kept"), "linked")
        .otherwise("discarded_duplicate")
    )
    return (
        ids_df.groupBy("table_name", "id_filme")
        .count()
        .join(
            get_film_id_dedup_status(Bronze.open(spark, data_dir)["movies_info"]),
            "id_filme",
            "left",
        )
        .groupBy("table_name", match_status.alias("fate"))
        .agg(F.sum("count").alias("row_count"), count("id_filme").alias("film_ids"))
    )
