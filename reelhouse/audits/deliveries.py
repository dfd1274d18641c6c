"""Raw data audits: schema violations, missing values, duplicates and conflicting values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, LOADED_AT, Bronze, film_id
from reelhouse.functions.dates import to_utc_date
from reelhouse.functions.money import MONEY, dollar_amount
from reelhouse.functions.text import clean_text, fingerprint, is_placeholder
from reelhouse.operators.joins import skew_aware_join, union_by_name
from reelhouse.operators.schemas import audit_schema, select_non_null
from reelhouse.silver.engagement import parse_site_rating, parse_valid_popularity, votes
from reelhouse.silver.layer import open_silver
from reelhouse.silver.movies import known_status_label, release_date, running_minutes
from reelhouse.silver.reviews import parse_user_rating

# The schema that downstream consumers expect for the raw engagement metrics.
EXPECTED_METRICS = """id bigint NOT NULL, popularity double, vote_average double, vote_count int,
    average_rating double, release_year int, ingestion_datetime timestamp NOT NULL"""


def schema_contract_check(
    spark: SparkSession,
    data_dir: str,
    table: str = "movies_metrics",
    declared: str = EXPECTED_METRICS,
) -> DataFrame:
    """Check a raw table against a DDL schema for missing or extra columns, NOT NULL violations and failed casts."""
    return audit_schema(
        Bronze.open(spark, data_dir, as_declared=False)[table],
        StructType.fromDDL(declared),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, placeholder and padded values per raw column and load day to detect source degradation."""
    bronze = Bronze.open(spark, data_dir)
    unpivoted_df = union_by_name(
        bronze[source]
        .select(
            lit(source).alias("table_name"),
            to_utc_date(LOADED_AT).alias("load_day"),
            *columns,
        )
        .unpivot(["table_name", "load_day"], list(columns), "column_name", "text")
        for source, columns in CATALOGUE_COLUMNS.items()
    )
    text = col("text")
    issue_type = (
        when(text.isNull(), "null")
        .when(trim(text) == "", "blank")
        .when(is_placeholder(text), "placeholder")
        .when(text.startswith(" ") | text.endswith(" "), "padded")
    )
    issue_types = ("null", "blank", "placeholder", "padded")
    issue_counts = [
        count_if(col("kind") == name).alias(f"{name}_values") for name in issue_types
    ]
    return (
        unpivoted_df.withColumn("kind", issue_type)
        .groupBy("table_name", "column_name", "load_day")
        .agg(
            count("*").alias("row_count"),
            *issue_counts,
            F.max(length(text)).alias("max_length"),
        )
    )


def _typed_column_expressions() -> dict[str, dict[str, Column]]:
    """Return the Silver parsing expression for each typed column, keyed by raw table and column name."""
    return {
        "movies_info": {
            "release_date": release_date("release_date"),
            "runtime": running_minutes("runtime"),
            "status": known_status_label("status"),
        },
        "movies_financials": {
            "budget": dollar_amount("budget"),
            "revenue": dollar_amount("revenue"),
        },
        "movies_metrics": {
            "popularity": parse_valid_popularity(),
            "vote_average": parse_site_rating("vote_average"),
            "vote_count": votes("vote_count"),
            "average_rating": parse_site_rating("average_rating"),
            "num_votes": votes("num_votes"),
        },
        "movies_reviews": {"nota": parse_user_rating("nota")},
    }


def cleaning_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning sets to null in each typed column, and report the most frequent one.

    Source nulls and placeholders are excluded. A frequently rejected value suggests a missing parsing rule.
    """
    bronze = Bronze.open(spark, data_dir)

    def unpivot_parse_results(source: str, parse_exprs: dict[str, Column]) -> DataFrame:
        parse_results = [
            struct(
                lit(name).alias("column_name"),
                clean_text(name).alias("text"),
                expr.isNull().alias("lost"),
            )
            for name, expr in parse_exprs.items()
        ]
        return bronze[source].select(
            lit(source).alias("table_name"), inline(array(parse_results))
        )

    lost_text = col("lost_text")
    row_count = col("count")
    most_frequent_lost_text = F.min(
        when(lost_text.isNotNull(), struct(-row_count, lost_text))
    )["lost_text"]
    return (
        union_by_name(
            unpivot_parse_results(source, exprs)
            for source, exprs in _typed_column_expressions().items()
        )
        .where(isnotnull("text"))
        .groupBy(
            "table_name",
            "column_name",
            when(col("lost"), col("text")).alias("lost_text"),
        )
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("delivered_values"),
            F.sum(when(lost_text.isNotNull(), row_count).otherwise(0)).alias(
                "lost_values"
            ),
            most_frequent_lost_text.alias("commonest_lost_text"),
        )
    )


def load_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each Bronze load that are new, resent from an earlier load, or duplicated within the load.

    Only a hash of each row is shuffled. A single aggregation computes both the distinct rows per load and the
    first load of each row, so heavily duplicated rows are reduced before the shuffle and no join is needed.
    """
    bronze = Bronze.open(spark, data_dir)
    hashed_df = union_by_name(
        bronze[source].select(
            lit(source).alias("table_name"),
            fingerprint(*columns).alias("content"),
            col(LOADED_AT).alias("load"),
            LOADED_AT,
        )
        for source, columns in CATALOGUE_COLUMNS.items()
    )
    group_cols = ["table_name", "content", "load"]
    hash_counts_df = hashed_df.groupingSets(
        [group_cols, group_cols[:2]], *group_cols
    ).agg(
        (grouping("load") == 1).alias("is_debut"),
        F.min(LOADED_AT).alias(LOADED_AT),
        count("*").alias("rows"),
    )
    is_new = col("is_debut")
    n_rows = F.sum(when(~is_new, col("rows")))
    n_distinct = count_if(~is_new)
    n_new = count_if(is_new)
    return hash_counts_df.groupBy("table_name", LOADED_AT).agg(
        n_rows.alias("row_count"),
        n_new.alias("new_contents"),
        (n_distinct - n_new).alias("resent_contents"),
        (n_rows - n_distinct).alias("repeats_in_load"),
    )


def financial_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film ids with conflicting revenues, and report how much the highest value exceeds the latest."""
    raw_df = Bronze.open(spark, data_dir)["movies_financials"]
    latest_revenue = F.max(struct(LOADED_AT, "usd"))["usd"]
    return (
        select_non_null(
            raw_df, film_id(), dollar_amount("revenue").alias("usd"), LOADED_AT
        )
        .groupBy("id_filme", "usd")
        .agg(F.max(LOADED_AT).alias(LOADED_AT))
        .groupBy("id_filme")
        .agg(
            count("*").alias("distinct_amounts"),
            F.min("usd").alias("lowest_usd"),
            F.max("usd").alias("highest_usd"),
            latest_revenue.alias("newest_usd"),
            (F.max("usd") - latest_revenue).cast(MONEY).alias("overstated_usd"),
        )
        .where(col("distinct_amounts") > 1)
    )


def withdrawn_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale Silver credits that are missing from the latest load for the same film and role."""
    credits_df = (
        open_silver(spark, data_dir).credits().withColumnRenamed(LOADED_AT, "last_seen")
    )
    join_keys = ["id_filme", "tipo_entidade"]
    loads_df = (
        credits_df.groupBy(*join_keys)
        .agg(
            F.min("last_seen").alias("oldest_delivery"),
            F.max("last_seen").alias("newest_delivery"),
        )
        .where(col("oldest_delivery") < col("newest_delivery"))
    )
    stale_df = skew_aware_join(credits_df, loads_df, join_keys).where(
        col("last_seen") < col("newest_delivery")
    )
    return stale_df.select(
        "id_filme", "nome_entidade", "tipo_entidade", "last_seen", "newest_delivery"
    )
