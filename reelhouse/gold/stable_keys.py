"""Append-only people dimension for consumers that need stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelhouse.bronze.tables import LOADED_AT, Bronze, get_latest_load_days
from reelhouse.functions.dates import to_utc_date
from reelhouse.gold.catalogue import PERSON_COLUMNS, as_people
from reelhouse.operators.numbering import number_rows
from reelhouse.silver.credits import PERSON_ROLES, extract_credited_names
from reelhouse.sources.lakehouse import Lakehouse, Table

# Each batch is written as a single partition, identified by its first key, so appends are atomic.
STABLE_PEOPLE = Table(
    "gold",
    "dim_people_stable",
    "sk_person_id bigint NOT NULL, nome_pessoa string, tipo_pessoa string, first_seen date, first_key bigint",
    partition_by=("first_key",),
)


def add_new_people(lake: Lakehouse, raw_credits: DataFrame) -> DataFrame:
    """Append new people from raw credits with the next available surrogate keys, and return the dimension."""
    existing_people = lake.read_or_empty(STABLE_PEOPLE)
    first_key = (existing_people.agg(F.max("sk_person_id")).first()[0] or 0) + 1
    mentions = as_people(extract_credited_names(raw_credits, PERSON_ROLES))
    people = mentions.groupBy(*PERSON_COLUMNS).agg(
        to_utc_date(F.min(LOADED_AT)).alias("first_seen")
    )
    new_people = people.join(existing_people, list(PERSON_COLUMNS), "anti")
    keyed_people = number_rows(
        new_people,
        ["first_seen", "tipo_pessoa", "nome_pessoa"],
        "sk_person_id",
        first_key,
    )
    lake.put_partitions(
        STABLE_PEOPLE, keyed_people.withColumn("first_key", lit(first_key))
    )
    return lake.read_or_empty(STABLE_PEOPLE).drop("first_key")


def stable_person_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill people seen before the latest load date, then append that day's new people, preserving existing keys."""
    raw_credits = Bronze.open(spark, data_dir)["credits_and_tags"]
    lake = Lakehouse(spark, lake_dir)
    (latest_load_day,) = get_latest_load_days(raw_credits)
    add_new_people(lake, raw_credits.where(col(LOADED_AT) < latest_load_day))
    return add_new_people(lake, raw_credits.where(col(LOADED_AT) >= latest_load_day))
