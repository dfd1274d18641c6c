"""Compaction of the Bronze history, where most rows duplicate an earlier load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit

from reelhouse.bronze.tables import (
    CATALOGUE_COLUMNS,
    LOADED_AT,
    Bronze,
    source_columns_ddl,
)
from reelhouse.operators.joins import union_by_name
from reelhouse.session import run_concurrently
from reelhouse.sources.lakehouse import Lakehouse, Table

_DELIVERY_STATS_DDL = "first_load timestamp, last_load timestamp, deliveries bigint"
COMPACTED_TABLES = {
    name: Table("compacted", name, f"{source_columns_ddl(name)}, {_DELIVERY_STATS_DDL}")
    for name in CATALOGUE_COLUMNS
}


def compact(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows by content. Using ``last_load`` as the load time produces the same Silver tables."""
    return raw_df.groupBy(raw_df.drop(LOADED_AT).columns).agg(
        F.min(LOADED_AT).alias("first_load"),
        F.max(LOADED_AT).alias("last_load"),
        count("*").alias("deliveries"),
    )


def compact_bronze_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of each catalogue table and return the rows with their load times and counts."""
    bronze = Bronze.open(spark, data_dir)
    lake = Lakehouse(spark, lake_dir)

    def write_compacted(source: str) -> DataFrame:
        compacted_df = lake.replace(COMPACTED_TABLES[source], compact(bronze[source]))
        values = array(*CATALOGUE_COLUMNS[source]).alias("field_values")
        return compacted_df.select(
            lit(source).alias("table_name"),
            values,
            "first_load",
            "last_load",
            "deliveries",
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(write_compacted, source) for source in CATALOGUE_COLUMNS]
        )
    )
