"""Tests for the daily run and its three tasks: results, retries, restarts and reading persisted output."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, nullif
from reelhouse.gold import star
from reelhouse.gold import tables as gold
from reelhouse.gold.catalogue import StarCatalogue, open_catalogue
from reelhouse.sources.lakehouse import Table
from tests.support import row, write_tables


class SimulatedKill(BaseException):
    """Simulates a killed process by aborting the run without triggering a retry."""


def stop(*_args):
    raise SimulatedKill


def test_failed_rebuild_keeps_previous_table_readable_by_jobs_and_sql(spark, lake):
    table = Table("gold", "numbers", "id bigint NOT NULL")
    lake.keep_published("rebuilt_")
    for row_count in (1, 2, 3):
        lake.replace(table, spark.range(row_count))
        with pytest.raises(PySparkException, match="required column"):
            lake.replace(
                table, spark.range(100).select(nullif("id", lit(99)).alias("id"))
            )
        assert (
            lake.read(table).count()
            == spark.table("rebuilt_gold.numbers").count()
            == row_count
        )


def test_review_count_overflow_raises(spark, tmp_path, monkeypatch):
    original_review_scores = star.review_scores
    monkeypatch.setattr(
        star,
        "review_scores",
        lambda df: original_review_scores(df).withColumn("reviews", lit(2**31)),
    )
    with pytest.raises(PySparkException, match="film 1 has more reviews"):
        star.gold_dim_reviews(
            spark, write_tables(tmp_path, movies_info=[row(1)], movies_reviews=[row(1)])
        )


def test_catalogue_skips_star_schema_after_dimension_is_replaced(
    spark, dirty_dir, lake
):
    lake.seal(gold.STAR_TABLES)
    assert isinstance(open_catalogue(spark, lake.root.uri), StarCatalogue)
    star.gold_dim_genres(spark, dirty_dir, lake.root.uri)
    assert not isinstance(open_catalogue(spark, lake.root.uri), StarCatalogue)
