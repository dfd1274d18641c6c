"""Streaming deduplication of reviews and aggregation into per-film scores."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, desc, lit

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, Bronze
from reelhouse.functions.numbers import exact_mean
from reelhouse.functions.text import fingerprint
from reelhouse.gold.catalogue import SilverCatalogue
from reelhouse.silver.layer import DerivedSilver
from reelhouse.silver.reviews import cleaned_rating_columns, cleaned_review_columns
from reelhouse.sources.keyed_table import MergeOnReadTable
from reelhouse.sources.lakehouse import Lakehouse, Table
from reelhouse.streaming.runner import run_available_now, replay

NEW_REVIEWS = Table(
    "silver",
    "streamed_reviews",
    "id_filme bigint, nome_usuario string, nota_usuario double, comentario_usuario string, batch_id bigint",
    partition_by=("batch_id",),
)
REVIEW_SCORES = Table(
    "gold",
    "review_scores",
    "id_filme bigint, reviews bigint, rated_reviews bigint, mean_rating double",
)


def deduplicate_review_stream(raw: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` from the first occurrence of each raw review. The state stores its digest, not its text.

    Streaming ``dropDuplicates`` does no partial aggregation before the shuffle, so a heavily duplicated review
    would skew one task. Each input task therefore deduplicates within every Arrow batch first.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(digests: pa.Array) -> pa.Array:
        return pc.equal(
            pc.index_in(digests, digests), pa.array(range(len(digests)), pa.int32())
        )

    hashed_df = raw.select(
        *columns, fingerprint(*CATALOGUE_COLUMNS["movies_reviews"]).alias("digest")
    )
    return (
        hashed_df.where(is_first_occurrence.asNondeterministic()("digest"))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def follow_reviews(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Append previously unseen reviews from a raw stream and return all stored reviews."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.put_partitions(NEW_REVIEWS, batch_df.withColumn("batch_id", lit(batch_id)))

    run_available_now(
        deduplicate_review_stream(raw, cleaned_review_columns()),
        lake,
        NEW_REVIEWS,
        write_batch,
    )
    return streamed_reviews(lake)


def streamed_reviews(lake: Lakehouse) -> DataFrame:
    return lake.read_or_empty(NEW_REVIEWS).drop("batch_id")


def score_table(lake: Lakehouse) -> MergeOnReadTable:
    """Return the review scores table. A film's review count only grows, so the highest count marks its latest row."""
    return MergeOnReadTable(lake, REVIEW_SCORES, ["id_filme"], [desc("reviews")])


def follow_review_scores(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Upsert the scores of film ids with new reviews in a raw stream and return all scores.

    Every id is scored, because a film may arrive in the catalogue after its reviews.
    """
    scores_df = (
        deduplicate_review_stream(raw, cleaned_rating_columns())
        .groupBy("id_filme")
        .agg(
            count("*").alias("reviews"),
            count("nota_usuario").alias("rated_reviews"),
            exact_mean("nota_usuario").cast("double").alias("mean_rating"),
        )
    )
    table = score_table(lake)
    run_available_now(
        scores_df,
        lake,
        REVIEW_SCORES,
        lambda batch_df, _: table.merge(batch_df),
        "update",
    )
    return table.read()


def join_catalogue_films(scores_df: DataFrame, bronze: Bronze) -> DataFrame:
    """Inner join scores to the current catalogue films, adding their titles."""
    return (
        SilverCatalogue(DerivedSilver(bronze))
        .films()
        .select("id_filme", "titulo")
        .join(scores_df, "id_filme")
    )


def stream_review_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the reviews as a stream, cleaning them and dropping duplicates no matter how late they arrive."""
    return replay(
        partial(follow_reviews, Lakehouse(spark, lake_dir)),
        Bronze.open(spark, data_dir)["movies_reviews"],
    )


def stream_review_scores(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the reviews as a stream, keeping each catalogue film's review count and mean rating current."""
    bronze = Bronze.open(spark, data_dir)
    scores_df = replay(
        partial(follow_review_scores, Lakehouse(spark, lake_dir)),
        bronze["movies_reviews"],
    )
    return join_catalogue_films(scores_df, bronze)
