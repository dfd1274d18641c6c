"""Convert raw documents into packed training sequences in five stages, persisting each stage as Parquet."""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.quality import filter_accepted
from reelhouse.llm.queries import corpus_insults, packing_manifest, read_table
from reelhouse.llm.secret_scan import mask_secrets
from reelhouse.llm.simhash import drop_near_duplicates
from reelhouse.session import start_session
from reelhouse.sources.files import Location
from reelhouse.sources.scratch import create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return filter_accepted(docs, insults=corpus_insults(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return mask_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a training sequence. Null or empty text counts as one token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", hide_secrets),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, and that subdirectory must not exist yet.
    The default is the session's shared scratch directory, which lasts until the application exits. Every stage
    reads full texts and returns empty output for empty input. All but the last preserve extra columns.

    ``resume`` continues an interrupted run on the same input. The first incomplete stage and all later stages
    are recomputed, and their previous output is kept under a different name.
    """
    output_root = (
        Location(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    can_reuse = resume
    for name, stage in STAGES:
        stage_dir = output_root / name
        can_reuse = can_reuse and (stage_dir / "_SUCCESS").exists()
        if not can_reuse:
            if resume and stage_dir.exists():
                stage_dir.move_to(output_root / f"{name}-superseded-{uuid4().hex}")
            stage(spark, docs, sf_dir).write.parquet(stage_dir.uri)
        docs = spark.read.parquet(stage_dir.pattern())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, benchmark.parquet and perhaps labels.parquet",
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has finished",
    )
    args = parser.parse_args()
    spark = start_session()
    run(spark, args.data, args.output, args.resume)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet((Location(spark, args.output) / name).pattern()).count()} rows"
        )


if __name__ == "__main__":
    main()
