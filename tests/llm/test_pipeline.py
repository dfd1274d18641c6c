"""End-to-end tests for the corpus pipeline. The injected secret and benchmark item are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, length, lit, raise_error

import corpus_pipeline
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_tuples

BENCHMARK_ITEM = "Name the third moon of the planet with the faintest rings."


def write_corpus(spark, corpus_dir, rows) -> list[str]:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs_df.columns


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean, duplicated, contaminated, secret_prefix = (
        generate_text(rng, 100) for _ in range(4)
    )
    texts = [
        clean,
        "too short",
        duplicated,
        duplicated.title(),
        f"{contaminated} {BENCHMARK_ITEM}",
        f"{secret_prefix} password: hunter22",
    ]
    columns = write_corpus(spark, tmp_path, [*enumerate(texts), *edge_case_rows(3000)])
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    edge_case_ids = [None, None, 9004, 9004, 2**63 - 1]
    for stage_df, expected_ids in zip(
        stage_dfs,
        ([0, 2, 3, 4, 5, 9004], [0, 2, 4, 5], [0, 2, 5], [0, 2, 5]),
        strict=True,
    ):
        assert stage_df.columns == columns
        assert_same_multiset(
            collect_tuples(stage_df, "doc_id"), zip(expected_ids + edge_case_ids)
        )
    final_rows = collect_tuples(
        stage_dfs[-1].where("doc_id IN (0, 5)"), "text", "n_chars"
    )
    assert_same_multiset(
        final_rows, [(text, len(text)) for text in (clean, f"{secret_prefix} [SECRET]")]
    )
    assert_same_multiset(
        collect_tuples(packed_df.where("piece = 0"), "doc_id"),
        zip([0, 2, 5, *edge_case_ids]),
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[2:])
def test_downstream_stages_accept_null_and_empty_text(spark, tmp_path, name, stage):
    write_corpus(spark, tmp_path, [(1, None), (None, "")])
    assert (
        stage(
            spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
        ).count()
        == 2
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_corpus(spark, tmp_path, [(1, "one"), (2, "two")])
    dirs = str(tmp_path), str(tmp_path / "stages")

    def passing_stage(spark, docs, sf_dir):
        return docs.select((col("doc_id") * 10).alias("doc_id"))

    def failing_stage(spark, docs, sf_dir):
        return docs.where(raise_error(lit("stopped")).isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passing_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, *dirs)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", passing_stage)]
    )
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, *dirs)
    assert_same_multiset(
        collect_tuples(corpus_pipeline.run(spark, *dirs, resume=True)), [(100,), (200,)]
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("new", passing_stage), ("second", passing_stage)],
    )
    assert_same_multiset(
        collect_tuples(corpus_pipeline.run(spark, *dirs, resume=True)),
        [(1000,), (2000,)],
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
