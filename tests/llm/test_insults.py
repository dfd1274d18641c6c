"""Tests for counting insult terms and learning them from labels. All terms are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from reelhouse.llm.insults import count_insults, learn_insults
from reelhouse.llm.queries import quality_report
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

LABELS_DDL = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "terms", [[], [""], ["a", "AB", "abé", "aé", "b.a", "bb", "bb"]]
)
def test_counts_terms_with_shared_prefixes(spark, terms):
    rng = Random(1)
    lowercase_terms = {term.lower() for term in terms if term}
    texts = ["".join(rng.choices("aAbéÉ.  ", k=60)) for _ in range(200)]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", count_insults(col("text"), terms)
    )
    expected = [
        sum(word.rstrip(".") in lowercase_terms for word in text.lower().split())
        for text in texts
    ]
    assert_same_multiset(collect_tuples(counts_df), enumerate(expected))


def test_learned_terms_reject_unlabelled_documents(spark, tmp_path):
    rng = Random(2)
    rows = [
        (i, generate_text(rng, 70) + (" Grüx, zorf zorf!" if i % 4 == 0 else "."))
        for i in range(240)
    ]
    labels_df = create_df(spark, LABELS_DDL, [(i, int(i % 4 == 0)) for i in range(160)])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert quality_report(spark, str(tmp_path)).where("NOT kept").isEmpty()

    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rejected = collect_tuples(
        quality_report(spark, str(tmp_path)).where("NOT kept"), "doc_id", "failed_rules"
    )
    assert_same_multiset(rejected, ((i, "insults") for i in range(0, 240, 4)))


def test_learning_ignores_near_duplicates_and_edge_cases_and_respects_sample_limit(
    spark,
):
    rows = [
        (i, f"{generate_text(Random(i), 30)} plain {'zorf' * (i < 20)}")
        for i in range(60)
    ]
    rows += [
        (i, f"{generate_text(Random(3), 200)} {generate_text(Random(i), 1)}")
        for i in range(60, 90)
    ]
    label_rows = (
        [(i, int(not 20 <= i < 60)) for i in range(99)]
        + [(doc_id, 1) for doc_id, _ in edge_case_rows(3000)]
        + [(1, None)]
    )
    docs_df = documents(spark, rows + edge_case_rows(3000))
    labels_df = with_conflicting_columns(create_df(spark, LABELS_DDL, label_rows))
    assert learn_insults(docs_df, labels_df) == ["zorf"]
    assert learn_insults(docs_df, labels_df, sample_per_class=4) == []


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 1), (2, 0)], [(2, 1), (3, 0)]])
def test_learns_no_terms_without_examples_of_both_classes(spark, marks):
    assert (
        learn_insults(
            documents(spark, [(1, "zorf")]),
            create_df(spark, LABELS_DDL, marks),
            min_texts=1,
        )
        == []
    )
