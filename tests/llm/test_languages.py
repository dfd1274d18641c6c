"""Tests for language identification on held-out texts. The toy languages are generated from syllables."""

from __future__ import annotations

from random import Random
from statistics import fmean
from zlib import crc32

import pytest

from reelhouse.llm.languages import fit_language_model, identify_languages
from reelhouse.llm.queries import language_report
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

LABELLED_DDL = "text string, lang string"
# The second language uses two scripts, so a single centroid cannot represent it.
LANGUAGE_BY_SYLLABLES = {
    "ka lo mi ne su ta ri po ve du an el": "aa",
    "zy wq xh gj bf cz": "bb",
    "да ну ты же ли бы": "bb",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, rng.randint(10, 90), syllables), lang)
        for syllables, lang in LANGUAGE_BY_SYLLABLES.items()
        for _ in range(60)
    ]
    rows += [rows[0]] * 200 + [(None, "cc"), ("123 !", "dd"), ("ka lo mi", None)]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_DDL, rows)),
        sample_per_language=40,
    )


def test_identifies_each_trained_script_and_rejects_unknown_languages(model):
    rng = Random(2)
    assert set(model.labels) == {"aa", "bb"}
    predicted, unknown_score, rejected = model.predict(
        generate_text(rng, 60, "αβ γδ εζ ηθ")
    )
    assert predicted in ("aa", "bb") and rejected
    for syllables, lang in LANGUAGE_BY_SYLLABLES.items():
        predicted, score, rejected = model.predict(generate_text(rng, 60, syllables))
        assert (predicted, rejected) == (lang, False) and score > unknown_score + 0.5


def test_prediction_uses_end_of_long_text(model):
    assert (
        model.predict(
            "1 " * 600_000 + generate_text(Random(3), 500, "да ну ты же ли бы")
        )[0]
        == "bb"
    )


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = 😀")]
    predictions = collect_tuples(identify_languages(documents(spark, rows), model))
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_multiset(
        ((doc_id, lang == "und") for doc_id, lang, *_ in predictions), expected
    )
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    assert {row[2:] for row in predictions if row[1] == "und"} == {(0, True)}


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(create_df(spark, LABELLED_DDL, []))
    assert collect_tuples(
        identify_languages(documents(spark, [(1, "ka lo")]), empty_model)
    ) == [(1, "und", 0.0, True)]
    assert collect_tuples(identify_languages(documents(spark, []), empty_model)) == []


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="room for"):
        fit_language_model(
            create_df(spark, LABELLED_DDL, [("ka", str(i)) for i in range(300)])
        )


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    report = collect_tuples(language_report(spark, sample_dir))
    assert_same_multiset(
        (row[:2] for row in report),
        ((doc_id, crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_labels),
    )
    assert (
        fmean(
            lang == true_labels[doc_id]
            for doc_id, held_out, lang, *_ in report
            if held_out
        )
        > 0.95
    )
    assert fmean(rejected for _, held_out, *_, rejected in report if held_out) < 0.05
