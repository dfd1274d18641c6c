"""Tests for license detection, using a word-by-word reference search and deliberately edited notices."""

from __future__ import annotations

import re
from random import Random

import pytest

from reelhouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, Template
from reelhouse.llm.licenses import license_spans
from reelhouse.llm.queries import license_report
from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import physical_plan, collect_tuples


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_license_matches(text: str | None) -> list[tuple[int, str]]:
    words = split_words(text)
    names = {name.label: split_words(name.text) for name in LICENSE_NAMES}
    starts = range(len(words))
    return [
        (start, label)
        for start in starts
        for label, name in names.items()
        if words[start : start + len(name)] == name
    ]


def test_finds_all_license_name_mentions(spark):
    rng = Random(1)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "MIT",
        "License",
        "apache",
        "GNU general",
        "public license",
        "é",
        "_",
        "mİt",
        "\n",
    ]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(200)]
    rows += [
        *edge_case_rows(),
        (7, "cc by " * 3000),
        *[(None, f"{generate_text(rng, 20_000)} MIT license")] * 2,
    ]
    actual = collect_tuples(license_spans(documents(spark, rows), LICENSE_NAMES))
    assert_same_multiset(
        (
            (doc_id, count, [(span["first_word"], span["label"]) for span in spans])
            for doc_id, count, spans in actual
        ),
        (
            (doc_id, len(split_words(text)), reference_license_matches(text))
            for doc_id, text in rows
        ),
    )


def test_merges_nearby_diagonals_into_spans_scored_by_edit_distance(spark):
    template_words = [f"w{i}" for i in range(20)]
    texts = [
        ["x", *template_words, *template_words],
        [
            *template_words[:5],
            "new",
            "words",
            *template_words[5:12],
            *template_words[13:],
        ],
        [*template_words[:8], "changed", *template_words[9:]],
        template_words[:10],
        [*template_words[10:], *template_words[:10]],
        [*template_words[:10], *["gap"] * 30, *template_words[10:]],
        [*template_words[:3], *["other"] * 14, *template_words[17:]],
    ]
    spans_df = license_spans(
        documents(spark, enumerate(map(" ".join, texts))),
        [Template("test", " ".join(template_words))],
    )
    spans_by_doc = {
        doc_id: [(s["first_word"], s["end_word"], s["score"]) for s in spans]
        for doc_id, _, spans in collect_tuples(spans_df)
        if spans
    }
    assert spans_by_doc == {
        0: [(1, 21, 1.0), (21, 41, 1.0)],
        1: [(0, 21, 0.85)],
        2: [(0, 20, 0.95)],
    }


def test_score_includes_matching_words_before_between_and_after_hits(spark):
    template_words = [f"w{i}" for i in range(20)]
    substitutions = [{2}, {17}, {1, 18}, {4, 6, 8, 10, 12}, {4, 6, 8, 10, 12, 14}]
    texts = [
        [
            "x",
            *(
                "other" if i in positions else word
                for i, word in enumerate(template_words)
            ),
            "y",
        ]
        for positions in substitutions
    ]
    texts += [
        [*template_words[:2], "new", *template_words[2:17], *template_words[18:]],
        template_words[4:],
        [*template_words[:16], *["y"] * 9],
    ]
    spans_df = license_spans(
        documents(spark, enumerate(map(" ".join, texts))),
        [Template("test", " ".join(template_words))],
    )
    spans_by_doc = {
        doc_id: [(s["first_word"], s["end_word"], s["score"]) for s in spans]
        for doc_id, _, spans in collect_tuples(spans_df)
    }
    substitution_spans = [[(1, 21, score)] for score in (0.95, 0.95, 0.9, 0.75)]
    assert spans_by_doc == dict(
        enumerate(
            [*substitution_spans, [], [(0, 20, 0.9)], [(0, 16, 0.8)], [(0, 16, 0.8)]]
        )
    )


def test_notice_with_edit_near_end_keeps_its_label(spark):
    rows = [(1, "licensed under the GNU Lesser General Public Licence, version 3")] * 2
    actual = collect_tuples(license_spans(documents(spark, rows)))
    assert [
        [(s["label"], s["end_word"], s["score"]) for s in spans] for *_, spans in actual
    ] == [[("lgpl", 10, 0.9)]] * 2


def test_distinguishes_similar_license_notices(spark):
    notices = [notice for notice in LICENSE_NOTICES if not notice.exact]
    rows = [
        (i, f"Some words before. {notice.text.upper()} And after.")
        for i, notice in enumerate(notices)
    ]
    spans_df = license_spans(documents(spark, rows))
    labels = {
        doc_id: {span["label"] for span in spans if not span["exact"]}
        for doc_id, _, spans in collect_tuples(spans_df)
    }
    assert labels == {i: {notice.label} for i, notice in enumerate(notices)}
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(spans_df))


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert collect_tuples(license_spans(documents(spark, []))) == []
    with pytest.raises(ValueError, match="templates"):
        license_spans(documents(spark, []), [])


def test_report_aggregates_license_mentions(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        starts = [start for start, _ in reference_license_matches(text)]
        labels = {label for _, label in reference_license_matches(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        return (
            doc_id,
            len(split_words(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )

    report = collect_tuples(license_report(spark, sample_dir))
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_multiset(
        (row[:6] for row in report), (build_expected_row(*row) for row in rows)
    )
    for *_, base_labels, labels, score in report:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)
