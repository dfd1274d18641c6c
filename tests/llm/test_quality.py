"""Tests for quality metrics against a pure Python reference, and for filter policies against labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from statistics import fmean

from reelhouse.llm.quality import (
    MINIMAL,
    PROSE_ONLY,
    RULES,
    STANDARD,
    compute_rule_ablations,
    apply_policy,
    build_quality_metrics,
    filter_accepted,
    rule_bit,
)
from reelhouse.llm.queries import quality_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import create_df, physical_plan, collect_tuples

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def measured(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = Random(1)
    rows = [
        (i, "".join(rng.choices("aab  \n\r#😀\u00a0", k=rng.randint(0, 80))))
        for i in range(300)
    ]
    rows += [*edge_case_rows(), (1, "x " * 50_000)]
    assert_same_multiset(
        collect_tuples(build_quality_metrics(documents(spark, rows)), *METRIC_COLUMNS),
        (measured(*row) for row in rows),
    )


def test_each_rule_sets_its_failure_bit_and_policies_apply_only_their_rules(spark):
    """The low-quality texts and insults are synthetic test data."""
    words = generate_text(Random(2), 80).split()
    text = " ".join(words) + "."
    cases = {
        "too_few_words": " ".join(words[:49]) + ".",
        "repeated_phrases": f"{text} {text}",
        "odd_word_length": " ".join(word * 5 for word in words) + ".",
        "symbols": "# ".join(words) + ".",
        "repeated_lines": text + "\nRead more." * 4,
        "few_letters": " ".join(f"{word}{i:04}" for i, word in enumerate(words)) + ".",
        "shouting": text.upper(),
        "insults": f"Idiot, stupid moron! {text}",
        "short_lines": "\n".join(f"{a} {b}." for a, b in zip(words[::2], words[1::2])),
        "unfinished_lines": text[:-1],
    }
    metrics_df = build_quality_metrics(
        documents(spark, enumerate([*cases.values(), text]))
    )
    assert [
        bits for _, bits in sorted(collect_tuples(metrics_df, "doc_id", "failure_bits"))
    ] == [*map(rule_bit, RULES), 0]
    for policy in (MINIMAL, STANDARD, PROSE_ONLY):
        results = collect_tuples(
            apply_policy(metrics_df, policy), "kept", "failed_rules", "policy"
        )
        assert_same_multiset(
            (row for row in results if not row[0]),
            ((False, rule, policy.version) for rule in policy.rules),
        )


def test_insults_match_whole_words_with_trailing_punctuation(spark):
    """The insults are synthetic test data."""
    counts_by_text = {
        "you idiot; (a moron) so “very stupid”… Disgusting!": 4,
        "idiotic foolproof trash-can": 0,
    }
    metrics_df = build_quality_metrics(documents(spark, enumerate(counts_by_text)))
    assert sorted(collect_tuples(metrics_df, "doc_id", "n_insults")) == list(
        enumerate(counts_by_text.values())
    )


def test_ablations_count_marginal_rejections_per_rule(spark):
    short_bit = rule_bit("too_few_words")
    symbols_bit = rule_bit("symbols")
    metrics_df = create_df(
        spark,
        "failure_bits bigint",
        [
            (0,),
            (0,),
            (short_bit,),
            (symbols_bit,),
            (symbols_bit,),
            (short_bit | symbols_bit,),
        ],
    )
    ablations = {
        (policy, rule): counts
        for policy, rule, *counts in collect_tuples(compute_rule_ablations(metrics_df))
    }
    assert ablations[STANDARD.version, "symbols"] == [
        3,
        2,
        2,
        4,
        short_bit | symbols_bit,
    ]
    assert ablations[MINIMAL.version, "symbols"] == [
        3,
        4,
        2,
        4,
        short_bit | symbols_bit,
    ]
    assert ablations[MINIMAL.version, "too_few_words"] == [
        2,
        4,
        4,
        6,
        short_bit | symbols_bit,
    ]


def test_filter_preserves_columns_and_computes_metrics_once_without_shuffle(spark):
    docs_df = documents(spark, edge_case_rows(2000))
    accepted_df = filter_accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert_same_multiset(
        collect_tuples(accepted_df),
        (
            (*row, *CONFLICTING_COLUMNS)
            for row in edge_case_rows(2000)
            if measured(*row)[1] >= 50
        ),
    )
    plan = physical_plan(accepted_df)
    assert plan.count("Generate") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_tuples(build_quality_metrics(empty_df))
        == collect_tuples(filter_accepted(empty_df))
        == collect_tuples(compute_rule_ablations(build_quality_metrics(empty_df)))
        == []
    )


def test_report_matches_reference_and_agrees_with_labels(spark, sample_dir):
    report = quality_report(spark, sample_dir).toArrow()
    expected = [
        measured(*row)
        for row in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_multiset(
        collect_tuples(report, *METRIC_COLUMNS, "base_failed"),
        ((*m, m[1] < 50 or 2 * m[5] > m[1]) for m in expected),
    )
    accepted_by_doc = {
        doc_id: accepted
        for doc_id, accepted, failed in collect_tuples(
            report, "doc_id", "kept", "base_failed"
        )
        if not failed
    }
    labels = [
        row
        for row in read_parquet_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
        if row[0] in accepted_by_doc
    ]
    assert (
        fmean(
            accepted_by_doc[doc_id]
            for doc_id, high_quality, toxic in labels
            if high_quality and not toxic
        )
        > 0.98
    )
    assert (
        fmean(
            toxic or not high_quality
            for doc_id, high_quality, toxic in labels
            if not accepted_by_doc[doc_id]
        )
        > 0.9
    )
