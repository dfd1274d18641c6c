"""Tests for secret scanning against a Python regex reference. All keys and passwords are synthetic."""

from __future__ import annotations

import re
import string
from hashlib import sha256
from random import Random
from statistics import fmean

from pyspark.sql.functions import col

from reelhouse.llm.queries import secret_report
from reelhouse.llm.randomness import run_randomness_tests, compute_fdr_cutoffs
from reelhouse.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_same_multiset,
    documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import create_df, physical_plan, collect_tuples

BASE62 = string.ascii_letters + string.digits


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_finds_known_patterns_at_exact_offsets(spark):
    rng = Random(1)
    parts = [
        "Token",
        "api_KEY",
        "paſſwd",
        "=",
        " : ",
        "'",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
        "abc",
        " ",
        "😀",
        "\n",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [
        *edge_case_rows(),
        (1, "token=token: abcdefgh"),
        (2, "é secret=hunter22 " * 5000),
    ]
    secrets_df = find_secrets(documents(spark, rows))
    assert_same_multiset(
        (
            (
                doc_id,
                [tuple(span.values()) for span in spans if span["kind"] != "random"],
            )
            for doc_id, spans in collect_tuples(secrets_df)
        ),
        ((doc_id, reference_secret_spans(text)) for doc_id, text in rows),
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(secrets_df))


def test_detects_random_tokens_and_ignores_long_non_random_tokens(spark):
    rng = Random(2)
    alphabets = [
        BASE62,
        BASE62 + "-_",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (22, 40, 90) * 10
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "usr/local/share/applications/defaults",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "the-best-recipes-of-the-year-2024",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "-" * 60,
    ]
    rows = [(i, f"é {token}.") for i, token in enumerate(keys + non_secrets)]
    spans_by_doc = dict(collect_tuples(find_secrets(documents(spark, rows))))
    expected = [[{"kind": "random", "start": 2, "end": 2 + len(key)}] for key in keys]
    assert fmean(spans_by_doc[i] == spans for i, spans in enumerate(expected)) > 0.9
    assert not any(spans_by_doc[i] for i in range(len(keys), len(rows)))


def test_each_randomness_test_detects_its_target_bias(spark):
    rng = Random(3)
    biased_tokens = {
        "uniformity": "".join(rng.choices("3c", k=64)),
        "runs": "".join(
            rng.choice("01234567") + rng.choice("89abcdef") for _ in range(32)
        ),
        "correlation": "".join(sorted(rng.choices("0123456789abcdef", k=64))),
    }
    results_df = create_df(
        spark, "flaw string, token string", biased_tokens.items()
    ).withColumn("token", run_randomness_tests(col("token")))
    assert all(
        result["encoding"] == "hex" and result[test_name] < 1e-6
        for test_name, result in collect_tuples(results_df)
    )


def test_stratum_with_many_non_random_tokens_gets_stricter_fdr_cutoff(spark):
    uniform_p_values = [i / 200 for i in range(200)]
    rows = [("long", p) for p in uniform_p_values] + [
        ("short", p) for p in uniform_p_values + [0.03] * 500
    ]
    p_values_df = create_df(spark, "stratum string, p_value double", rows)
    assert compute_fdr_cutoffs(p_values_df, 0.05) == {"long": 0.002, "short": 0.05}


def test_duplicate_keys_do_not_suppress_detection_in_their_stratum(spark):
    rng = Random(4)
    # These keys are synthetic test data.
    keys = ["".join(rng.choices(BASE62, k=40)) for _ in range(200)]
    p_values_df = create_df(spark, "token string", zip(keys)).select(
        "token", run_randomness_tests(col("token")).p_value
    )
    p_values = dict(collect_tuples(p_values_df))
    keys = [key for key in keys if p_values[key] >= 0.01]
    duplicate_key = next(key for key in keys if 0.35 < p_values[key] < 0.5)
    docs_df = documents(
        spark,
        ((i, f"{i} {key}") for i, key in enumerate(keys + [duplicate_key] * 2000)),
    )
    assert_same_multiset(
        collect_tuples(mask_secrets(docs_df), "text"),
        ((f"{i} [SECRET]",) for i in range(len(keys) + 2000)),
    )
    assert all(spans for _, spans in collect_tuples(find_secrets(docs_df)))


def test_masking_merges_overlapping_secrets_and_preserves_other_text(spark):
    hex_token = "0a1b2c3d4e5f" * 2
    masked_by_text = {
        f'😀 token = "{hex_token}" and {hex_token}': '😀 [SECRET]" and [SECRET]',
        f"AKIA{'Z' * 16}{hex_token}\né": "[SECRET]\né",
        "x passwd:123456 " * 3000: "x [SECRET] " * 3000,
    }
    rows = [*enumerate(masked_by_text), *edge_case_rows()]
    masked_df = mask_secrets(documents(spark, rows))
    assert masked_df.columns == documents(spark, []).columns
    assert_same_multiset(
        collect_tuples(masked_df),
        (
            (doc_id, masked_by_text.get(text, text), *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(find_secrets(documents(spark, [])))
        == collect_tuples(mask_secrets(documents(spark, [])))
        == []
    )


def test_report_counts_and_hashes_known_pattern_spans(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans_str = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        )
        return (
            doc_id,
            *map(spans_str.count, ("assign", "access", "hex")),
            sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_multiset(
        collect_tuples(secret_report(spark, sample_dir)),
        (build_expected_row(*row) for row in rows),
    )
