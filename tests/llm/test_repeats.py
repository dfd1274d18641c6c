"""Tests for repeated passage removal against a brute-force reference that counts every sliding window."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from io import BytesIO
from itertools import compress
from random import Random

import numpy as np
import pytest

from reelhouse.llm import column_bwt
from reelhouse.llm.fragments import split_into_fragments
from reelhouse.llm.queries import repeated_passage_report
from reelhouse.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    Rows,
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_tuples


def reference_remove_repeats(rows: Rows, window_bytes: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[start : start + window_bytes])
        for _, data in texts
        for start in range(len(data) - window_bytes + 1)
    )
    results = []
    for doc_id, data in texts:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - window_bytes + 1):
            if counts[hash(data[start : start + window_bytes])] > 1:
                keep_mask[start : start + window_bytes] = bytes(window_bytes)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return results


def test_each_bwt_segment_has_sorted_suffixes_and_correct_lcp_array():
    strings = (
        np.random.default_rng(1).integers(1, 4, (50, 12)).astype(column_bwt.SYMBOL)
    )
    strings[:20, 9:] = column_bwt.END_MARKER
    bwt_buffer, lcp_buffer = BytesIO(), BytesIO()
    column_bwt.build(strings.T, bwt_buffer, lcp_buffer)
    segments = column_bwt.read_index_segments(
        50, BytesIO(bwt_buffer.getvalue()), BytesIO(lcp_buffer.getvalue())
    )
    for column, (order, lcp) in zip(reversed(range(12)), segments, strict=True):
        suffixes = [bytes(strings[i, column:].tolist()).rstrip(b"\0") for i in order]
        assert sorted(order) == list(range(50)) and suffixes == sorted(suffixes)
        assert lcp.tolist() == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
            0,
        ]


def test_fragments_cover_each_window_once_and_identical_windows_share_anchor():
    data = bytes(Random(2).choices(b"ab", k=70_000))
    anchor_positions = {}
    starts = []
    for fragment in split_into_fragments(data, 14, 4):
        for i in range(fragment.windows):
            starts.append(start := fragment.start + i)
            anchor_position = (fragment.anchor, fragment.lead - i)
            assert (
                anchor_positions.setdefault(data[start : start + 14], anchor_position)
                == anchor_position
            )
    assert starts == list(range(len(data) - 13))


@pytest.mark.parametrize("max_variants", [20_000, 100])
def test_short_windows_over_small_alphabet_match_reference_with_or_without_anchor_splitting(
    spark, max_variants
):
    rng = Random(3)
    rows = [
        (i, "".join(rng.choices("ab\0", k=rng.randint(0, 200)))) for i in range(300)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window_bytes=12, max_variants=max_variants
    )
    assert_same_multiset(
        collect_tuples(deduplicated_df), reference_remove_repeats(rows, 12)
    )


def test_handles_window_length_boundary_overlaps_and_edge_cases(spark):
    rng = Random(4)
    too_short, full_window, partial_window = (
        generate_text(rng, 200)[:size] for size in (399, 400, 300)
    )
    texts = [
        f"<{too_short}>",
        f"[{too_short}]",
        f"<{full_window}é",
        f"[{full_window}è",
        "z" * 400,
        "y" * 401,
        "😀ab" * 3000,
        partial_window,
        partial_window,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = reference_remove_repeats(rows, 400)
    assert [len(retained) for *_, retained in expected[:9]] == [
        401,
        401,
        2,
        2,
        400,
        0,
        0,
        300,
        300,
    ]
    assert_same_multiset(
        collect_tuples(remove_repeated_passages(documents(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_report_matches_reference(spark, sample_dir):
    results = reference_remove_repeats(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in results
    ]
    assert_same_multiset(
        collect_tuples(repeated_passage_report(spark, sample_dir)), expected
    )
