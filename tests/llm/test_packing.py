"""Tests that sequence packing places every token exactly once and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm.packing import assemble_sequences, pack_pieces
from reelhouse.llm.packing_plan import enumerate_patterns, fit_repeats, plan_layouts
from reelhouse.llm.queries import TOKENIZER, packing_report
from reelhouse.llm.tokens import tokenize_into_chunks, resolve_tokenizer_uri
from tests.llm.corpus import (
    Rows,
    assert_same_multiset,
    documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import create_df, collect_tuples


def reference_chunks(rows: Rows, chunk_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_uri(TOKENIZER).removeprefix("file://")
    )
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for i, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            chunks.append(
                (doc_id, i, start, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk))
            )
    return chunks


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def test_fit_repeats_recovers_exactly_packable_histogram():
    counts = np.bincount([7, 3] * 50 + [4, 4, 2] * 20 + [10] * 5).astype(float)
    patterns = enumerate_patterns(np.flatnonzero(counts), 10)
    fitted = np.zeros(11)
    for pattern_index, repeats in fit_repeats(patterns, counts).items():
        copies, first_length, *other_lengths = patterns[pattern_index]
        assert repeats >= 0 and copies * first_length + sum(other_lengths) == 10
        np.add.at(fitted, [first_length] * copies + other_lengths, repeats)
    assert fitted[1:] == pytest.approx(counts[1:], abs=1e-6)


@pytest.mark.parametrize("capacity", [1, 7, 100, 1000, 4096])
def test_plan_places_each_chunk_exactly_once(capacity):
    rng = Random(capacity)
    for num_lengths in (0, 1, 2, 3, 10, 60):
        lengths = [
            rng.choice([1, capacity, rng.randint(1, capacity)])
            for _ in range(num_lengths)
        ]
        histogram = {length: 10 ** rng.randint(0, 11) for length in lengths}
        placed_counts = Counter()
        for num_sequences, chunk_counts in plan_layouts(histogram, capacity):
            assert (
                num_sequences > 0
                and 0
                < sum(length * count for length, count in chunk_counts.items())
                <= capacity
            )
            placed_counts.update(
                {
                    length: count * num_sequences
                    for length, count in chunk_counts.items()
                }
            )
        assert placed_counts == histogram


def test_plan_for_billions_of_chunks_is_compact_with_little_padding():
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 200_000).astype(int) % 4096 + 1
    histogram = {
        length: count * 100_000 for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_layouts(histogram, 4096)
    assert len(layouts) < 20_000
    assert (
        sum(layout.sequences for layout in layouts)
        < 1.0003 * lengths.sum() * 100_000 / 4096
    )


def test_fitted_patterns_pack_three_medium_chunks_where_best_fit_packs_two():
    lengths = np.random.default_rng(1).integers(1000, 2000, 50_000)
    layouts = plan_layouts(Counter(lengths.tolist()), 4096)
    assert sum(layout.sequences for layout in layouts) < 1.07 * lengths.sum() / 4096


@pytest.mark.parametrize("word_by_word", [False, True])
def test_chunks_match_full_text_tokenization(spark, word_by_word):
    rng = Random(2)
    parts = [*"aZ1 '\t\n\v\x1c\u00a0\u0301\u0338Σİ😀<", "'s", "<|endoftext|>", "the"]
    rows = [
        *edge_case_rows(3000),
        *((i, "".join(rng.choices(parts, k=40))) for i in range(200)),
    ]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), resolve_tokenizer_uri(TOKENIZER), 32, 1, word_by_word
    )
    assert_same_multiset(collect_tuples(chunks_df), reference_chunks(rows, 32))


def test_token_ids_match_reference_for_uppercase_accents_and_punctuation(spark):
    rng = Random(3)
    characters = [*map(chr, range(32, 256)), *" .,!?" * 8, *" " * 40]
    rows = [(i, "".join(rng.choices(characters, k=500))) for i in range(100)]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows),
        resolve_tokenizer_uri(TOKENIZER),
        4096,
        1,
        word_by_word=True,
    )
    assert_same_multiset(collect_tuples(chunks_df), reference_chunks(rows, 4096))


def test_chunks_round_trip_through_packed_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_chunks(
            documents(spark, edge_case_rows()),
            resolve_tokenizer_uri(TOKENIZER),
            128,
            1,
            True,
        ),
        128,
    )
    validate_and_count_sequences(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), 128
    )
    unpacked_chunks = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in collect_tuples(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 128])
    ]
    assert_same_multiset(
        unpacked_chunks,
        ((doc_id, ids) for doc_id, *_, ids in reference_chunks(edge_case_rows(), 128)),
    )


def test_packing_preserves_columns_and_rejects_invalid_lengths(spark):
    ddl = "length int, rank string, offset string, copies string"
    packed_df = pack_pieces(create_df(spark, ddl, [(2, "r", "o", None)] * 3), 4)
    assert sorted(collect_tuples(packed_df)) == [
        (2, "r", None, 0, 0),
        (2, "r", None, 0, 2),
        (2, "r", None, 1, 0),
    ]
    assert collect_tuples(pack_pieces(create_df(spark, ddl, []), 4)) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, "length int", [(0,), (None,), (5,), (4,)]), 4)


def test_report_packs_all_chunks_with_near_minimal_sequence_count(spark, sample_dir):
    report = packing_report(spark, sample_dir).toArrow()
    chunks = reference_chunks(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert_same_multiset(
        (row[:5] for row in collect_tuples(report)),
        ((*chunk[:4], crc32(chunk[4])) for chunk in chunks),
    )
    lower_bound = math.ceil(sum(chunk[3] for chunk in chunks) / 4096)
    assert (
        validate_and_count_sequences(
            collect_tuples(report, "sequence_id", "offset", "length"), 4096
        )
        <= lower_bound + 1
    )
