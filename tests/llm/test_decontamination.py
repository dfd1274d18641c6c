"""Decontamination tests against a full-matrix edit distance reference. Benchmark items and edits are synthetic."""

from __future__ import annotations

from random import Random

from reelhouse.llm.decontamination import drop_contaminated, find_contamination
from reelhouse.llm.edit_search import ItemIndex, find_best_match_end, normalise
from reelhouse.llm.queries import contamination_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_same_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import create_df, collect_tuples

BENCHMARK_ITEM = "Wie groß ist die Straße, die um den weißen Turm führt?"
BENCHMARK_DDL = "item_id bigint, text string"


def reference_closest_match(pattern: str, text: str) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def damaged(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(1)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("ab😀", k=rng.randint(min_length, 90)))
            for min_length in (1, 0)
        )
        assert find_best_match_end(pattern, text) == reference_closest_match(
            pattern, text
        )


def test_item_matches_if_and_only_if_within_max_edit_distance():
    rng, outcomes = Random(2), set()
    for _ in range(300):
        item = generate_text(rng, rng.randint(6, 16), "ka lo mi")
        text = (
            generate_text(rng, rng.randint(0, 4))
            + damaged(rng, item, rng.randint(0, 14))
            + generate_text(rng, rng.randint(0, 4))
        )
        distance, _ = reference_closest_match(item, normalise(text)[0])
        expected = [distance] if distance <= int(0.12 * len(item)) else []
        assert [
            match.distance for match in ItemIndex([(1, item)], 0.12, 1).matches(text)
        ] == expected
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


def test_span_offsets_refer_to_original_text_regardless_of_case_and_punctuation():
    passage = BENCHMARK_ITEM.replace(" ", " *\n")[:-1]
    text = f"Maße 😀 ﬁ... {passage}! Again: {BENCHMARK_ITEM.upper()}"
    [match] = ItemIndex([(1, BENCHMARK_ITEM)], 0.08, 30).matches(text)
    assert (text[match.start : match.end], match.distance) == (passage, 0)


def test_handles_edge_case_rows_and_items_regardless_of_block_count(spark):
    other_item = "Name the third moon of the planet with the faintest rings."
    items_df = create_df(
        spark,
        BENCHMARK_DDL,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, other_item),
            (2, None),
            (3, ""),
            (4, "ka"),
            (5, "?" * 40),
        ],
    )
    contaminated_rows = [
        *[(None, f"{other_item} {BENCHMARK_ITEM}")] * 2,
        (9004, BENCHMARK_ITEM),
        (1, generate_text(Random(3), 40_000) + BENCHMARK_ITEM),
    ]
    docs_df = documents(spark, contaminated_rows + edge_case_rows())
    actual = collect_tuples(find_contamination(docs_df, items_df, block_chars=60))
    long_item_ids = [[None, 1], [None, 1], [1], [1], *([] for _ in edge_case_rows())]
    expected = [
        (row, ids + [4] * ("ka" in (row[1] or "").split()))
        for row, ids in zip(contaminated_rows + edge_case_rows(), long_item_ids)
    ]
    assert_same_multiset(
        (
            (doc_id, flagged, [match["item_id"] for match in matches])
            for doc_id, flagged, matches in actual
        ),
        ((doc_id, bool(ids), ids) for (doc_id, _), ids in expected),
    )
    assert_same_multiset(
        collect_tuples(drop_contaminated(docs_df, items_df)),
        ((*row, *CONFLICTING_COLUMNS) for row, ids in expected if not ids),
    )
    without_short_item_df = items_df.where("item_id IS DISTINCT FROM 4")
    assert_same_multiset(
        collect_tuples(drop_contaminated(docs_df, without_short_item_df)),
        ((*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()),
    )


def test_short_items_require_exact_whole_word_match_and_items_without_words_are_logged(
    spark, caplog
):
    sentence = "秘鲁的首都是哪一座城市"
    items = [
        (1, "What is the capital of Peru?"),
        (2, sentence + "？"),
        (3, "red fox"),
        (4, "?!"),
        (5, None),
        (6, ""),
    ]
    cases = {
        "Quiz: WHAT is the capital of Peru? Lima.": [(1, 6, 33)],
        "What is the capital of Perugia?": [],
        "What is the capital of Pera?": [],
        f"请问{sentence}呢": [(2, 2, 13)],
        "bored fox, red foxes, red fox": [(3, 22, 29)],
        "red fox": [(3, 0, 7)],
    }
    actual = collect_tuples(
        find_contamination(
            documents(spark, enumerate(cases)), create_df(spark, BENCHMARK_DDL, items)
        )
    )
    spans = (
        (doc_id, [(m["item_id"], m["start"], m["end"]) for m in matches])
        for doc_id, _, matches in actual
    )
    assert_same_multiset(spans, enumerate(cases.values()))
    [(skipped_count, skipped_ids)] = [
        record.args
        for record in caplog.records
        if record.name.endswith("decontamination")
    ]
    assert (skipped_count, sorted(skipped_ids)) == (3, [4, 5, 6])


def test_empty_inputs_report_no_contamination(spark):
    assert (
        collect_tuples(
            find_contamination(
                documents(spark, []),
                create_df(spark, BENCHMARK_DDL, [(1, BENCHMARK_ITEM)]),
            )
        )
        == []
    )
    assert collect_tuples(
        find_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), create_df(spark, BENCHMARK_DDL, [])
        )
    ) == [(1, False, [])]


def test_report_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.casefold()
        for (text,) in read_parquet_rows(sample_dir, "benchmark", "text")
    ]
    doc_rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in doc_rows
    ]
    assert any(flagged for _, flagged in expected)
    assert_same_multiset(
        collect_tuples(
            contamination_report(spark, sample_dir), "doc_id", "contaminated"
        ),
        expected,
    )
