"""Tests for top-k maximum inner product search, using synthetic vectors."""

from __future__ import annotations

import numpy as np

from reelhouse.operators.inner_products import find_top_k_items
from tests.support import create_df, measure_shuffle_bytes, collect_tuples


def test_top_k_items_are_exact_without_shuffling_every_query_candidate_pair(spark):
    rng = np.random.default_rng(9)
    query_vectors, item_vectors = (
        np.rint(rng.normal(size=(row_count, 9)) * 64) / 128
        for row_count in (1000, 5000)
    )
    query_vectors[:, 0] = 1
    rankings = np.argsort(-query_vectors @ item_vectors.T, axis=1, kind="stable")[
        :, :12
    ].tolist()
    input_dfs = (
        create_df(
            spark, "asker int, vector array<double>", enumerate(query_vectors.tolist())
        ),
        create_df(
            spark, "item bigint, vector array<double>", enumerate(item_vectors.tolist())
        ),
        create_df(
            spark,
            "asker int, item bigint",
            [
                (query_id, item)
                for query_id, ranking in enumerate(rankings)
                for item in ranking[:2]
            ],
        ),
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_tuples(
            find_top_k_items(*input_dfs, count=10), "asker", "place", "item"
        ),
    )
    expected = [
        (query_id, rank, item)
        for query_id, ranking in enumerate(rankings)
        for rank, item in enumerate(ranking[2:], 1)
    ]
    assert sorted(actual) == expected
    assert shuffle_bytes < 4 * (query_vectors.nbytes + item_vectors.nbytes)
