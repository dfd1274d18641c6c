"""Compare blocked matrix factorisation with reference alternating least squares (ALS), using synthetic ratings."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import cos, sin

from reelhouse.learning import tastes
from tests.support import create_df, measure_shuffle_bytes, collect_tuples


@pytest.mark.parametrize("blocks", [1, 5])
def test_factors_match_reference_als_with_skewed_user_and_item(spark, blocks):
    rng = np.random.default_rng(10)
    ratings = rng.normal(size=(40, 30))
    observed = rng.random((40, 30)) < 0.05
    observed[0] = observed[:, 0] = True

    def solve_factors(
        values: np.ndarray, masks: np.ndarray, fixed_factors: np.ndarray
    ) -> np.ndarray:
        systems = [(fixed_factors[mask], row[mask]) for row, mask in zip(values, masks)]
        return np.array(
            [
                np.linalg.solve(a.T @ a + 0.3 * len(a) * np.eye(2), a.T @ b)
                for a, b in systems
            ]
        )

    item_factors = np.stack([np.sin(np.arange(30)), np.cos(np.arange(30))], axis=1)
    for _ in range(2):
        item_factors = solve_factors(
            ratings.T, observed.T, solve_factors(ratings, observed, item_factors)
        )

    rows = [
        (user, item, float(ratings[user, item]))
        for user, item in np.argwhere(observed).tolist()
    ]
    ratings_df = create_df(spark, "user bigint, item bigint, rating double", rows)
    factor_dfs = tastes.factorise(
        ratings_df, lambda item: [sin(item), cos(item)], 2, 0.3, blocks
    )
    for factor_df, expected in zip(
        factor_dfs, (solve_factors(ratings, observed, item_factors), item_factors)
    ):
        np.testing.assert_allclose(
            [factors for _, factors in sorted(collect_tuples(factor_df))],
            expected,
            atol=1e-12,
        )


def test_ratings_are_not_reshuffled_every_iteration(spark):
    rng = Random(11)
    ratings = [
        (f"user {user}", movie_id, 10 * rng.random())
        for user in range(200)
        for movie_id in range(100)
    ]
    ratings_df = create_df(
        spark, "nome_usuario string, id_filme bigint, rating double", ratings
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: tastes.fit_rating_model(ratings_df)
    )
    assert shuffle_bytes < 150 * len(ratings)
