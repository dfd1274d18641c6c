"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from reelhouse.functions.text import PLACEHOLDERS
from reelhouse.reports.sketches import (
    QUANTILE_METRICS,
    approx_hot_keys,
    approx_metric_quantiles,
    approx_reviewer_reach,
)
from tests.support import run_sql, run_named_sql, collect_tuples


@pytest.fixture(params=["large_sample_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_reviewer_counts_are_within_tolerance(spark, data_dir):
    users_by_film = defaultdict(list)
    for review in run_named_sql(data_dir, "silver_reviews"):
        users_by_film[review["id_filme"]] += filter(None, [review["nome_usuario"]])
    film_ids = {
        film["sk_movie_id"]: film["id_filme"]
        for film in run_named_sql(data_dir, "catalogue_films")
    }
    users_by_group = defaultdict(list)
    for dimension, bridge_query in {
        "genre": "film_genres",
        "company": "film_companies",
    }.items():
        for film, label in map(dict.values, run_named_sql(data_dir, bridge_query)):
            users_by_group[dimension, label] += users_by_film[film_ids[film]]

    estimates = collect_tuples(approx_reviewer_reach(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(names)) for key, names in users_by_group.items() if names
    )
    for dimension, label, _, estimate in estimates:
        exact_count = len(set(users_by_group[dimension, label]))
        assert (
            abs(estimate - exact_count) <= max(0.05 * exact_count, 2) and estimate >= 1
        )


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    films = {
        film["sk_movie_id"]: film for film in run_named_sql(data_dir, "film_figures")
    }
    values = defaultdict(list)
    for film_genre in run_named_sql(data_dir, "film_genres"):
        for metric in QUANTILE_METRICS:
            if (value := films[film_genre["sk_movie_id"]][metric]) is not None:
                values[film_genre["nome_genero"], metric].append(float(value))

    estimates = collect_tuples(approx_metric_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, pct) for key in values for pct in (25, 50, 75, 95, 99)
    )
    for genre, metric, percentile, count, estimate in estimates:
        sorted_values = sorted(values[genre, metric])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percentile / 100
            <= max_rank + count / 100 + 1
        )


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    hot_keys = collect_tuples(approx_hot_keys(spark, data_dir))
    for qualified_name in (
        "movies_reviews.id",
        "movies_reviews.nome",
        "movies_info.tconst",
    ):
        values = collect_tuples(
            run_sql(
                data_dir,
                f"SELECT trim({qualified_name}, ' ') FROM {qualified_name.split('.')[0]}",
            )
        )
        exact_counts = Counter(
            value for (value,) in values if value and value.upper() not in PLACEHOLDERS
        )
        estimates = {
            key: (total, estimate)
            for column, key, total, estimate in hot_keys
            if column == qualified_name
        }
        row_count = exact_counts.total()
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * row_count
        } <= estimates.keys()
        for key, (total, estimate) in estimates.items():
            assert (
                total == row_count
                and exact_counts[key] >= 0.005 * row_count
                and abs(estimate - exact_counts[key]) <= 0.002 * row_count
            )
