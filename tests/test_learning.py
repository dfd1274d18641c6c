"""Test that the models beat naive baselines on held-out data and produce predictions for edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest

from reelhouse.learning.revenue import estimate_missing_revenue
from reelhouse.learning.tastes import (
    recommend_top_unseen,
    fit_rating_model,
    predict_user_ratings,
    recommend_movies,
)
from reelhouse.learning.texts import (
    estimate_rating_from_comment,
    suggest_genre_from_synopsis,
)
from tests.support import (
    create_df,
    march_timestamp,
    row,
    run_named_sql,
    collect_tuples,
    write_tables,
)


def error_relative_to_mean_baseline(
    results: list[tuple[bool, float | None, float]],
) -> float:
    """Return the held-out RMSE of ``(held_out, label, prediction)`` rows divided by that of the training mean."""
    labeled = [result for result in results if result[1] is not None]
    train_mean = fmean(label for held_out, label, _ in labeled if not held_out)
    labels, predictions = zip(
        *((label, prediction) for held_out, label, prediction in labeled if held_out)
    )
    return math.dist(labels, predictions) / math.dist(
        labels, [train_mean] * len(labels)
    )


def test_revenue_estimates_beat_mean_baseline(spark, large_sample_dir):
    films = collect_tuples(
        estimate_missing_revenue(spark, large_sample_dir),
        "held_out",
        "receita_usd",
        "estimated_usd",
    )
    log_revenues = [
        (held_out, math.log(actual), math.log(estimate))
        for held_out, actual, estimate in films
        if actual
    ]
    assert error_relative_to_mean_baseline(log_revenues) < 0.8


def test_every_released_film_gets_a_revenue_estimate(spark, dirty_dir):
    estimates = dict(
        collect_tuples(
            estimate_missing_revenue(spark, dirty_dir), "id_filme", "estimated_usd"
        )
    )
    films = run_named_sql(dirty_dir, "catalogue_films")
    assert estimates.keys() == {
        film["id_filme"] for film in films if film["status_filme"] == "Lançado"
    }
    assert all(0 < estimate < math.inf for estimate in estimates.values())


@pytest.mark.parametrize(
    "learned, expected", [("100", pytest.approx(100)), (None, None)]
)
def test_held_out_revenue_is_excluded_from_training(spark, tmp_path, learned, expected):
    data_dir = write_tables(
        tmp_path,
        movies_info=[row(film_id, status="Released") for film_id in (1, 5)],
        movies_financials=[row(1, revenue=learned), row(5, revenue="9B")],
    )
    assert (
        collect_tuples(estimate_missing_revenue(spark, data_dir), "estimated_usd")
        == [(expected,)] * 2
    )


def test_suggested_genres_beat_most_frequent_genre_baseline(spark, large_sample_dir):
    films = suggest_genre_from_synopsis(spark, large_sample_dir).collect()
    ((top_genre, _),) = Counter(
        genre for film in films if not film.held_out for genre in film.genres
    ).most_common(1)
    test_set = [film for film in films if film.held_out and film.genres]
    assert (
        fmean(
            (film.suggested_genre in film.genres) - (top_genre in film.genres)
            for film in test_set
        )
        > 0.2
    )


def test_genre_model_uses_full_synopses_and_excludes_held_out_films_from_training(
    spark, tmp_path
):
    horror_ids = range(1, 40, 5)
    western_ids = range(2, 50, 5)
    held_out_ids = range(5, 100, 5)
    films = {
        **dict.fromkeys(horror_ids, ("A ghost.", "Horror")),
        **dict.fromkeys(western_ids, ("A ranch.", "Western")),
        **dict.fromkeys(held_out_ids, ("A song.", "Music")),
        3: ("and so on " * 2000 + "a GHOST", None),
        4: ("?!", None),
        8: (None, "War"),
    }
    data_dir = write_tables(
        tmp_path,
        movies_info=[
            row(film_id, overview=synopsis) for film_id, (synopsis, _) in films.items()
        ],
        credits_and_tags=[
            row(film_id, genres=genre) for film_id, (_, genre) in films.items()
        ],
    )
    suggested = dict(
        collect_tuples(
            suggest_genre_from_synopsis(spark, data_dir), "id_filme", "suggested_genre"
        )
    )
    assert suggested == dict.fromkeys([*horror_ids, 3], "Horror") | dict.fromkeys(
        [*western_ids, *held_out_ids, 4], "Western"
    )


def test_ratings_estimated_from_comments_beat_mean_baseline(spark, sample_dir):
    reviews = collect_tuples(
        estimate_rating_from_comment(spark, sample_dir),
        "held_out",
        "nota_usuario",
        "estimated_rating",
    )
    assert error_relative_to_mean_baseline(reviews) < 0.8


def test_every_distinct_commented_review_is_scored_by_comment_text_only(
    spark, dirty_dir
):
    estimates = collect_tuples(estimate_rating_from_comment(spark, dirty_dir))
    reviews = {
        tuple(review.values())
        for review in run_named_sql(dirty_dir, "stream_review_dedup")
    }
    commented = [
        review
        for review in reviews
        if review[0] is not None and review[3] != "Sem comentário"
    ]
    assert Counter(review[:4] for review in estimates) == Counter(commented)
    assert len({(review[3], review[5]) for review in estimates}) == len(
        {review[3] for review in commented}
    )
    assert all(0 <= review[5] <= 10 for review in estimates)


@pytest.mark.parametrize("learned, expected", [("2", pytest.approx(2)), (None, None)])
def test_held_out_comments_are_excluded_from_training(
    spark, tmp_path, learned, expected
):
    reviews = [
        row(1, nota=learned, comentario="fraco"),
        row(5, nota="10", comentario="ótimo"),
    ]
    estimates_df = estimate_rating_from_comment(
        spark, write_tables(tmp_path, movies_reviews=reviews)
    )
    assert collect_tuples(estimates_df, "estimated_rating") == [(expected,)] * 2


def test_predicted_ratings_beat_mean_baseline(spark, sample_dir):
    predictions = collect_tuples(
        predict_user_ratings(spark, sample_dir),
        "held_out",
        "rating",
        "predicted_rating",
    )
    assert error_relative_to_mean_baseline(predictions) < 0.9
    assert all(0 <= predicted <= 10 for *_, predicted in predictions)


def test_user_film_pairs_first_rated_in_last_three_days_are_held_out(spark, tmp_path):
    reviews = [
        *(
            row(1, march_timestamp(day), nome="ana", nota=rating)
            for day, rating in [(7, "2"), (8, "2.0"), (9, "4")]
        ),
        row(2, march_timestamp(8, 0), nome="bo", nota="10"),
        row(2, march_timestamp(2), nome="bo", nota="bad"),
        row(2, march_timestamp(10), nome=" ", nota="1"),
    ]
    predictions = sorted(
        collect_tuples(
            predict_user_ratings(spark, write_tables(tmp_path, movies_reviews=reviews))
        )
    )
    assert predictions == [
        ("ana", 1, False, 3.0, pytest.approx(3)),
        ("bo", 2, True, 10.0, pytest.approx(3)),
    ]


def generate_two_cluster_ratings(rng: Random) -> list[tuple[str, int, float]]:
    """Generate synthetic ratings that are high when user and film ID parity match. Each user rates half the films."""
    return [
        (f"user {user_id}", film_id, 9.0 if user_id % 2 == film_id % 2 else 2.0)
        for user_id in range(60)
        for film_id in rng.sample(range(40), 20)
    ]


def test_rating_model_learns_opposite_user_preferences(spark):
    ratings = generate_two_cluster_ratings(Random(1))
    ddl = "nome_usuario string, id_filme bigint, rating double"
    model = fit_rating_model(
        create_df(spark, ddl, [record for i, record in enumerate(ratings) if i % 10])
    )
    labels, predictions = zip(
        *collect_tuples(
            model.predict(create_df(spark, ddl, ratings[::10])),
            "rating",
            "predicted_rating",
        )
    )
    assert math.dist(labels, predictions) < 0.5 * math.dist(labels, [5.5] * len(labels))


def test_recommendations_match_user_preferences(spark, tmp_path):
    reviews = [
        row(film_id, nome=user, nota=str(rating))
        for user, film_id, rating in generate_two_cluster_ratings(Random(2))
    ]
    data_dir = write_tables(
        tmp_path,
        movies_info=[row(film_id) for film_id in range(40)],
        movies_reviews=reviews,
    )
    recommendations = collect_tuples(
        recommend_movies(spark, data_dir, count=3), "nome_usuario", "id_filme"
    )
    assert len(recommendations) == 180
    assert (
        fmean(
            int(user.split()[1]) % 2 == film_id % 2 for user, film_id in recommendations
        )
        > 0.95
    )


@pytest.mark.parametrize("data", ["sample_dir", "dirty_dir"])
def test_recommends_up_to_ten_unseen_catalogue_films_per_reviewer(request, spark, data):
    data_dir = request.getfixturevalue(data)
    catalogue_ids = {
        film["id_filme"] for film in run_named_sql(data_dir, "catalogue_films")
    }
    seen_by_user = defaultdict(set)
    recommendations = defaultdict(dict)
    for review in run_named_sql(data_dir, "silver_reviews"):
        seen_by_user[review["nome_usuario"]].add(review["id_filme"])
    for user, rank, film in collect_tuples(
        recommend_movies(spark, data_dir), "nome_usuario", "place", "id_filme"
    ):
        recommendations[user][film] = rank

    assert all(user and user in seen_by_user for user in recommendations)
    for user in filter(None, seen_by_user):
        unseen_ids = catalogue_ids - seen_by_user[user]
        assert recommendations[user].keys() <= unseen_ids
        assert sorted(recommendations[user].values()) == list(
            range(1, min(10, len(unseen_ids)) + 1)
        )


def test_recommendations_match_brute_force_top_ten(spark, sample_dir):
    reviews = map(dict.values, run_named_sql(sample_dir, "silver_reviews"))
    ratings = {
        (user, film_id): rating
        for film_id, user, rating, *_ in reviews
        if user and film_id
    }
    seen_df = create_df(
        spark,
        "nome_usuario string, id_filme bigint, rating double",
        [(*k, v) for k, v in ratings.items()],
    )
    model = fit_rating_model(seen_df.dropna())
    film_ids, biases, film_factors = map(
        np.array, zip(*sorted(collect_tuples(model.films)))
    )
    expected = set()
    for user, user_factors in collect_tuples(model.users, "nome_usuario", "taste"):
        ranked_ids = film_ids[
            np.argsort(-(biases + film_factors @ user_factors), kind="stable")
        ].tolist()
        expected.update(
            [
                (user, film_id)
                for film_id in ranked_ids
                if (user, film_id) not in ratings
            ][:10]
        )
    actual = set(
        collect_tuples(
            recommend_top_unseen(model, seen_df, model.films, 10),
            "nome_usuario",
            "id_filme",
        )
    )
    assert len(actual & expected) > 0.999 * len(expected)
