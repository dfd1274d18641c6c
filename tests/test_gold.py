"""Tests for the gold star schema, documents and business queries, using synthetic movies."""

from __future__ import annotations

from datetime import date

import pytest
from reelhouse.gold.export import WIDE_MOVIES, movie_wide_export
from reelhouse.gold.stable_keys import add_new_people
from reelhouse.gold.star import gold_dim_movies, gold_fact_performance
from tests.support import (
    march_timestamp,
    create_raw_df,
    row,
    collect_tuples,
    write_tables,
)

DOCUMENT_SOURCES = ("movies_info", "movies_financials", "credits_and_tags")


def test_each_movie_has_one_surrogate_key_and_one_fact_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies_info=[
            row(1300, tconst="a"),
            row(1300, tconst="b"),
            row(999),
            row("junk"),
        ],
        movies_financials=[
            row("1300", revenue="5"),
            row("1300.0", revenue="7"),
            row(4, revenue="9"),
        ],
    )
    assert sorted(
        collect_tuples(gold_dim_movies(spark, data_dir), "sk_movie_id", "id_filme")
    ) == [(1, "999"), (2, "1300")]
    assert sorted(
        collect_tuples(
            gold_fact_performance(spark, data_dir), "sk_movie_id", "receita_usd"
        )
    ) == [(1, None), (2, 7)]


def test_person_surrogate_keys_are_stable_across_incremental_loads(spark, lake):
    first_batch_df = create_raw_df(
        spark,
        "credits_and_tags",
        [row(1, march_timestamp(2), cast_names="Zu", directors="Al")],
    )
    second_batch_df = create_raw_df(
        spark, "credits_and_tags", [row(2, march_timestamp(3), cast_names="Zu,Bo,Al")]
    )
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        people_df = add_new_people(lake, batch_df)
    expected = [
        (1, "Zu", "Ator"),
        (2, "Al", "Diretor"),
        (3, "Al", "Ator"),
        (4, "Bo", "Ator"),
    ]
    assert (
        sorted(collect_tuples(people_df, "sk_person_id", "nome_pessoa", "tipo_pessoa"))
        == expected
    )


def test_export_overwrites_all_previous_partitions(spark, lake, tmp_path):
    for i, movies in enumerate(
        [
            [row(1, release_date="2020-01-05")],
            [row(2, release_date="2021-01-05"), row(3)],
        ]
    ):
        export_df = movie_wide_export(
            spark, write_tables(tmp_path / str(i), movies_info=movies), lake.root.uri
        )
    assert sorted(
        collect_tuples(export_df, "id_filme", "ano_lancamento", "genres")
    ) == [(2, 2021, []), (3, None, [])]
    assert (lake.location(WIDE_MOVIES) / "ano_lancamento=2021").exists()
