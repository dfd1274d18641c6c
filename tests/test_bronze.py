"""Tests for bronze ingestion of landing and standalone files, using synthetic data, some deliberately malformed."""

from __future__ import annotations

import csv
import json
import os

import pytest

from reelhouse.bronze.compaction import compact
from reelhouse.bronze.plain_files import import_csv, import_rate_responses
from reelhouse.bronze.tables import LOADED_AT, QUOTES, Bronze
from reelhouse.operators.schemas import SchemaMismatchError
from reelhouse.silver.movies import movie_info
from tests.support import assert_same_rows, march_timestamp, collect_tuples

FINANCIALS_HEADER = "id,budget,revenue"


def read_bronze_rows(lake, table_name):
    return collect_tuples(Bronze.open(lake.spark, lake.root.uri)[table_name])


def response(*rates):
    quotes = [
        {"cotacaoCompra": rate, "dataHoraCotacao": "2026-03-02"} for rate in rates
    ]
    return json.dumps({"@odata.context": "rates", "value": quotes}, indent=1)


def test_csv_import_maps_columns_by_header_and_is_idempotent_per_load_time(
    lake, tmp_path
):
    path = tmp_path / "metrics.csv"
    header = "\ufeffid,numVotes,averageRating,note,vote_count,vote_average,popularity"
    path.write_text(f'{header}\r\n1,6,"5,5",x,4,3,2\r\n', encoding="utf-8", newline="")
    for day in (30, 30, 31):
        import_csv(lake, "movies_metrics", str(path), march_timestamp(day))
    assert sorted(read_bronze_rows(lake, "movies_metrics")) == [
        ("1", "2", "3", "4", "5,5", "6", march_timestamp(day)) for day in (30, 31)
    ]
    with pytest.raises(SchemaMismatchError, match="budget"):
        import_csv(lake, "movies_financials", str(path), march_timestamp(30))


def test_imports_saved_rate_responses(lake, tmp_path):
    (tmp_path / "answer.json").write_text(response(5.1569))
    import_rate_responses(lake, str(tmp_path / "answer.json"), march_timestamp(30))
    assert read_bronze_rows(lake, QUOTES) == [
        (5.1569, "2026-03-02", march_timestamp(30))
    ]


def test_compaction_preserves_movie_info_output(spark, dirty_dir):
    raw_df = Bronze.open(spark, dirty_dir)["movies_info"]
    compacted_df = (
        compact(raw_df).withColumnRenamed("last_load", LOADED_AT).select(raw_df.columns)
    )
    assert compacted_df.count() < raw_df.count()
    assert_same_rows(
        collect_tuples(movie_info(compacted_df)), collect_tuples(movie_info(raw_df))
    )
