"""End-to-end CLI tests, from input files to query results, using synthetic movies."""

from __future__ import annotations

import re

import pytest

from reelhouse import cli
from reelhouse.jobs import all_jobs
from tests.support import write_landing_file


@pytest.fixture
def reelhouse(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_lists_every_job_with_description(reelhouse):
    lines = [line.split(maxsplit=1) for line in reelhouse("jobs").splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_loads_imported_and_landing_files_into_gold(spark, reelhouse, tmp_path):
    lake_dir = tmp_path / "lake"
    header = (
        "id,tconst,title,original_title,release_date,runtime,original_language,status"
    )
    (tmp_path / "money.csv").write_text("id,revenue,budget\n1,2.5M,1M\n")
    write_landing_file(
        tmp_path / "landing",
        "movies_info",
        f"{header},overview,tagline\n1,wk1,Mar Alto\n",
    )
    (tmp_path / "landing/movies_reviews.csv").write_text(
        "id,nome,nota,comentario\n1,ana,8,bom\n"
    )
    reelhouse("import", "--lake", lake_dir, "movies_financials", tmp_path / "money.csv")
    reelhouse(
        "run",
        "--lake",
        lake_dir,
        "--landing",
        tmp_path / "landing",
        "--publish",
        "daily_",
    )

    query = "SELECT titulo, lucro_usd FROM gold.dim_movies JOIN gold.fact_movies_performance USING (sk_movie_id)"
    assert "|Mar Alto|1500000.00|" in reelhouse("sql", "--lake", lake_dir, query)
    assert reelhouse("checks", "--lake", lake_dir).count("true") == 19
    assert (
        spark.table("daily_gold.dim_reviews").count()
        == spark.table("daily_bronze.tb_movies_reviews").count()
        == 1
    )
