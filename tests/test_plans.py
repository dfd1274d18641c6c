"""Test the physical plan properties that determine whether a job scales to 1,000x the data."""

from __future__ import annotations

import re

import pytest

from reelhouse.bronze.tables import QUOTES, Bronze
from reelhouse.jobs import all_jobs
from reelhouse.silver.credits import credits
from reelhouse.silver.engagement import engagement
from reelhouse.silver.financials import dollar_figures, financials
from reelhouse.silver.movies import movie_info
from reelhouse.silver.rates import get_closing_quotes
from reelhouse.silver.reviews import reviews
from tests.support import physical_plan, settings

REPORT_JOBS = [
    name
    for name, job in all_jobs().items()
    if job.__module__.startswith("reelhouse.reports")
]


@pytest.fixture
def bronze(spark, sample_dir):
    """Yield the sample bronze tables with automatic broadcast joins disabled to simulate large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield Bronze.open(spark, sample_dir)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    spark, bronze, sample_dir, name
):
    plan = physical_plan(all_jobs()[name](spark, sample_dir))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "source, survivors",
    [
        ("movies_info", movie_info),
        ("movies_metrics", engagement),
        ("movies_financials", dollar_figures),
    ],
)
def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    bronze, source, survivors
):
    _, pre_shuffle_plan = physical_plan(survivors(bronze[source])).split(
        "Exchange hashpartitioning"
    )
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_credits_use_one_scan_and_one_shuffle_for_all_roles(bronze):
    plan = physical_plan(credits(bronze["credits_and_tags"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_reviews_are_hash_partitioned_by_all_content_columns(bronze):
    plan = physical_plan(reviews(bronze["movies_reviews"]))
    assert re.search(
        r"hashpartitioning\(id#\d+, nome#\d+, nota#\d+, comentario#\d+", plan
    )


def test_latest_exchange_rate_uses_subquery_instead_of_join(bronze):
    plan = physical_plan(
        financials(bronze["movies_financials"], get_closing_quotes(bronze[QUOTES]))
    )
    assert "Subquery" in plan and "Join" not in plan
