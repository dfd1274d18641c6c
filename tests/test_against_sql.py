"""Compare job output with reference SQL run in DuckDB, on sample, dirty and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse.jobs import all_jobs
from reelhouse.statements import has_statement
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name in all_jobs() if has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if not has_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases. Small jobs leave most cores idle, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return all_jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "dirty_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(), request.getfixturevalue(data), name
    )
