"""Check each job that has a reference SQL query against DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import assert_same_rows, run_expected_sql
from wardlens.plans import expected_sql
from wardlens.plans.catalog import JOBS

JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if name in expected_sql.names()]


@pytest.fixture(
    scope="module", params=["medium_tables", "rough_tables", "empty_tables"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Yield futures keyed by selected job name. Small jobs mostly wait, so they run concurrently."""
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(folder, results, name):
    assert_same_rows(results[name].result(), run_expected_sql(folder, name))
