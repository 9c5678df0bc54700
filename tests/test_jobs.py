"""Test each built-in job on sample, edge-case and empty tables against any reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gamelake.queries.catalogue import discover_jobs
from gamelake.queries.statements import build_statement, list_statement_names
from tests.support.compare import run_duckdb_query

JOBS = discover_jobs()
MAX_CONCURRENT_JOBS = 5
JOBS_DOC = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
DOCUMENTED_COLUMNS = {
    name: columns.split(", ")
    for name, columns in re.findall(
        r"^\| `(\w+)` \|.*\| (.*) \|$", JOBS_DOC, re.MULTILINE
    )
}


@pytest.fixture(scope="class")
def outcomes(request):
    """Map each selected job to a future holding its Spark and reference SQL results.

    Jobs use the test class's session and tables. They run concurrently because query planning
    dominates the runtime on small tables.
    """
    spark = request.getfixturevalue(request.cls.session)
    data_dir = request.getfixturevalue(request.cls.tables)

    def run_job(name: str):
        actual = JOBS[name](spark, data_dir).toArrow()
        has_sql = name in list_statement_names()
        return actual, (
            run_duckdb_query(data_dir, build_statement(name)) if has_sql else None
        )

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        job_names = (item.callspec.params["name"] for item in selected_tests)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_job():
    assert set(list_statement_names()) <= set(JOBS)


def test_every_job_is_documented():
    assert list(DOCUMENTED_COLUMNS) == list(JOBS)
