"""Tests that every job with a reference SQL query matches DuckDB's result on skewed, dirty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from signalmill.cli import JOBS
from tests.support import (
    as_if_large,
    assert_matches_sql,
    get_physical_plan,
    get_sql_path,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]


def compare_jobs_with_sql(
    spark: SparkSession, data_dir: str, job_names: list[str]
) -> dict[str, Future]:
    """Return a future per job with its physical plan or comparison error. Small jobs mostly wait, so run them concurrently."""

    def compare_job(name: str) -> str:
        result = JOBS[name](spark, data_dir)
        assert_matches_sql(JOBS[name], result, data_dir)
        return get_physical_plan(result)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_job, name) for name in job_names}


def selected(request: pytest.FixtureRequest) -> list[str]:
    """Return the job names of the collected tests that use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


@pytest.fixture(scope="module")
def plain_runs(spark, rough, request):
    return compare_jobs_with_sql(spark, rough, selected(request))


@pytest.fixture(scope="module")
def split_runs(spark, rough, request):
    with as_if_large(spark):
        return compare_jobs_with_sql(spark, rough, selected(request))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql_without_slow_operators(plain_runs, name):
    plan = plain_runs[name].result()
    assert not [
        node
        for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
        if node in plan
    ]
