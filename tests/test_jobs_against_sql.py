"""Tests that each job matches its reference SQL query, if it has one, and that all jobs handle empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapeyard.plans import discover_jobs, get_job_sql
from tests.support import HUGE_INPUT_SETTINGS, assert_same_rows, data_folder, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if get_job_sql(job))


@pytest.fixture(scope="class")
def result_of(request, spark):
    """Return a job result getter. The class's selected jobs run concurrently, as small jobs leave most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    futures = {}

    def get_result(name: str, folder: str, spark_conf: dict | None = None):
        if not futures:
            session = spark.newSession()
            for key, value in (spark_conf or {}).items():
                session.conf.set(key, value)
            with ThreadPoolExecutor(4) as pool:
                for job_name in selected_jobs:
                    futures[job_name] = pool.submit(
                        lambda job: job(session, folder).toArrow(), JOBS[job_name]
                    )
        return futures[name].result()

    return get_result


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestSampleMarket:
    def test_matches_sql(self, result_of, name):
        folder = data_folder("sf0.01")
        expected = run_sql(get_job_sql(JOBS[name]), folder)
        assert expected.num_rows > 0
        assert_same_rows(result_of(name, folder), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
class TestAwkwardTablesAsIfHuge:
    def test_matches_sql(self, result_of, awkward_snapshot, name):
        expected = run_sql(get_job_sql(JOBS[name]), awkward_snapshot)
        assert expected.num_rows > 0
        assert_same_rows(
            result_of(name, awkward_snapshot, HUGE_INPUT_SETTINGS), expected
        )


@pytest.mark.parametrize("name", sorted(JOBS))
class TestEmptyTables:
    def test_returns_no_rows_except_global_aggregates(
        self, result_of, empty_snapshot, name
    ):
        if name in JOBS_WITH_SQL:
            assert_same_rows(
                result_of(name, empty_snapshot),
                run_sql(get_job_sql(JOBS[name]), empty_snapshot),
            )
        else:
            assert result_of(name, empty_snapshot).num_rows == 0
