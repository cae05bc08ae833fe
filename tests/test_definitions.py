"""Test that every job with an exact result matches the schema and rows of its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest

from namepoll.catalog import JOBS
from namepoll.definitions import has_sql_definition, load_sql_definition
from namepoll.sources.days import filter_days
from tests import awkward
from tests.support import assert_matches_sql_definition, run_sql

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]

# Query planning dominates runtime on small tables, so run several jobs concurrently.
_MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="module")
def comparisons(request, spark, strained_spark, supplied_dir, awkward_dir, empty_dir):
    """Submit all selected comparisons up front and yield their futures, keyed by (job, dataset)."""
    inputs = {
        "supplied": (spark, supplied_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(job, dataset):
        session, data_dir = inputs[dataset]
        return assert_matches_sql_definition(
            JOBS[job](session, data_dir), data_dir, job
        )

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in selected
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(comparisons, job, tables):
    row_count = comparisons[job, tables].result()
    if tables == "awkward":
        assert row_count > 0


def test_jobs_without_sql_definition_accept_empty_tables(spark, empty_dir):
    jobs_without_sql = [name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        row_counts = pool.map(
            lambda job: JOBS[job](spark, empty_dir).count(), jobs_without_sql
        )
    assert dict(zip(jobs_without_sql, row_counts)) == dict.fromkeys(jobs_without_sql, 0)


@pytest.fixture(scope="module")
def one_day_runs(request, spark, awkward_dir):
    """Yield a future per selected job with its single-day rows and that day's rows from a full run."""
    day = awkward.DAYS[3]

    def run_job(job):
        single_day_rows = JOBS[job](spark, awkward_dir, days=[day]).collect()
        if job in JOBS_WITH_SQL_DEFINITION:
            reference_sql = (
                f"SELECT * FROM ({load_sql_definition(job)}) WHERE pdate = '{day}'"
            )
            return single_day_rows, run_sql(awkward_dir, reference_sql)
        return (
            single_day_rows,
            filter_days(JOBS[job](spark, awkward_dir), [day]).collect(),
        )

    selected = [
        test for test in request.session.items if "one_day_runs" in test.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in selected)
        }
        pool.shutdown(cancel_futures=True)
