"""Test that each job with a reference SQL file matches the result of running that SQL in DuckDB.

On small tables, single-threaded query planning dominates the runtime, so jobs run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from harvestlens.catalog import all_jobs, sql_files
from tests.helpers import TINY_LIMITS, assert_matches_sql, configured

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]

# Together, these jobs cover every salted, range-sorted and size-routed code path.
JOBS_COVERING_FALLBACK_PATHS = {
    "country_alias_suggestions",
    "harmonize_panels",
    "requested_readings",
    "station_adjusted_rainfall",
    "station_outliers",
    "training_transactions",
}

# These jobs return rows even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "result_extents": 1,
    "support_threshold_sweep": 25,
    "wide_cell_audit": 157,
}


def run_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Run jobs whose tests use the requesting fixture and return Arrow table futures by name."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            n: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[n])
            for n in names
        }


@pytest.fixture(scope="module")
def usual_runs(request, spark, mixed_dir):
    return run_selected_jobs(request, spark, mixed_dir)


@pytest.fixture(scope="module")
def cramped_runs(request, spark, odd_dir):
    with configured(spark, TINY_LIMITS):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(
            name,
            marks=(
                () if name in JOBS_COVERING_FALLBACK_PATHS else pytest.mark.exhaustive
            ),
        )
        for name in JOBS_WITH_SQL
    ],
)
def test_job_matches_reference_sql_on_fallback_paths(cramped_runs, odd_dir, name):
    assert_matches_sql(cramped_runs[name].result(), odd_dir, name)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(empty_runs, name):
    assert len(empty_runs[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
