"""Tests that every job with an exact result matches its reference SQL query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge.jobs import batch_jobs
from tests.compare import assert_matches_sql

JOBS = batch_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

SNAPSHOT_REPORTS = [
    "user_activity",
    "queue_metrics",
    "query_profile",
    "query_scan_profile",
    "schema_disk_usage",
    "table_usage",
    "node_health",
]


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle on so few rows."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, awkward).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_cases(awkward, awkward_results, name):
    assert_matches_sql(awkward_results[name].result(), awkward, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SNAPSHOT_REPORTS)
def test_job_matches_sql_on_sample_data(spark, sample_data, name):
    source = sample_data("sf0.01")
    assert_matches_sql(JOBS[name](spark, source), source, SQL_STATEMENTS[name])


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    approx_jobs = {
        "queue_wait_percentiles",
        "scan_time_percentiles",
        "node_metric_percentiles",
        "table_distinct_readers",
    }
    ml_jobs = {
        "spill_risk_model",
        "runtime_model",
        "workload_classes",
        "slowdown_causes",
        "table_design_advice",
    }
    export_jobs = {"gauge_export", "points_to_json", "write_points"}
    assert set(JOBS) - set(SQL_STATEMENTS) == approx_jobs | ml_jobs | export_jobs
