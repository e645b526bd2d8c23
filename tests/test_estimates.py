"""Tests that approximate percentiles and distinct counts stay within their documented error bounds."""

from random import Random

import pytest

from fleetgauge.plans import nodes, nodes_sql, queues, queues_sql, scans, scans_sql
from tests.compare import run_sql, collect_tuples
from tests.fleet import at

RANK_ERROR = 0.005


def assert_quantiles(result_df, source, statement):
    groups = {
        (key1, key2): values
        for key1, key2, values in collect_tuples(run_sql(source, statement))
    }
    rows = collect_tuples(result_df)
    assert len(rows) == len(groups) > 0
    for key1, key2, n_values, max_value, *estimates in rows:
        values = groups[key1, key2]
        assert (n_values, max_value) == (len(values), max(values))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + RANK_ERROR) * n_values
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - RANK_ERROR) * n_values
            )


def assert_reader_estimates_within_tolerance(result_df, source):
    exact = {
        row[:4]: row[4:]
        for row in collect_tuples(run_sql(source, scans_sql.EXACT_DISTINCT_READERS))
    }
    estimated = {row[:4]: row[4:] for row in collect_tuples(result_df)}
    assert estimated.keys() == exact.keys() and exact
    for key, exact_counts in exact.items():
        for estimate, exact_count in zip(estimated[key], exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(2, 0.04 * exact_count)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queues.queue_wait_percentiles, queues_sql.QUEUE_WAITS),
        (scans.scan_time_percentiles, scans_sql.SCAN_DURATIONS),
        (nodes.node_metric_percentiles, nodes_sql.NODE_METRIC_VALUES),
    ],
    ids=["waits", "scans", "hardware"],
)
def test_percentiles(spark, awkward, sample_data, job, statement):
    for source in (awkward, sample_data("sf0.01")):
        assert_quantiles(job(spark, source), source, statement)


def test_distinct_readers(spark, awkward):
    assert_reader_estimates_within_tolerance(
        scans.table_distinct_readers(spark, awkward), awkward
    )


def test_sketch_estimates_stay_within_tolerance_at_high_cardinality(
    spark, configure, fleet
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    for i in range(90_000):
        day = -rng.randrange(35)
        timestamps = {
            "starttime": at(days=day),
            "endtime": at(days=day, seconds=rng.paretovariate(1)),
        }
        fleet.add("scans", query_id=i // 2, userid=rng.randrange(20_000), **timestamps)
    source = fleet.deliver()
    assert_quantiles(
        scans.scan_time_percentiles(spark, source), source, scans_sql.SCAN_DURATIONS
    )
    assert_reader_estimates_within_tolerance(
        scans.table_distinct_readers(spark, source), source
    )
