"""Tests for filtering a large log by query key, including key sets too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from fleetgauge.primitives import joins
from fleetgauge.schemas import QUERY_KEY
from tests.compare import assert_rows, collect_tuples


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_partition_size_stays_bounded_for_large_log(spark, fleet):
    for query in range(600):
        fleet.add("scans", query_id=query, copies=2)
    telemetry = fleet.telemetry(spark)
    expected = telemetry.scans.where("query_id % 10 <> 5")
    log = telemetry.query_log("scans", joins.KeyFilter(expected[QUERY_KEY]))
    assert_rows(log, expected)
    partition_ids = collect_tuples(log.select(F.spark_partition_id()))
    assert max(map(partition_ids.count, set(partition_ids))) <= 150


def test_query_exceeding_rows_per_task_retains_all_rows(spark, fleet):
    for query, copies in ((1, 2), (2, 150), (3, 150), (4, 2), (5, 2), (None, 150)):
        fleet.add("scans", query_id=query, copies=copies)
    telemetry = fleet.telemetry(spark)
    expected = telemetry.scans.where("query_id IN (1, 2, 5)")
    assert_rows(
        telemetry.query_log("scans", joins.KeyFilter(expected[QUERY_KEY])), expected
    )


@pytest.mark.parametrize("queries", ["1, 2, 5", "1, 4, 5", "6"])
def test_filtering_large_log_by_small_key_set_returns_exactly_matching_rows(
    spark, fleet, monkeypatch, queries
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    for query, copies in ((1, 60), (2, 150), (3, 150), (4, 60), (5, 60), (None, 150)):
        fleet.add("scans", query_id=query, copies=copies)
    telemetry = fleet.telemetry(spark)
    expected = telemetry.scans.where(f"query_id IN ({queries})")
    assert_rows(
        telemetry.query_log("scans", joins.KeyFilter(expected[QUERY_KEY])), expected
    )
