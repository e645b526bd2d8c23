"""Tests for JDBC reads and writes, using a database embedded in the test JVM."""

import math
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from fleetgauge.plans.monitoring import monitoring_run
from fleetgauge.sinks.history import QueryHistory
from fleetgauge.sources.database import Database, extract_to_store, read_jdbc
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Store
from tests.compare import assert_rows, collect_tuples
from tests.fleet import at, create_df

SCHEMA = "cluster_name string, id bigint, name string, seconds double, ts timestamp_ntz"
SAMPLE_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 0, 1)


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.mark.parametrize(("split_by", "readers"), [(None, 1), ("id", 2), ("id", 7)])
def test_partitioned_read_does_not_lose_or_duplicate_rows(
    spark, database, output, split_by, readers
):
    rows = [
        ("c", n, "größe ", 0.5, SAMPLE_TIMESTAMP)
        for n in (None, -5, 0, 0, 1, 99, 2**40)
    ]
    create_df(spark, SCHEMA, [*rows, ("c", 3, None, -1.0, None)]).write.jdbc(
        database.url, "source_rows"
    )
    statement = 'SELECT * FROM source_rows WHERE "seconds" > 0'
    assert_rows(
        extract_to_store(
            Store(spark, output), "landed", database, statement, split_by, readers
        ),
        rows,
    )
    assert read_jdbc(
        spark, database, f"{statement} AND 1 = 0", split_by, readers
    ).isEmpty()


def get_partition_fractions(df):
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return [size / sum(sizes) for size in sizes]


def test_scan_log_read_has_balanced_partitions(spark, database, sample_data):
    scans_df = Telemetry.open(spark, sample_data("sf0.01")).scans.select("query_id")
    scans_df.write.jdbc(database.url, "scans")
    fractions = get_partition_fractions(
        read_jdbc(spark, database, "SELECT * FROM scans", "query_id")
    )
    assert len(fractions) == 8 and max(fractions) <= 1.25 / 8


@pytest.mark.parametrize("second", ["ts", "day"])
def test_skewed_and_null_keys_are_split_by_secondary_partition_column(
    spark, database, second
):
    ids = [None, 7, -(2**63), None, 7, 2**63 - 1]
    rows = [
        (ids[n % 6], at(days=n, microseconds=n), at(days=n).date()) for n in range(600)
    ]
    schema = "id long, ts timestamp_ntz, day date"
    create_df(spark, schema, rows).write.jdbc(database.url, "skewed")
    result_df = read_jdbc(spark, database, "SELECT * FROM skewed", ["id", second])
    assert max(get_partition_fractions(result_df)) <= 1.25 / 8
    new_rows = [
        (8, None, None),
        (7, at(days=-1), at(days=999).date()),
        (None, None, None),
    ]
    create_df(spark, schema, new_rows).write.jdbc(database.url, "skewed", "append")
    assert_rows(result_df, rows + new_rows)


def test_query_history_backfills_database_then_publishes_incrementally(
    spark, fleet, database, output
):
    def merge_poll(minute, is_published):
        history = QueryHistory(Store(spark, output))
        if is_published:
            history.publish_to(database)
        fleet.poll(minute).add("queue_state", snapshot_ts=at(minute), query_id=minute)
        history.update(fleet.telemetry(spark))
        return history.in_database(database).read().select("query_id", "state")

    merge_poll(0, is_published=False)
    merge_poll(1, is_published=False)
    assert_rows(
        merge_poll(2, is_published=True), [(0, "Done"), (1, "Done"), (2, "Running")]
    )
    database.execute(spark, """UPDATE query_history SET "state" = 'Not resent'""")
    assert_rows(
        merge_poll(3, is_published=True),
        [(0, "Not resent"), (1, "Not resent"), (2, "Done"), (3, "Running")],
    )


def test_repr_omits_connection_properties():
    # This is a dummy password.
    assert "made-up" not in repr(
        Database("jdbc:mysql://example.invalid/db", {"password": "made-up"})
    )
