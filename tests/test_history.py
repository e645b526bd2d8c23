"""Tests for incremental history merges with in-order and out-of-order polls."""

import pytest

from fleetgauge.sinks.history import (
    AppendOnlyScanHistory,
    QueryHistory,
    ScanHistory,
    TableHistory,
)
from fleetgauge.store import Store, Table
from tests.compare import assert_rows, collect_tuples
from tests.fleet import at


def seen(fleet, minute, query=1, user=None, spills=0, **overrides):
    fleet.add("queue_state", snapshot_ts=at(minute), query_id=query, **overrides)
    for _ in range(spills):
        fleet.add(
            "query_steps",
            snapshot_ts=at(minute),
            query_id=query,
            userid=user,
            is_diskbased="t",
        )


def test_queries_close_when_absent_and_retain_totals_when_reopened(
    spark, fleet, output
):
    fleet.poll(0, cluster_name="quiet").add("queue_state", cluster_name="quiet")
    closed = []
    for minute, queries in enumerate(([1, 2], [], [1])):
        fleet.poll(minute).poll(minute + 0.5, ok=False)
        for query in queries:
            seen(fleet, minute, query, spills=1)
        history = QueryHistory(Store(spark, output))
        history.update(fleet.telemetry(spark))
        closed.append(
            {
                query
                for (query,) in collect_tuples(
                    history.read().where("state = 'Done'"), "query_id"
                )
            }
        )
    assert closed == [set(), {1, 2}, {2}]
    totals = history.read("c").select("query_id", "num_diskhits", "last_modified_on")
    assert_rows(totals, [(1, 2, at(2)), (2, 1, at(0))])
    assert_rows(history.read("quiet").select("state"), [("Running",)])


def test_late_poll_adds_disk_hits_and_user_without_overwriting_newer_values(
    spark, fleet, output
):
    for oid, name in ((1, "ann"), (2, "bo")):
        fleet.add("catalog_objects", kind="user", oid=oid, object_name=name)
    history = QueryHistory(Store(spark, output))
    for minute, user in ((9, None), (5, 1), (2, 2)):
        seen(
            fleet.poll(minute), minute, user=user, spills=1, exec_time=minute * 500_000
        )
        seen(fleet, minute, query=minute)
        history.update(fleet.telemetry(spark))
    assert_rows(
        history.read().select(
            "query_id", "state", "username", "exec_time", "num_diskhits"
        ),
        [
            (1, "Running", "ann", 4.5, 3),
            (9, "Running", "NULL", 0.0, 0),
            (5, "Done", "NULL", 0.0, 0),
            (2, "Done", "NULL", 0.0, 0),
        ],
    )


def test_interrupted_merge_leaves_history_readable_and_retry_is_idempotent(
    spark, fleet, output, monkeypatch
):
    def read_disk_hits():
        return collect_tuples(QueryHistory(Store(spark, output)).read(), "num_diskhits")

    def write_then_fail(table, df):
        table.append(df)
        raise InterruptedError

    seen(fleet.poll(0), 0, spills=1)
    QueryHistory(Store(spark, output)).update(fleet.telemetry(spark))
    seen(fleet.poll(0, 1), 1, spills=2)
    telemetry = fleet.telemetry(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", write_then_fail)
        QueryHistory(Store(spark, output)).update(telemetry)
    assert read_disk_hits() == [(1,)]

    for _ in range(2):
        QueryHistory(Store(spark, output)).update(telemetry)
    assert read_disk_hits() == [(3,)]
    assert Store(spark, output).version.number == 2


def test_scan_history_keeps_first_start_time_and_latest_metrics(spark, fleet, output):
    merged = ScanHistory(Store(spark, f"{output}/a"))
    appended = AppendOnlyScanHistory(Store(spark, f"{output}/b"))
    fleet.add("scans", starttime=at(0), row_count=10).add(
        "scans", starttime=at(1), row_count=30
    )
    for minute, start_time in ((1, at(-1)), (0, None)):
        seen(fleet.poll(minute), minute, wlm_start_time=start_time)
        telemetry = fleet.telemetry(spark)
        merged.update(telemetry)
        appended.update(telemetry)
    assert_rows(
        merged.read().select("query_start_time", "rows_scan", "last_modified_on"),
        [(None, 20.0, at(1))],
    )
    assert_rows(
        appended.read().select("rows_scan", "last_modified_on"),
        [(10.0, at(0)), (20.0, at(1))],
    )


@pytest.mark.parametrize(
    ("mode", "kept", "no_scans"),
    [("upsert", 9.0, None), ("insert_only", 5.0, 19700101)],
)
def test_table_history_retains_dropped_tables_and_merges_late_snapshots(
    spark, fleet, output, mode, kept, no_scans
):
    history = TableHistory(Store(spark, output), mode)
    for minute in (5, 9, 1):
        for name in ("t", f"only {minute}"):
            fleet.poll(minute).add(
                "table_info",
                snapshot_ts=at(minute),
                table_name=name,
                pct_used=float(minute),
            )
        history.update(fleet.telemetry(spark))
    assert_rows(
        history.read().select("tablename", "pct_mem_used", "m1_num_scan"),
        [
            ("t", kept, no_scans),
            ("only 5", 5.0, no_scans),
            ("only 9", 9.0, no_scans),
            ("only 1", 1.0, no_scans),
        ],
    )
