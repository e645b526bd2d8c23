"""Tests that scan profile jobs scale the task count with the row count, keeping task size bounded."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import batch_jobs
from fleetgauge.operators import profiles
from fleetgauge.primitives import joins
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.fleet import at

JOBS = batch_jobs()
QUERY_IDS = range(300)
TASK_ROWS = 100
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def run(spark, fleet, monkeypatch):
    """Return a function that runs a job on two polls of many queries and checks one step's output partition sizes."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", TASK_ROWS)
    for minute, is_rrscan, row_count, seconds in ((-1, "t", 10, 2), (1, "f", 30, 4)):
        fleet.poll(minute)
        scan_times = {"starttime": at(minute), "endtime": at(minute, seconds=seconds)}
        for query_id in QUERY_IDS:
            fleet.add("queue_state", query_id=query_id, snapshot_ts=at(minute))
            fleet.add(
                "scans",
                copies=2,
                query_id=query_id,
                is_rrscan=is_rrscan,
                row_count=row_count,
                **scan_times
            )

    def run_job(job_name, step="totals_as_of"):
        original_step = getattr(profiles, step)
        partition_sizes = []

        def step_spy(*args):
            df = original_step(*args)
            partition_sizes.extend(
                Counter(
                    row[0]
                    for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
                ).values()
            )
            return df

        monkeypatch.setattr(profiles, step, step_spy)
        result_df = JOBS[job_name](spark, fleet.deliver())
        assert max(partition_sizes) <= TASK_ROWS
        return result_df

    return run_job


def repeat_rows_per_query(*rows):
    return [(query_id, *row) for query_id in QUERY_IDS for row in rows]


def test_write_history_aggregates_in_bounded_tasks(run):
    history_df = run("write_history").select(
        "query_id", "last_modified_on", "range_scan_pct", "rows_scan", "avg_time"
    )
    assert_rows(
        history_df,
        repeat_rows_per_query((at(-1), 100.0, 10.0, 2.0), (at(1), 50.0, 20.0, 3.0)),
    )


def test_merge_scan_history_aggregates_in_bounded_tasks(run):
    merged_df = run("merge_scan_history").select(
        "query_id", "last_modified_on", "range_scan_pct", "rows_scan", "avg_time"
    )
    assert_rows(merged_df, repeat_rows_per_query((at(1), 50.0, 20.0, 3.0)))


def test_query_scan_profile_aggregates_in_bounded_tasks(run):
    report_df = run("query_scan_profile").select(
        "query_id", "snapshot_ts", "range_scan_pct", "rows_scan", "avg_time"
    )
    assert_rows(
        report_df,
        repeat_rows_per_query((at(-1), 100.0, 10.0, 2.0), (at(1), 50.0, 20.0, 3.0)),
    )


def test_range_scan_pct_aggregates_in_bounded_tasks(run):
    percentages_df = run("range_scan_pct").select(
        "query_id", "snapshot_ts", "range_scan_pct"
    )
    assert_rows(percentages_df, repeat_rows_per_query((at(-1), 100.0), (at(1), 50.0)))


def test_scan_averages_aggregates_in_bounded_tasks(run):
    averages_df = run("scan_averages").select(
        "query_id", "snapshot_ts", "rows_scan", "avg_time"
    )
    assert_rows(
        averages_df, repeat_rows_per_query((at(-1), 10.0, 2.0), (at(1), 20.0, 3.0))
    )


def test_poll_aggregated_across_tasks_is_still_sorted(run):
    sorted_rows = run("sort_scan_profile").collect()
    for poll_ts in (at(-1), at(1)):
        assert [
            row.query_id for row in sorted_rows if row.snapshot_ts == poll_ts
        ] == list(QUERY_IDS)


def test_scans_join_polls_in_bounded_tasks_without_broadcast(run, configure):
    configure(NO_BROADCAST_CONF)
    merged_df = run("merge_scan_history", "snap_to_marks").select(
        "query_id", "range_scan_pct", "rows_scan", "avg_time"
    )
    assert_rows(merged_df, repeat_rows_per_query((50.0, 20.0, 3.0)))


def test_scans_are_counted_once_across_polls_in_the_same_minute(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    for second, query_ids in ((10, (1, 2)), (20, (2,)), (30, (1,))):
        fleet.add("polls", snapshot_ts=at(seconds=second))
        for query_id in query_ids:
            fleet.add("queue_state", query_id=query_id, snapshot_ts=at(seconds=second))
    for query_id in (1, 2):
        for second in (10, 20, 30, 40):
            fleet.add(
                "scans",
                query_id=query_id,
                starttime=at(seconds=second),
                row_count=second,
            )
    merged_df = JOBS["merge_scan_history"](spark, fleet.deliver()).select(
        "query_id", "last_modified_on", "rows_scan"
    )
    assert_rows(merged_df, [(1, at(seconds=30), 20.0), (2, at(seconds=20), 15.0)])


def get_max_partition_size(df):
    return max(
        Counter(
            row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
        ).values()
    )


def test_polled_queries_join_scanned_tables_in_bounded_tasks(
    run, configure, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    original_totals = profiles.totals_as_of
    probe_dfs = []
    monkeypatch.setattr(
        profiles,
        "totals_as_of",
        lambda df, *args: probe_dfs.append(df) or original_totals(df, *args),
    )
    report_df = run("query_scan_profile").select("query_id", "snapshot_ts", "rows_scan")
    assert_rows(report_df, repeat_rows_per_query((at(-1), 10.0), (at(1), 20.0)))
    assert get_max_partition_size(*probe_dfs) <= TASK_ROWS


def test_prior_day_totals_are_carried_forward_in_bounded_tasks(run, fleet, configure):
    configure(NO_BROADCAST_CONF)
    for query_id in QUERY_IDS:
        for day in (-2, -1):
            fleet.add("scans", query_id=query_id, is_rrscan="t", starttime=at(days=day))
    percentages_df = run("range_scan_pct").select(
        "query_id", "snapshot_ts", "range_scan_pct"
    )
    partition_counts = [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*?, (\d+)\)", get_physical_plan(percentages_df)
        )
    ]
    assert min(partition_counts) * TASK_ROWS >= 3 * len(QUERY_IDS)
    assert_rows(percentages_df, repeat_rows_per_query((at(-1), 100.0), (at(1), 75.0)))


def test_polled_queries_are_deduplicated_in_bounded_tasks(run, fleet):
    for query_id in QUERY_IDS:
        for minute in (-1, 1):
            fleet.add(
                "queue_state",
                query_id=query_id,
                snapshot_ts=at(minute),
                state="QueuedWaiting",
            )
    averages_df = run("scan_averages", "polled_queries").select(
        "query_id", "snapshot_ts", "rows_scan", "avg_time"
    )
    assert_rows(
        averages_df, repeat_rows_per_query((at(-1), 10.0, 2.0), (at(1), 20.0, 3.0))
    )


def test_sorting_many_polls_uses_bounded_tasks_and_keeps_each_poll_contiguous(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", TASK_ROWS)
    minutes = range(400)
    for query_id in (2, 1):
        fleet.add("scans", query_id=query_id, starttime=at(-1))
        for minute in minutes:
            fleet.add("queue_state", query_id=query_id, snapshot_ts=at(minute))
    sorted_df = JOBS["sort_scan_profile"](spark, fleet.poll(*minutes).deliver())
    assert get_max_partition_size(sorted_df) <= 1.5 * TASK_ROWS
    rows = [(row.snapshot_ts, row.query_id) for row in sorted_df.collect()]
    pairs = sorted(zip(rows[::2], rows[1::2], strict=True))
    assert pairs == [((at(minute), 1), (at(minute), 2)) for minute in minutes]
