"""Tests for the standard reports against hand-computed expected results."""

from datetime import datetime
from itertools import groupby

from fleetgauge import reports
from fleetgauge.functions.times import Horizon
from fleetgauge.operators import polls, scans, tables
from fleetgauge.plans import profiles, storage
from fleetgauge.plans import tables as table_jobs
from tests.compare import assert_rows, read_rows_in_file_order
from tests.fleet import NOON, UNFINISHED_END_TIME, at


def test_queue_metrics_omit_absent_states_and_default_only_empty_metrics(spark, fleet):
    fleet.poll(0).add("queue_state", query_id=1, exec_time=2_000_000, copies=2)
    fleet.add("queue_state", query_id=2, state="Running   ", exec_time=4_000_000)
    fleet.add(
        "queue_state",
        query_id=3,
        service_class=7,
        state="QueuedWaiting",
        queue_time=5_000_000,
        exec_time=0,
    )
    fleet.add("queue_state", query_id=4, service_class=7, state="Other")
    assert_rows(
        reports.queue_metrics(fleet.telemetry(spark)).select(
            "metric", "metric_key", "value"
        ),
        [
            ("WlmRunningQueries", "6", 2.0),
            ("WlmRunningQueriesAvgTime", "6", 3e6),
            ("WlmQueuedQueries", "7", 1.0),
            ("WlmQueuedQueriesAvgTime", "7", 5e6),
            ("WlmReturningQueries", None, 0.0),
            ("WlmReturningQueriesAvgTime", None, 0.0),
        ],
    )


def test_user_activity_is_zero_for_idle_polls_and_skips_failed_or_unknown_polls(
    spark, fleet
):
    fleet.poll(0, 1).poll(2, ok=False)
    for minute, user in ((0, "ann"), (0, "ann  "), (0, None), (2, "bo"), (3, "bo")):
        fleet.add("recent_queries", snapshot_ts=at(minute), user_name=user)
    activity_df = reports.user_activity(fleet.telemetry(spark))
    assert_rows(
        activity_df.select("snapshot_ts", "metric_key", "value"),
        [(at(0), "ann", 2.0), (at(1), None, 0.0)],
    )


def test_query_profile_filters_logs_by_cluster_and_poll_time(spark, fleet):
    fleet.poll(0).add("queue_state", exec_time=1_500_000, copies=2)
    fleet.add("queue_state", query_id=2, state="QueuedWaiting")
    fleet.add("catalog_objects", kind="user", oid=7, object_name="ann ")
    fleet.add("query_steps", userid=7, workmem=10**9, is_diskbased="t").add(
        "query_steps", userid=8, workmem=5 * 10**8
    )
    fleet.add("broadcasts", row_count=10, logged_at=at(days=-3)).add(
        "broadcasts", row_count=20, copies=2
    )
    fleet.add("broadcasts", row_count=400, logged_at=at(microseconds=1))
    fleet.add("broadcasts", cluster_name="d", row_count=5)
    for query_id in (1, 1, 2):
        fleet.add("plan_nodes", query_id=query_id, plannode="Hash Join DS_BCAST_INNER")
    telemetry = fleet.telemetry(spark)
    columns = [
        "query_id",
        "username",
        "exec_time",
        "workmem",
        "num_diskhits",
        "bcast_rows",
        "inner_bcast_count",
    ]
    running_row = (1, "ann", 1.5, 1.5, 1, 30, 2)
    assert_rows(
        reports.query_profile(telemetry).select(columns),
        [running_row, (2, "NULL", 0.0, 0.0, 0, 0, 0)],
    )
    unfilled_df = reports.query_profile(telemetry, fill=False)
    assert_rows(
        unfilled_df.select(columns), [running_row, (2, None, None, None, 0, None, None)]
    )
    queued_series_df = reports.query_series(telemetry).where(
        "metric = 'QueryLevelMetrics.2'"
    )
    assert_rows(queued_series_df.select("metric_key", "value"), [("num_diskhits", 0.0)])


def test_unfinished_scans_are_excluded_only_from_avg_time(spark, fleet):
    fleet.poll(0).add("queue_state", wlm_start_time=datetime(2024, 1, 1, 20))
    for end, flag in (
        (at(seconds=1), "t"),
        (at(seconds=2), "f"),
        (at(seconds=3), None),
        (UNFINISHED_END_TIME, "f"),
    ):
        fleet.add("scans", endtime=end, is_rrscan=flag, row_count=8)
    profile_df = reports.query_scan_profile(fleet.telemetry(spark), "America/New_York")
    assert_rows(
        profile_df.select(
            "query_start_time", "range_scan_pct", "rows_scan", "avg_time"
        ),
        [(datetime(2024, 1, 1, 15), 25.0, 8.0, 2.0)],
    )


def test_disk_usage_avoids_slice_fan_out_and_forward_fills_whole_snapshots(
    spark, fleet
):
    fleet.poll(-1, 0, 2, 3).poll(1, ok=False)
    fleet.add("catalog_objects", kind="database", oid=1, object_name="d")
    fleet.add("catalog_objects", kind="schema", oid=2, object_name="x ")
    for table_id in (5, 6):
        fleet.add(
            "catalog_objects",
            kind="table",
            oid=table_id,
            object_name="t",
            relnamespace=2,
        )
        fleet.add("table_slices", id=table_id).add("table_slices", id=table_id)
    for _ in range(3):
        fleet.add("blocks", tbl=5)
    fleet.add("table_slices", snapshot_ts=at(2), id=6)
    assert_rows(
        reports.forward_fill_disk_usage(fleet.telemetry(spark)).drop("cluster_name"),
        [
            (at(0), "x", at(0), 3, 1.5),
            (at(1), "x", at(0), 3, 1.5),
            (at(2), "default", at(2), 0, 0.0),
            (at(3), "default", at(2), 0, 0.0),
        ],
    )


def test_table_usage_has_exclusive_horizon_bounds_and_matches_scans_by_table_name(
    spark, fleet
):
    fleet.poll(0).add("table_info", schema_name="a").add("table_info", schema_name="b")
    fleet.add("table_info", table_name="idle")
    for start, row_count in (
        (NOON, 9),
        (at(hours=-3), 1),
        (at(days=-31), 9),
        (at(days=-31, seconds=1), 2),
    ):
        fleet.add("scans", starttime=start, row_count=row_count)
    usage_df = reports.table_usage(fleet.telemetry(spark))
    assert_rows(
        usage_df.select(
            "schemaname",
            "tablename",
            "m1_num_scan",
            "m1_row_scan",
            "h6_num_scan",
            "h3_num_scan",
        ),
        [
            ("a", "t", 2, 1.5, 1, None),
            ("b", "t", 2, 1.5, 1, None),
            ("s", "idle", None, None, None, None),
        ],
    )
    least_used_df = tables.rank_table_usage(usage_df, k=1).where(
        "horizon = 'm1' AND side = 'least'"
    )
    assert_rows(least_used_df.select("tablename", "num_scan"), [("idle", 0)])


def test_scan_horizon_stats_accepts_custom_horizons(spark, fleet):
    fleet.add("scans", starttime=at(-30)).add("scans", starttime=at(days=-50))
    horizons = [Horizon("hour", hours=1), Horizon("quarter", months=3)]
    stats_df = scans.scan_horizon_stats(fleet.telemetry(spark).scans, NOON, horizons)
    assert_rows(stats_df.select("horizon", "num_scan"), [("hour", 1), ("quarter", 2)])


def test_poll_index_counts_failed_polls_and_continues_across_days(spark, fleet):
    fleet.poll(0, 1, 5000, 5001, 9000, copies=2).poll(2, 5002, ok=False)
    sampled_df = polls.sample_polls(fleet.telemetry(spark).polls, {"slow": 3})
    assert_rows(
        sampled_df.select("snapshot_ts", "poll_index"),
        [(at(0), 0), (at(5000), 3), (at(9000), 6)],
    )


def test_days_to_full_is_null_unless_disk_usage_is_growing(spark, fleet):
    sizes_by_cluster = {
        "growing": [10, 20, 30],
        "flat": [49] * 7,
        "level": [3, 11, 3],
        "shrinking": [5, 1],
        "new": [9],
    }
    for cluster, sizes in sizes_by_cluster.items():
        for day, size in enumerate(sizes):
            fleet.poll(day * 1440, cluster_name=cluster)
            for _ in range(size):
                fleet.add(
                    "blocks", cluster_name=cluster, snapshot_ts=at(days=day), tbl=1
                )
    forecast_df = storage.disk_full_forecast(spark, fleet.deliver()).select(
        "cluster_name", "mb_per_day", "days_to_full"
    )
    no_forecast_rows = [
        ("flat", 0.0),
        ("level", 0.0),
        ("shrinking", -4.0),
        ("new", None),
    ]
    assert_rows(
        forecast_df,
        [("growing", 10.0, 17.0), *((*row, None) for row in no_forecast_rows)],
    )


def test_reports_are_written_in_sort_order(spark, configure, awkward, output):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sort_keys_by_job = {
        profiles.query_profile: ["snapshot_ts", "query_id"],
        profiles.query_scan_profile: ["snapshot_ts", "query_id"],
        storage.schema_disk_usage: ["snapshot_ts", "mbytes"],
        table_jobs.table_usage: ["schemaname", "tablename"],
    }
    for job, sort_keys in sort_keys_by_job.items():
        job(spark, awkward, output=output)
        rows = read_rows_in_file_order(
            f"{output}/{job.__name__}", "cluster_name", *sort_keys
        )
        groups = [list(group) for _, group in groupby(rows, lambda row: row[:2])]
        assert (
            rows
            and len(groups) == len({row[:2] for row in rows})
            and all(group == sorted(group) for group in groups)
        )
        assert rows == sorted(rows) or job in (
            profiles.query_profile,
            profiles.query_scan_profile,
        )
