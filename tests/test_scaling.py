"""Tests for the physical plan and session properties that jobs need to scale on a large cluster."""

import re

import pytest

from fleetgauge import reports, session
from fleetgauge.jobs import batch_jobs
from fleetgauge.operators import profiles, users
from fleetgauge.primitives import intervals, joins
from fleetgauge.sinks.incremental import AppendOnlyReport
from fleetgauge.sources.database import Database
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Store
from tests.compare import assert_rows, get_physical_plan
from tests.fleet import at

JOBS = batch_jobs()


def find_table_scans(plan, table_name):
    """Return the scan nodes for a table in a formatted physical plan."""
    return [block for block in plan.split("\n\n") if f"/{table_name}.parquet" in block]


def test_table_usage_reads_scan_log_once_and_pushes_down_last_month_filter(
    spark, awkward
):
    plan = get_physical_plan(reports.table_usage(Telemetry.open(spark, awkward)))
    (scan,) = find_table_scans(plan, "scans")
    assert (
        "GreaterThanOrEqual(starttime,2024-02" in scan
        and "LessThanOrEqual(starttime" in scan
    )
    assert "userid" not in scan


def test_unused_long_text_columns_are_pruned(spark, awkward, monkeypatch):
    checkpoint_plans = []
    monkeypatch.setattr(
        intervals,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_physical_plan(df))
        or session.checkpoint(df),
    )
    telemetry = Telemetry.open(spark, awkward)
    (statements_scan,) = find_table_scans(
        get_physical_plan(reports.user_activity(telemetry)), "recent_queries"
    )
    (plan_nodes_scan,) = find_table_scans(
        "\n\n".join(
            [get_physical_plan(reports.query_profile(telemetry)), *checkpoint_plans]
        ),
        "plan_nodes",
    )
    assert "query_text" not in statements_scan
    assert (
        "info" not in plan_nodes_scan
        and "StringContains(plannode,BCAST)" in plan_nodes_scan
    )


def test_scans_of_unpolled_queries_are_filtered_before_shuffle(
    spark, fleet, monkeypatch
):
    fleet.poll(0).poll(1, ok=False).add("queue_state").add(
        "queue_state", query_id=2, snapshot_ts=at(1)
    )
    fleet.add("queue_state", query_id=3, state="QueuedWaiting")
    for query_id in (1, 2, 3, 4):
        fleet.add("scans", query_id=query_id)
    monkeypatch.setattr(profiles, "query_scan_profile", lambda scans, *args: scans)
    filtered_df = reports.query_scan_profile(fleet.telemetry(spark))
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert_rows(filtered_df.select("query_id"), [(1,)])


def test_retired_cluster_does_not_widen_scan_time_range_of_other_clusters(spark, fleet):
    for cluster, day in (("c", 0), ("retired", -365)):
        fleet.add("polls", cluster_name=cluster, snapshot_ts=at(days=day))
        fleet.add("table_info", cluster_name=cluster, snapshot_ts=at(days=day))
        for scan_day in (-366, -100, -1):
            fleet.add("scans", cluster_name=cluster, starttime=at(days=scan_day))
    telemetry = fleet.telemetry(spark)
    filtered_df = reports.read_scans_within_horizons(
        telemetry, reports.compute_table_health(telemetry)
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert_rows(
        filtered_df.select("cluster_name", "starttime"),
        [("c", at(days=-1)), ("retired", at(days=-366))],
    )


def test_batch_over_broadcast_limit_is_still_filtered_to_its_polls(
    spark, fleet, output, monkeypatch
):
    def build_report(telemetry):
        return users.count_running_by_user(telemetry.recent_queries)

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    for minute in (0, 1, 2):
        fleet.poll(minute).add(
            "recent_queries", snapshot_ts=at(minute), user_name="ann"
        )
    telemetry = fleet.telemetry(spark)
    sink = AppendOnlyReport(
        Store(spark, output), "running", build_report, build_report(telemetry).schema
    )
    sink.update(telemetry, telemetry.polls.where("minute(snapshot_ts) <> 1"))
    sink.update(telemetry)
    assert_rows(
        sink.read().select("snapshot_ts", "n"), [(at(0), 1), (at(1), 1), (at(2), 1)]
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(JOBS["rank_table_usage"](spark, awkward)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "close_finished_queries",
        "rolling_table_usage",
        "query_cpu_exposure",
        "query_state_spells",
        "carry_forward",
    ],
)
def test_jobs_run_without_broadcast_or_cartesian_product(
    spark, configure, awkward, name
):
    expected = JOBS[name](spark, awkward).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = JOBS[name](spark, awkward)
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython", get_physical_plan(result_df)
    )
    assert_rows(result_df, zip(*expected.to_pydict().values(), strict=True))


def test_long_table_chain_forms_one_affinity_group(spark, fleet):
    table_names = [f"t{table_id:05d}" for table_id in range(5000)]
    for table_id, table_name in enumerate(table_names):
        fleet.add("catalog_objects", kind="table", oid=table_id, object_name=table_name)
        for query_id in range(3 * table_id, 3 * table_id + 6):
            fleet.add("scans", query_id=query_id, perm_table_name=table_name)
    groups_df = JOBS["table_affinity_groups"](spark, fleet.deliver())
    expected = [("t00000", 5000, 1, 2), ("t00000", 5000, 2, 4998)]
    assert_rows(
        groups_df.groupBy("group_name", "group_size", "n_links").count(), expected
    )


def test_source_table_is_attributed_to_all_ancestor_joins_in_deep_plan(spark, fleet):
    depth = 10_000
    for node_id in range(1, depth + 1):
        fleet.add(
            "plan_nodes",
            nodeid=node_id,
            parentid=node_id - 1,
            plannode="Hash Join DS_BCAST_INNER",
        )
    fleet.add(
        "plan_nodes",
        nodeid=depth + 1,
        parentid=depth,
        plannode="Seq Scan on t (cost=1)",
    )
    sources_df = JOBS["broadcast_source_tables"](spark, fleet.deliver())
    assert_rows(
        sources_df.select("tablename", "n_joins", "n_queries"), [("t", depth, 1)]
    )


def test_checkpoints_are_written_to_shared_folder(spark):
    session.checkpoint(spark.range(3))
    assert (
        session.get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_local_fallbacks_are_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)
    with pytest.raises(ValueError, match="embedded database"):
        Database.embedded(spark)
