"""Edge case tests for the poll, queue and query jobs, with hand-computed expected results."""

from fleetgauge.plans import polls, profiles, queues
from tests.compare import assert_rows
from tests.fleet import NOON, at


def test_outage_requires_a_gap_longer_than_two_poll_intervals(spark, fleet):
    resumed_at = at(4, microseconds=1)
    fleet.poll(0, 2).poll(3, 9, ok=False, copies=2).add("polls", snapshot_ts=resumed_at)
    for snapshot_ts, query_id in ((at(2), 1), (at(2), 2), (at(3), 2), (resumed_at, 1)):
        fleet.add("queue_state", snapshot_ts=snapshot_ts, query_id=query_id, copies=2)
    assert_rows(
        polls.find_collector_outages(spark, fleet.deliver()),
        [("c", at(2), resumed_at, 120.000001, 1, 2, 1)],
    )


def test_query_seen_only_by_a_failed_poll_is_not_covered(spark, fleet):
    fleet.poll(0).poll(1, ok=False).add("queue_state").add(
        "queue_state", query_id=2, snapshot_ts=at(1)
    )
    for query_id, row_count in ((1, 10), (2, 5), (3, None)):
        fleet.add("plan_nodes", query_id=query_id).add(
            "plan_nodes", query_id=query_id, logged_at=at(days=1)
        )
        fleet.add(
            "scans",
            query_id=query_id,
            row_count=row_count,
            starttime=at(days=2),
            copies=2,
        )
    fleet.add("scans", query_id=4, row_count=100)
    assert_rows(
        polls.poll_coverage(spark, fleet.deliver()),
        [("c", NOON.date(), 3, 1, 1 / 3, 15, 5)],
    )


def test_heaviest_queries_breaks_query_ties_by_id_and_table_ties_by_name(spark, fleet):
    for query_id, exec_micros in (
        (3, 2_000_000),
        (2, 2_000_000),
        (1, 1_000_000),
        (4, 0),
    ):
        fleet.add("queue_state", query_id=query_id, exec_time=exec_micros)
    for table_name, row_count in (("a", 5), ("B ", 2), ("B", 3), (" ", 99)):
        fleet.add("scans", query_id=2, perm_table_name=table_name, row_count=row_count)
    ranking_df = profiles.heaviest_queries(spark, fleet.poll(0).deliver()).select(
        "rank", "query_id", "value", "main_table"
    )
    assert_rows(ranking_df, [(1, 2, 2.0, "B"), (2, 3, 2.0, None), (3, 1, 1.0, None)])


def test_broadcast_totals_distinguish_planned_from_actual_broadcasts(spark, fleet):
    fleet.add("plan_nodes", query_id=1, plannode="DS-BCAST INNER", copies=2)
    fleet.add("plan_nodes", query_id=2, plannode="ds_bcast_inner").add(
        "broadcasts", query_id=2
    )
    fleet.add("plan_nodes", query_id=3, plannode="DS_BCAST_INNER").add(
        "broadcasts", query_id=3, row_count=7, copies=2
    )
    assert_rows(
        profiles.compute_query_broadcast_totals(
            spark, fleet.add("plan_nodes", query_id=4).deliver()
        ).drop("cluster_name"),
        [(1, 1, 0, 0, "planned_only"), (2, 0, 1, 0, "unplanned"), (3, 1, 1, 7, "both")],
    )


def test_estimate_is_flagged_only_when_error_exceeds_tolerance(spark, fleet):
    for query_id, estimated_rows, actual_rows in ((1, 9, 99), (2, 39, 0)):
        fleet.add(
            "plan_nodes",
            query_id=query_id,
            plannode=f"Seq Scan on t (cost=0.00..1.00 rows={estimated_rows})",
        )
        fleet.add("scans", query_id=query_id, row_count=actual_rows, copies=2)
    assert_rows(
        profiles.plan_estimate_errors(spark, fleet.deliver()),
        [("c", "t", 2, 0.5, 40.0, 1)],
    )


def test_queue_wait_is_apportioned_among_users_running_in_the_same_queue(spark, fleet):
    fleet.poll(0, 1).add("catalog_objects", kind="user", oid=1, object_name="ann")
    for query_id, user_id in ((1, 1), (2, 1), (3, None)):
        fleet.add("queue_state", query_id=query_id, slot_count=2).add(
            "query_steps", query_id=query_id, userid=user_id
        )
    fleet.add("queue_state", query_id=4, state="QueuedWaiting").add(
        "queue_state", query_id=5, service_class=7
    )
    fleet.add("queue_state", snapshot_ts=at(1))
    blockers_df = queues.find_queue_blockers(spark, fleet.deliver()).drop(
        "cluster_name"
    )
    assert_rows(blockers_df, [(6, "ann", 1, 2, 4, 2 / 3), (6, "NULL", 1, 1, 2, 1 / 3)])


def test_hourly_load_includes_idle_polls_and_excludes_failed_polls(spark, fleet):
    fleet.poll(0, 1, 2, 59.9, 60).poll(3, ok=False).add(
        "queue_state", snapshot_ts=at(3), slot_count=9
    )
    fleet.add("queue_state", slot_count=2, copies=2).add("queue_state", slot_count=None)
    fleet.add("queue_state", snapshot_ts=at(1), state="QueuedWaiting ", slot_count=5)
    assert_rows(
        queues.compute_queue_hourly_load(spark, fleet.deliver()),
        [("c", 6, NOON, 4, 0.5, 0.25, 2, 1, 2, 0.25)],
    )


def test_query_usage_is_attributed_entirely_to_the_day_of_its_last_poll(spark, fleet):
    midnight = at(720)
    fleet.poll(719, 720).add("catalog_objects", kind="user", oid=1, object_name="ann")
    for snapshot_ts, exec_micros in ((at(719), 1_000_000), (midnight, 3_000_000)):
        fleet.add(
            "queue_state",
            snapshot_ts=snapshot_ts,
            exec_time=exec_micros,
            queue_time=500_000,
            slot_count=2,
        )
        fleet.add(
            "query_steps",
            snapshot_ts=snapshot_ts,
            userid=1,
            workmem=exec_micros * 1000,
            is_diskbased="t",
        )
    fleet.add(
        "queue_state",
        snapshot_ts=midnight,
        query_id=2,
        exec_time=2_000_000,
        slot_count=1,
    )
    fleet.add("queue_state", snapshot_ts=at(719), query_id=3)
    assert_rows(
        queues.compute_user_daily_resources(spark, fleet.deliver()).drop(
            "cluster_name"
        ),
        [
            (midnight.date(), "ann", 1, 3.0, 0.5, 2, 0, 6.0, 3.0, 0.75),
            (midnight.date(), "NULL", 1, 2.0, 0.0, 0, 0, 2.0, 0.0, 0.25),
            (NOON.date(), "NULL", 1, 0.0, 0.0, 0, 0, 0.0, 0.0, None),
        ],
    )
