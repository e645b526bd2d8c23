"""Edge-case tests for the hardware jobs against hand-computed results."""

import math

from fleetgauge.operators.alerts import AlertRule
from fleetgauge.plans import monitoring, nodes
from tests.compare import assert_rows
from tests.fleet import at

CPU_METRIC = "CPUUtilization"


def test_poll_reads_minute_ending_three_minutes_earlier_and_excludes_late_samples(
    spark, fleet
):
    fleet.poll(0, ok=False).add(
        "node_samples", sample_ts=at(-4), received_at=at(0), value=1.0, copies=2
    )
    fleet.add("node_samples", sample_ts=at(-3, microseconds=-1), value=-4.0)
    for out_of_window_ts in (at(-4, microseconds=-1), at(-3)):
        fleet.add("node_samples", sample_ts=out_of_window_ts, value=100.0)
    for invalid_fields in (
        {"value": math.nan},
        {"unit": "percent"},
        {"node": "Compute-2"},
    ):
        fleet.add(
            "node_samples", **{"sample_ts": at(-4), "value": 100.0} | invalid_fields
        )
    fleet.add(
        "node_samples",
        node="Leader",
        sample_ts=at(-4),
        received_at=at(microseconds=1),
        value=100.0,
    )
    source = fleet.deliver()
    assert_rows(
        monitoring.node_health(spark, source).select("metric_key", "value"),
        [("Compute-0", -1.5)],
    )
    missing = nodes.find_missing_node_metrics(spark, source).where(
        f"metric = '{CPU_METRIC}'"
    )
    assert_rows(
        missing.select("node", "reason"), [("Compute-1", "absent"), ("Leader", "late")]
    )


def test_node_imbalance_weights_peers_equally_and_excludes_leader(spark, fleet):
    samples = [
        ("Compute-0", 1.0),
        ("Compute-0", 3.0),
        ("Compute-1", 6.0),
        ("Compute-2", -2.0),
        ("Leader", 9.0),
    ]
    for node, value in samples:
        fleet.add(
            "node_samples", node=node, value=value, sample_ts=at(60, microseconds=-1)
        )
    fleet.add("node_samples", value=5.0, sample_ts=at(60))
    assert_rows(
        nodes.compute_node_imbalance(spark, fleet.deliver()).drop(
            "cluster_name", "metric"
        ),
        [
            (at(0), "Compute-0", 2.0, 2, 2.0, 1.0),
            (at(0), "Compute-1", 6.0, 2, 0.0, None),
            (at(0), "Compute-2", -2.0, 2, 4.0, -0.5),
            (at(60), "Compute-0", 5.0, 0, None, None),
        ],
    )


def test_downsampling_averages_raw_samples_not_bucket_means(spark, fleet):
    for ts, value in (
        (at(0), 8.0),
        (at(5, microseconds=-1), 1.0),
        (at(5, microseconds=-1), 3.0),
        (at(5), 0.0),
    ):
        fleet.add("node_samples", sample_ts=ts, value=value, copies=2)
    assert_rows(
        nodes.downsample_node_metrics(spark, fleet.deliver()).drop(
            "cluster_name", "node", "metric"
        ),
        [
            ("5m", at(0), 3, 1.0, 8.0, 4.0, 3.0),
            ("5m", at(5), 1, 0.0, 0.0, 0.0, 0.0),
            ("1h", at(0), 4, 0.0, 8.0, 3.0, 0.0),
            ("1d", at(hours=-12), 4, 0.0, 8.0, 3.0, 0.0),
        ],
    )


def test_timeline_includes_every_successful_poll_and_excludes_leader(spark, fleet):
    fleet.poll(0, 10).poll(20, ok=False).add("queue_state").add(
        "queue_state", query_id=2, state="Returning "
    )
    fleet.add("query_steps", query_id=2, workmem=5 * 10**8, is_diskbased="t")
    for user in ("ann", "ann ", "Ann", None):
        fleet.add("recent_queries", user_name=user).add(
            "recent_queries", user_name="bo", status="Done"
        )
    for node, value in (
        ("Compute-0", 10.0),
        ("Compute-0", 30.0),
        ("Compute-1", 60.0),
        ("Leader", 99.0),
    ):
        fleet.add("node_samples", node=node, value=value, sample_ts=at(-4))
        fleet.add(
            "node_samples",
            node=node,
            value=value,
            sample_ts=at(-4),
            metric="PercentageDiskSpaceUsed",
        )
    assert_rows(
        nodes.cluster_load_timeline(spark, fleet.deliver()).drop("cluster_name"),
        [
            (at(0), 2, 1, 0, 1, 0.5, 1, 40.0, 60.0, None),
            (at(10), 0, 0, 0, 0, 0.0, 0, None, None, None),
        ],
    )


def test_correlation_uses_poll_minute_and_is_null_for_constant_series(spark, fleet):
    for minute, cpu in enumerate((1.0, 3.0, 2.0)):
        fleet.poll(minute + 0.5).add(
            "node_samples", sample_ts=at(minute + 1, microseconds=-1), value=cpu
        )
        for query in range(minute):
            fleet.add("queue_state", snapshot_ts=at(minute + 0.5), query_id=query)
    fleet.poll(3.5).add("node_samples", sample_ts=at(3), node="Leader", value=50.0)
    actual = nodes.load_hardware_correlation(spark, fleet.deliver()).drop(
        "cluster_name", "metric"
    )
    assert_rows(actual, [("running", 3, 0.5), ("spills", 3, None)])


def test_alert_requires_min_consecutive_polls_strictly_above_threshold(spark, fleet):
    readings = {
        0: 81.0,
        1: 90.0,
        2: 80.0,
        3: 85.0,
        4: None,
        5: 85.0,
        11: 86.0,
        16: 87.0,
    }
    for minute, value in readings.items():
        fleet.poll(minute).add("node_samples", sample_ts=at(minute - 4), value=value)
    episodes = monitoring.gauge_alerts(
        spark, fleet.deliver(), rules=[AlertRule("hot", CPU_METRIC, 80, min_polls=2)]
    )
    actual = episodes.select("first_ts", "last_ts", "n_polls", "peak_value")
    assert_rows(actual, [(at(0), at(1), 2, 90.0), (at(11), at(16), 2, 87.0)])
