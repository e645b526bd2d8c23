"""Tests that bucketing bounds the file count per day partition regardless of the number of clusters."""

from pathlib import Path

from fleetgauge.collection import scheduled_collection
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import NUM_CLUSTER_BUCKETS, Store
from fleetgauge.streaming.spills import DiskHits
from tests.compare import assert_rows
from tests.fleet import at

CLUSTERS = [f"c{i}" for i in range(20)]


def test_scheduled_reports_are_bucketed_by_cluster(spark, fleet, output):
    for cluster in CLUSTERS:
        fleet.poll(0, cluster_name=cluster).add(
            "recent_queries", cluster_name=cluster, user_name="ann"
        )
    states_df = scheduled_collection(
        spark, fleet.deliver(), f"{output}/archive", output, {"user_activity": 1}
    )
    assert_rows(
        states_df.select("cluster_name", "n_rows", "total"),
        [(cluster, 1, 1.0) for cluster in CLUSTERS],
    )
    assert (
        0
        < len(list(Path(output).glob("user_activity/user_activity/*/day=*/cluster=*")))
        <= NUM_CLUSTER_BUCKETS
    )


def test_finalized_disk_hit_totals_are_bucketed_by_cluster(spark, fleet, output):
    for cluster in CLUSTERS:
        fleet.poll(0, 1, cluster_name=cluster).add(
            "query_steps", cluster_name=cluster, is_diskbased="t"
        )
        fleet.add("query_steps", cluster_name=cluster, query_id=2, snapshot_ts=at(1))
    telemetry = fleet.telemetry(spark)
    disk_hits = DiskHits(Store(spark, output), telemetry)
    disk_hits.update(telemetry.query_steps)
    assert_rows(
        disk_hits.read().select("query_id", "num_diskhits"),
        [(1, 1), (2, 0)] * len(CLUSTERS),
    )
    assert (
        0
        < len(list(Path(output).glob("disk_hits/*/day=*/cluster=*")))
        <= NUM_CLUSTER_BUCKETS
    )
