"""Jobs that analyze node hardware metrics and their relationship to the workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.operators import nodes, profiles, queues, users, workload
from fleetgauge.primitives.joins import union_by_name
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output


def find_missing_node_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Find hardware gauges with no datapoint at each poll, and classify them as late or absent."""
    return reports.missing_node_metrics(Telemetry.open(spark, source))


def downsample_node_metrics(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily rollups for long-range dashboards, each aggregated from the previous one."""
    store = open_output(spark, output, "node_series")
    buckets = nodes.to_sample_buckets(Telemetry.open(spark, source).node_samples)
    rollups = []
    with store.transaction():
        for resolution, bucket_size in nodes.RESOLUTIONS.items():
            buckets = store.save(
                f"series_{resolution}", nodes.roll_up_buckets(buckets, bucket_size)
            )
            rollups.append(buckets.withColumn("resolution", F.lit(resolution)))
    measure_cols = ["n_samples", "min_value", "max_value", "avg_value", "last_value"]
    return union_by_name(rollups).select(
        "resolution", *nodes.SERIES_KEY, "bucket_start", *measure_cols
    )


def node_metric_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate fleet-wide percentiles for each hardware metric as a baseline for alert thresholds."""
    return nodes.node_metric_percentiles(Telemetry.open(spark, source).node_samples)


def compute_node_imbalance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each compute node's hourly metrics with those of its peers to detect data skew and failing disks."""
    return nodes.node_imbalance(Telemetry.open(spark, source).node_samples)


def cluster_load_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return one dashboard row per successful poll with user, query, memory, spill and hardware metrics."""
    telemetry = Telemetry.open(spark, source)
    queries = profiles.join_steps(
        queues.polled_queries(telemetry.queue_state, telemetry.polls),
        telemetry.query_steps,
    )
    user_counts = users.count_running_by_user(telemetry.recent_queries)
    return workload.cluster_load_timeline(
        telemetry.polls, user_counts, queries, reports.node_health(telemetry)
    )


def load_hardware_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each cluster's hardware metrics with its running query and disk spill counts."""
    telemetry = Telemetry.open(spark, source)
    return workload.load_hardware_correlation(
        telemetry.queue_state,
        telemetry.query_steps,
        telemetry.node_samples,
        telemetry.polls,
    )
