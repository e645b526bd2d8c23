"""Jobs for debugging output, one for each step from samples and reports to gauges, points and history rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.functions import times
from fleetgauge.monitor import SNAPSHOT_GAUGES, deliver
from fleetgauge.operators import history, metrics, nodes, users
from fleetgauge.primitives.joins import union_by_name
from fleetgauge.schemas import POLLS
from fleetgauge.sinks.disk_usage import DISK_USAGE_REPORT, DISK_USAGE_ROUTE
from fleetgauge.sinks.history import AppendOnlyScanHistory
from fleetgauge.sinks.metrics import Route
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output
from fleetgauge.streaming import nodes as node_streams
from fleetgauge.streaming import spills


def read_node_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return the valid, deduplicated hardware samples used by the reports."""
    return nodes.filter_valid_samples(Telemetry.open(spark, source).node_samples)


def node_names(spark: SparkSession, source: str) -> DataFrame:
    """List the configured nodes for each poll."""
    return nodes.configured_nodes(Telemetry.open(spark, source).polls)


def node_metric_grid(spark: SparkSession, source: str) -> DataFrame:
    """List the expected hardware gauges for each poll."""
    return nodes.node_metric_grid(Telemetry.open(spark, source).polls)


def filter_lagged_minute(spark: SparkSession, source: str) -> DataFrame:
    """Return the samples in each poll's lagged one-minute window, with their arrival times."""
    telemetry = Telemetry.open(spark, source)
    return nodes.filter_lagged_minute(telemetry.node_samples, telemetry.polls)


def node_metric_average(spark: SparkSession, source: str) -> DataFrame:
    """Return hardware metric averages per poll, with null where all samples arrived too late."""
    return reports.compute_node_readings(Telemetry.open(spark, source))


def node_minute_windows(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-minute averages in batch, matching the final result of the stream that updates its windows."""
    return node_streams.compute_node_minute_windows(
        Telemetry.open(spark, source).node_samples
    )


def settled_node_windows(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-minute averages of on-time samples in batch, including windows that are still open."""
    return node_streams.compute_finalized_node_windows(
        Telemetry.open(spark, source).node_samples
    )


def to_metric_frame(spark: SparkSession, source: str) -> DataFrame:
    """Build a metric frame of running statements per user, before dropping failed polls and filling defaults."""
    counts = users.count_running_by_user(Telemetry.open(spark, source).recent_queries)
    return metrics.to_metric_frame(
        counts, F.col("user_name"), {users.RUNNING_QUERIES_METRIC: "n"}
    )


def default_when_empty(spark: SparkSession, source: str) -> DataFrame:
    """Return the user metric at every successful poll. Idle clusters get a default row with a null key."""
    polls = Telemetry.open(spark, source).polls
    return metrics.fill_missing_metrics(
        to_metric_frame(spark, source), polls, [users.RUNNING_QUERIES_METRIC]
    )


def union_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Union the user, queue and per-query metrics into one DataFrame."""
    telemetry = Telemetry.open(spark, source)
    return metrics.union_metrics(
        {name: report(telemetry) for name, report in SNAPSHOT_GAUGES.items()}
    )


def to_gauges(
    spark: SparkSession, source: str, *, prefix: str = metrics.DEFAULT_PREFIX
) -> DataFrame:
    """Convert the user, queue and per-query metrics to named gauges without writing them."""
    return metrics.to_gauges(union_metrics(spark, source), prefix)


def epoch_seconds(spark: SparkSession, source: str) -> DataFrame:
    """Return the Unix timestamp, in seconds, assigned to each poll's points."""
    return POLLS.distinct(
        Telemetry.open(spark, source).polls,
        times.epoch_seconds(F.col("snapshot_ts")).alias("epoch"),
    )


def _queue_points(spark: SparkSession, source: str) -> DataFrame:
    return metrics.to_points(
        reports.queue_metrics(Telemetry.open(spark, source)), "service_class"
    )


def to_points(spark: SparkSession, source: str) -> DataFrame:
    """Convert the queue metrics to points with JSON-encoded tags, without writing them."""
    return (
        _queue_points(spark, source)
        .select("point.*")
        .withColumn("tags", F.to_json("tags"))
    )


def points_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Return the JSON array payload for each poll and queue metric."""
    return metrics.points_to_json(_queue_points(spark, source))


def write_gauges(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the user gauges and read the lines back from the text files."""
    routes = {"user_activity": Route()}
    gauge_sink, _ = deliver(
        Telemetry.open(spark, source), open_output(spark, output, "metrics"), routes
    )
    return gauge_sink.read_text()


def write_points(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the user metric as points and read the JSON arrays back from the text files."""
    routes = {"user_activity": Route(gauges=False, tag="user")}
    _, point_sink = deliver(
        Telemetry.open(spark, source), open_output(spark, output, "metrics"), routes
    )
    return point_sink.read_text()


def route_outputs(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the queue and disk metrics using the collector's routes, and count the records in each sink."""
    routes = {"queue_metrics": Route(), DISK_USAGE_REPORT: DISK_USAGE_ROUTE}
    gauge_sink, point_sink = deliver(
        Telemetry.open(spark, source), open_output(spark, output, "metrics"), routes
    )
    sink_dfs = [
        gauge_sink.records.read().withColumns(
            {"sink": F.lit("gauges"), "size": F.lit(1)}
        ),
        point_sink.records.read().withColumns(
            {"sink": F.lit("points"), "size": F.col("n_points")}
        ),
    ]
    return (
        union_by_name(sink_dfs)
        .groupBy("cluster_name", "sink", "metric")
        .agg(F.sum("size").alias("n_records"))
    )


def to_history_rows(spark: SparkSession, source: str) -> DataFrame:
    """Convert every poll's query profiles to query history rows."""
    return history.to_history_rows(
        reports.query_profile(Telemetry.open(spark, source)),
        history.QUERY_HISTORY_SCHEMA,
    )


def merge_query_history(spark: SparkSession, source: str) -> DataFrame:
    """Merge all polls into one row per query with its last observed state, without closing finished queries."""
    history_rows = history.query_history_rows(
        reports.query_profile(Telemetry.open(spark, source))
    )
    return history.merge_query_history(history_rows).select(
        *history.QUERY_HISTORY_SCHEMA.names
    )


def close_finished_queries(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the full query history without writing it, for validating a stored history."""
    return reports.query_history(Telemetry.open(spark, source))


def accumulate_disk_hits(spark: SparkSession, source: str) -> DataFrame:
    """Compute disk hits per query in batch, matching the final result of the query step stream."""
    telemetry = Telemetry.open(spark, source)
    return spills.accumulate_disk_hits(telemetry.query_steps, telemetry.polls)


def merge_scan_history(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the full scan history without writing it, for validating a stored history."""
    history_rows = history.scan_history_rows(
        reports.query_scan_profile(Telemetry.open(spark, source))
    )
    return history.merge_scan_history(history_rows).select(
        *history.SCAN_HISTORY_SCHEMA.names
    )


def merge_table_history(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the full table history without writing it, for validating a stored history."""
    return reports.table_history(Telemetry.open(spark, source))


def write_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Append the scan profiles of all new polls to the scan history in a single run, and return the stored rows."""
    scan_history = AppendOnlyScanHistory(open_output(spark, output, "scan_history"))
    scan_history.update(Telemetry.open(spark, source))
    return scan_history.read()
