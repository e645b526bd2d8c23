"""Jobs that export metrics: the full monitoring pipeline and the gauges and points of individual reports."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.functions.times import DEFAULT_TIME_ZONE
from fleetgauge.monitor import METRIC_REPORTS, Monitor, deliver
from fleetgauge.operators import alerts, nodes
from fleetgauge.operators.alerts import DEFAULT_RULES, AlertRule
from fleetgauge.operators.extensions import CustomMetric
from fleetgauge.operators.metrics import CLUSTER_TAG, DEFAULT_PREFIX, extract_key_tag
from fleetgauge.schemas import POLL_KEY
from fleetgauge.session import checkpoint, resolve_output_path
from fleetgauge.sinks.disk_usage import DISK_USAGE_REPORT, DISK_USAGE_ROUTE
from fleetgauge.sinks.metrics import Delivery, GaugeSink, Route, Sender
from fleetgauge.sources.database import Database
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output

QUEUE_AND_NODE_ROUTES = {
    "queue_metrics": Route(gauges=False, tag="service_class"),
    "node_health": Route(gauges=False, tag="Node"),
}


def monitoring_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    time_zone: str = DEFAULT_TIME_ZONE,
    database: Database | None = None,
    routes: Mapping[str, Route] | None = None,
    send_gauges: Sender | None = None,
    send_points: Sender | None = None,
    custom_metrics: Sequence[CustomMetric] = (),
) -> DataFrame:
    """Run the full monitoring pipeline on polls not yet in `output` and return total record counts for its sinks.

    If `database` is set, the three history tables are also published there. Senders replace the text file output.
    """
    delivery = Delivery(prefix, routes or {}, send_gauges, send_points)
    monitor = Monitor(
        spark,
        resolve_output_path(spark, output, "monitoring"),
        delivery,
        time_zone,
        custom_metrics,
        database,
    )
    monitor.update(Telemetry.open(spark, source))
    return monitor.summary()


def _run_gauge_report(
    spark: SparkSession, source: str, name: str, output: str | None, prefix: str
) -> DataFrame:
    gauge_sink, _ = deliver(
        Telemetry.open(spark, source),
        open_output(spark, output, "metrics"),
        {name: Route()},
        prefix,
    )
    return gauge_sink.read(name)


def user_activity(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write a gauge of running statements per user at each successful poll, or a single 0 if none are running."""
    return _run_gauge_report(spark, source, "user_activity", output, prefix)


def queue_metrics(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write per-queue gauges for running, waiting and returning query counts and mean durations in microseconds."""
    return _run_gauge_report(spark, source, "queue_metrics", output, prefix)


def query_series(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write two gauges to track each in-flight query: memory usage in gigabytes and the number of spilled steps."""
    return _run_gauge_report(spark, source, "query_series", output, prefix)


def node_health(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write ten hardware gauges per node and poll, and record missing datapoints in `node_gaps`."""
    telemetry = Telemetry.open(spark, source)
    store = open_output(spark, output, "metrics")
    gauge_sink = GaugeSink(store, prefix)
    readings = checkpoint(reports.compute_node_readings(telemetry))
    with store.transaction():
        gauge_sink.write({"node_health": nodes.node_health(readings)})
        store.save(
            "node_gaps",
            nodes.missing_node_metrics(
                nodes.node_metric_grid(telemetry.polls), readings
            ),
        )
    return gauge_sink.read("node_health")


def gauge_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Export all of the fleet's gauges as text lines, excluding those whose names are invalid in the line format."""
    routes = dict.fromkeys(METRIC_REPORTS, Route())
    gauge_sink, _ = deliver(
        Telemetry.open(spark, source),
        open_output(spark, output, "metrics"),
        routes,
        prefix,
    )
    return (
        gauge_sink.records.read()
        .where(F.col("line").isNotNull())
        .select(*POLL_KEY, "gauge_name", "value", "line")
    )


def disk_usage_points(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write schema disk usage as one JSON array of points per poll, and return the parsed points."""
    routes = {DISK_USAGE_REPORT: replace(DISK_USAGE_ROUTE, gauges=False)}
    _, point_sink = deliver(
        Telemetry.open(spark, source),
        open_output(spark, output, "metrics"),
        routes,
        prefix,
    )
    tag_cols = {
        "cluster_tag": F.col("tags")[CLUSTER_TAG],
        "schema_tag": F.col("tags")[DISK_USAGE_ROUTE.tag],
    }
    return (
        point_sink.read()
        .withColumns(tag_cols)
        .select("metric", "timestamp", "value", *tag_cols, "batch_size")
    )


def queue_and_node_points(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    routes: Mapping[str, Route] = QUEUE_AND_NODE_ROUTES,
) -> DataFrame:
    """Write the reports in `routes` (queue and hardware metrics by default) as points, and return the parsed points."""
    _, point_sink = deliver(
        Telemetry.open(spark, source),
        open_output(spark, output, "metrics"),
        routes,
        prefix,
    )
    key_tag = extract_key_tag()
    tag_cols = {
        "cluster_tag": F.col("tags")[CLUSTER_TAG],
        "tag_name": key_tag["key"],
        "tag_value": key_tag["value"],
    }
    return (
        point_sink.read()
        .withColumns(tag_cols)
        .select("metric", "timestamp", "value", *tag_cols)
    )


def gauge_alerts(
    spark: SparkSession, source: str, *, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Backtest alert rules against the queue and hardware gauges to see how often each would have fired."""
    telemetry = Telemetry.open(spark, source)
    metrics = reports.queue_metrics(telemetry).unionByName(
        reports.node_health(telemetry)
    )
    return alerts.gauge_alerts(metrics, telemetry.polls, rules)
