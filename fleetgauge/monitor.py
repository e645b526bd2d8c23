"""The end-to-end collector: computes every report and writes gauges, points and the three history tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.functions.times import DEFAULT_TIME_ZONE, epoch_seconds
from fleetgauge.operators import nodes
from fleetgauge.operators.extensions import CustomMetric
from fleetgauge.operators.history import LAST_MODIFIED_COLUMN
from fleetgauge.operators.metrics import (
    DEFAULT_PREFIX,
    extract_key_tag,
    points_from_json,
)
from fleetgauge.primitives.joins import union_by_name
from fleetgauge.schemas import CLUSTER, POLL_KEY, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint, map_concurrently
from fleetgauge.sinks.disk_usage import DISK_USAGE_REPORT, DiskUsageDelivery
from fleetgauge.sinks.history import QueryHistory, ScanHistory, TableHistory
from fleetgauge.sinks.incremental import AppendOnlyReport, Report
from fleetgauge.sinks.metrics import (
    Delivery,
    GaugeSink,
    MetricDelivery,
    PointSink,
    Route,
    route_outputs,
)
from fleetgauge.sources.database import Database
from fleetgauge.sources.telemetry import PollBatch, Telemetry
from fleetgauge.store import Store

# Reports that depend only on the snapshots of a single poll.
SNAPSHOT_GAUGES = {
    "user_activity": reports.user_activity,
    "queue_metrics": reports.queue_metrics,
    "query_series": reports.query_series,
}

METRIC_REPORTS = {
    **SNAPSHOT_GAUGES,
    "node_health": reports.node_health,
    DISK_USAGE_REPORT: reports.disk_usage_metrics,
}

_GAP_SCHEMA = schema_of(
    cluster_name=TEXT, snapshot_ts=TIMESTAMP, node=TEXT, metric=TEXT, reason=TEXT
)


def deliver(
    telemetry: Telemetry,
    store: Store,
    routes: Mapping[str, Route],
    prefix: str = DEFAULT_PREFIX,
) -> tuple[GaugeSink, PointSink]:
    """Compute only the metric reports listed in `routes`, over all polls, and write records not yet in the store."""
    gauges = GaugeSink(store, prefix)
    points = PointSink(store, prefix)
    with store.transaction():
        route_outputs(
            {name: METRIC_REPORTS[name](telemetry) for name in routes},
            routes,
            gauges,
            points,
        )
    return gauges, points


def node_gap_log(store: Store) -> AppendOnlyReport:
    """Return an append-only log of the hardware gauges missing a datapoint in each poll."""
    return AppendOnlyReport(
        store, "node_gaps", reports.missing_node_metrics, _GAP_SCHEMA
    )


class PollMetrics(MetricDelivery):
    """Delivers hardware gauges along with the given reports, and records missing datapoints in `node_gaps`.

    The gauges and gaps are computed in a single pass over the hardware samples.
    """

    def __init__(
        self, store: Store, other_reports: Mapping[str, Report], delivery: Delivery
    ):
        super().__init__(store, other_reports, delivery)
        self.node_gaps = store.create_table(
            "node_gaps", _GAP_SCHEMA, by_day_of="snapshot_ts"
        )

    def _take_in(self, batch: PollBatch) -> None:
        readings = checkpoint(reports.compute_node_readings(batch))
        other_outputs = {name: report(batch) for name, report in self.reports.items()}
        self.node_gaps.append(
            nodes.missing_node_metrics(nodes.node_metric_grid(batch.polls), readings),
            batch.period,
        )
        self._route(
            {"node_health": nodes.node_health(readings), **other_outputs}, batch.period
        )


def _to_sink_records(
    df: DataFrame,
    sink: str,
    name: Column | str,
    item: Column | str,
    value_col: str = "value",
) -> DataFrame:
    selected = df.select(
        CLUSTER,
        F.lit(sink),
        "report",
        "snapshot_ts",
        name,
        item,
        F.col(value_col).cast("double"),
    )
    return selected.toDF(
        CLUSTER, "sink", "report", "snapshot_ts", "name", "item", "value"
    )


def _parse_point_records(records: DataFrame) -> DataFrame:
    """Parse the JSON point arrays (`payload`) of each `report` and poll into the `Monitor.read` schema."""
    points = points_from_json(
        records.withColumnRenamed("metric", "name"),
        "payload",
        ["report", *POLL_KEY, "name"],
    )
    return _to_sink_records(points, "points", "name", extract_key_tag()["value"])


def to_history_records(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Convert the three history tables to the `Monitor.read` schema, keeping each row's key and primary metric."""
    output_cols = {
        "query_history": (F.col("query_id").cast("string"), "state", "num_diskhits"),
        "scan_history": (
            F.concat_ws("/", "query_id", "queue"),
            "tablename",
            "rows_scan",
        ),
        "table_history": ("schemaname", "tablename", "m1_num_scan"),
    }
    return union_by_name(
        _to_sink_records(
            df.withColumns(
                {"report": F.lit(name), "snapshot_ts": F.col(LAST_MODIFIED_COLUMN)}
            ),
            "history",
            *output_cols[name],
        )
        for name, df in histories.items()
    )


class Monitor:
    """Manages all collector outputs under one directory.

    Each output has its own store and ledger of processed polls, so outputs update concurrently and each resumes with
    exactly its unprocessed polls after a restart. `custom_metrics` are delivered along with the built-in metrics. If
    `database` is given, the three histories are also written to it, in the tables listed in `published`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delivery: Delivery = Delivery(),
        time_zone: str = DEFAULT_TIME_ZONE,
        custom_metrics: Sequence[CustomMetric] = (),
        database: Database | None = None,
    ):
        def open_store(name: str) -> Store:
            return Store(spark, f"{path}/{name}")

        custom_reports = {
            metric.report: partial(reports.custom_metric, metric=metric)
            for metric in custom_metrics
        }
        self.metrics = PollMetrics(
            open_store("metrics"), SNAPSHOT_GAUGES | custom_reports, delivery
        )
        self.disk_usage = DiskUsageDelivery(open_store("disk_usage"), delivery)
        self.histories = {
            "query_history": QueryHistory(open_store("query_history"), time_zone),
            "scan_history": ScanHistory(open_store("scan_history"), time_zone),
            "table_history": TableHistory(open_store("table_history")),
        }
        self.published = {
            name: history.publish_to(database)
            for name, history in self.histories.items()
            if database
        }

    def update(self, telemetry: Telemetry, polls: DataFrame | None = None) -> None:
        """Update every output with `polls`, which defaults to all polls in `telemetry`."""
        outputs = [*self.histories.values(), self.metrics, self.disk_usage]
        map_concurrently(
            self.metrics.store.spark,
            lambda output: output.update(telemetry, polls),
            outputs,
        )

    def read(self) -> DataFrame:
        """Return all stored gauge, point and history rows.

        Each row has its cluster, `sink`, `report`, `snapshot_ts`, `name`, `item` and `value`.
        """
        outputs = [self.metrics, self.disk_usage]
        gauges = _to_sink_records(
            union_by_name(output.gauges.records.read() for output in outputs),
            "gauges",
            "metric",
            "metric_key",
        )
        points = _parse_point_records(
            union_by_name(output.points.records.read() for output in outputs)
        )
        return union_by_name(
            [
                gauges,
                points,
                to_history_records(
                    {name: history.read() for name, history in self.histories.items()}
                ),
            ]
        )

    def summary(self) -> DataFrame:
        """Return the record count and the first and last timestamps (Unix seconds) per cluster, sink and report."""
        return (
            self.read()
            .groupBy(CLUSTER, "sink", "report")
            .agg(
                F.count("*").alias("n_records"),
                epoch_seconds(F.min("snapshot_ts")).alias("first_epoch"),
                epoch_seconds(F.max("snapshot_ts")).alias("last_epoch"),
            )
        )
