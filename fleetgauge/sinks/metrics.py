"""Gauge and time-series sinks, and metric routing.

Each sink stores its records in a table and publishes the wire format as text files, both partitioned by poll date.
A custom sender can replace the text files. It runs on the executors with at-least-once delivery, so it may receive
duplicates after a failure.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators.metrics import (
    DEFAULT_PREFIX,
    METRIC_SCHEMA,
    format_gauge_line,
    points_from_json,
    points_to_json,
    to_gauges,
    to_points,
    union_metrics,
)
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.schemas import LONG, POLL_KEY, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint
from fleetgauge.sinks.incremental import IncrementalOutput, Report
from fleetgauge.sources.telemetry import PollBatch
from fleetgauge.store import Store

# Receives rows with `report`, `cluster_name`, `snapshot_ts` and `value` (a gauge line or JSON array).
Sender = Callable[[Iterator[Row]], None]

# Maximum rows per sender call. A retry resends only the rows of the failed call.
SEND_BATCH_SIZE = 5000

# Seconds to wait before each retry. Once retries are exhausted, the batch fails and is resent on the next run.
RETRY_DELAYS = (0, 1, 5)

GAUGE_COLUMNS = [*METRIC_SCHEMA.names, "gauge_name"]

_DELIVERY_KEY = ["report", *POLL_KEY]


def _send_partitions(lines_df: DataFrame, send: Sender) -> None:
    def send_with_retries(rows: tuple[Row, ...]) -> None:
        for delay in RETRY_DELAYS:
            try:
                return send(iter(rows))
            except Exception:
                logging.getLogger(__name__).warning(
                    "A sender failed; trying again in %s s", delay, exc_info=True
                )
                time.sleep(delay)
        return send(iter(rows))

    def send_partition(partition: Iterator[Row]) -> None:
        for rows in batched(partition, SEND_BATCH_SIZE):
            send_with_retries(rows)

    lines_df.foreachPartition(send_partition)


class TextSink:
    """A sink that delivers a text column once per report and poll, and stores every record.

    An `incremental` sink skips deduplication, because its output's ledger ensures each poll is written only once.
    Otherwise, each write is deduplicated against the stored records in its `period`, which defaults to all time.
    """

    name: str
    schema: StructType
    text: str

    def __init__(
        self,
        store: Store,
        prefix: str = DEFAULT_PREFIX,
        send: Sender | None = None,
        *,
        incremental: bool = False,
    ):
        self.store = store
        self.prefix = prefix
        self._send = send
        self._incremental = incremental
        self.records = store.create_table(
            self.name, self.schema, by_day_of="snapshot_ts"
        )
        self.files = store.create_table(
            f"{self.name}_text",
            schema_of(value=TEXT),
            by_day_of="snapshot_ts",
            file_format="text",
        )

    def read_text(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the delivered lines as a `value` column. Filtering by period requires the records table."""
        if self._send or period != ALL_TIME:
            return self._lines(self.records.read(period=period)).select("value")
        return self.files.read()

    def withdraw(self, polls_df: DataFrame) -> None:
        """Delete the given polls by rewriting their daily partitions, including closed ones.

        Data already passed to a sender cannot be deleted, only superseded.
        """
        if partitions := self.records.parts_of(polls_df):
            remaining_df = checkpoint(
                self.records.read_parts(partitions).join(
                    polls_df, POLL_KEY, "left_anti"
                )
            )
            with self.store.transaction():
                self.records.rewrite(partitions, remaining_df)
                if not self._send:
                    self.files.rewrite(
                        self.files.parts_of(polls_df), self._lines(remaining_df)
                    )

    def _lines(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(
            *_DELIVERY_KEY, F.col(self.text).alias("value")
        ).dropna(subset="value")

    def _complete(self, records_df: DataFrame) -> DataFrame:
        """Add derived columns. This runs after the shuffle to reduce the amount of data shuffled."""
        return records_df

    def _deliver(self, records_df: DataFrame, period: Period) -> None:
        if not self._incremental and not self.records.is_new:
            delivered_keys_df = (
                self.records.read(period=period).select(*_DELIVERY_KEY).distinct()
            )
            records_df = salted_join(
                records_df,
                delivered_keys_df,
                _DELIVERY_KEY,
                "left_anti",
                LIGHT_SALT_WAYS,
            )
        rebalanced_df = (
            records_df.withColumn("day", F.col("snapshot_ts").cast("date"))
            .hint("rebalance", "day")
            .drop("day")
        )
        with self.store.transaction():
            lines_df = self._lines(
                self.records.append_arranged(self._complete(rebalanced_df), period)
            )
            if self._send:
                _send_partitions(lines_df, self._send)
            else:
                self.files.append_arranged(lines_df, period)


class GaugeSink(TextSink):
    """A sink for `<name>:<value>|g` gauge lines. Gauges the format cannot represent are stored with a null line."""

    name, text = "gauges", "line"
    schema = StructType(
        [
            *schema_of(report=TEXT),
            *METRIC_SCHEMA,
            *schema_of(gauge_name=TEXT, line=TEXT),
        ]
    )

    def write(
        self, reports: Mapping[str, DataFrame], period: Period = ALL_TIME
    ) -> None:
        """Write metric DataFrames, keyed by report name."""
        self._deliver(union_metrics(reports), period)

    def read(self, *report_names: str, period: Period = ALL_TIME) -> DataFrame:
        """Read the gauges of the given reports, or of all by default. Partitions outside `period` are pruned."""
        records_df = self.records.read(period=period)
        return (
            records_df.where(F.col("report").isin(*report_names))
            if report_names
            else records_df
        ).select(*GAUGE_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the gauges that could not be serialized as a line."""
        return self.records.read().where(F.col("line").isNull()).select(*GAUGE_COLUMNS)

    def _complete(self, records_df: DataFrame) -> DataFrame:
        return to_gauges(records_df, self.prefix).withColumn(
            "line", format_gauge_line()
        )


class PointSink(TextSink):
    """A sink for tagged time-series points, written as one single-line JSON array per poll and metric."""

    name, text = "points", "payload"
    schema = schema_of(
        report=TEXT,
        cluster_name=TEXT,
        snapshot_ts=TIMESTAMP,
        metric=TEXT,
        n_points=LONG,
        payload=TEXT,
    )

    def write(
        self,
        reports: Mapping[str, DataFrame],
        tags: Mapping[str, str],
        period: Period = ALL_TIME,
    ) -> None:
        """Write metric DataFrames, keyed by report name. `tags` maps each report to the tag for its metric keys."""
        points_df = union_by_name(
            to_points(union_metrics({name: metrics_df}), tags[name], self.prefix)
            for name, metrics_df in reports.items()
        )
        self._deliver(points_to_json(points_df, "report"), period)

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the points by parsing the delivered JSON arrays."""
        return points_from_json(self.read_text(period))


@dataclass(frozen=True)
class Route:
    """Sink routing for a report: `gauges` enables the gauge sink, and `tag` the point sink (under `points_name`)."""

    gauges: bool = True
    tag: str | None = None
    points_name: str | None = None


def route_outputs(
    outputs: Mapping[str, DataFrame],
    routes: Mapping[str, Route],
    gauge_sink: GaugeSink,
    point_sink: PointSink,
    period: Period = ALL_TIME,
) -> None:
    """Route each metric DataFrame to its sinks (gauges by default). Those sent to both are computed only once."""
    gauge_reports, point_reports, tags = {}, {}, {}
    for name, metrics_df in outputs.items():
        route = routes.get(name, Route())
        output_df = checkpoint(metrics_df) if route.gauges and route.tag else metrics_df
        if route.gauges:
            gauge_reports[name] = output_df
        if route.tag:
            point_reports[route.points_name or name] = output_df
            tags[route.points_name or name] = route.tag
    if gauge_reports:
        gauge_sink.write(gauge_reports, period)
    if point_reports:
        point_sink.write(point_reports, tags, period)


@dataclass(frozen=True)
class Delivery:
    """Metric delivery settings: the name prefix, per-report routes and optional senders that replace file output."""

    prefix: str = DEFAULT_PREFIX
    routes: Mapping[str, Route] = field(default_factory=dict)
    send_gauges: Sender | None = None
    send_points: Sender | None = None


class MetricOutput(IncrementalOutput):
    """An incremental output that writes to a gauge sink and a point sink."""

    def __init__(
        self,
        store: Store,
        name: str,
        delivery: Delivery,
        default_routes: Mapping[str, Route],
    ):
        super().__init__(store, name)
        self.routes = {**default_routes, **delivery.routes}
        self.gauges = GaugeSink(
            store, delivery.prefix, delivery.send_gauges, incremental=True
        )
        self.points = PointSink(
            store, delivery.prefix, delivery.send_points, incremental=True
        )

    def _relevant(self, polls_df: DataFrame) -> DataFrame:
        """Keep failed polls: hardware readings and forward-filled results still publish; other reports skip them."""
        return polls_df

    def _route(self, outputs: Mapping[str, DataFrame], period: Period) -> None:
        route_outputs(outputs, self.routes, self.gauges, self.points, period)

    def read(self) -> DataFrame:
        return self.gauges.read()


class MetricDelivery(MetricOutput):
    """Computes the given metric reports for each new poll, and routes them to the two sinks."""

    def __init__(
        self,
        store: Store,
        reports: Mapping[str, Report],
        delivery: Delivery = Delivery(),
    ):
        super().__init__(store, "metrics", delivery, {})
        self.reports = reports

    def _take_in(self, batch: PollBatch) -> None:
        self._route(
            {name: report(batch) for name, report in self.reports.items()}, batch.period
        )
