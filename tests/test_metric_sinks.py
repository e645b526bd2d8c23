"""Tests for the gauge and point sinks, metric routing and the collector."""

import json
import math
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.monitor import Monitor, PollMetrics
from fleetgauge.plans import (
    inspect_outputs,
    inspect_outputs_sql,
    monitoring,
    monitoring_sql,
)
from fleetgauge.sinks.history import ScanHistory
from fleetgauge.sinks.metrics import (
    SEND_BATCH_SIZE,
    Delivery,
    GaugeSink,
    PointSink,
    Route,
    route_outputs,
)
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Store
from tests.compare import assert_matches_sql, assert_rows, run_sql, collect_tuples
from tests.fleet import NOON, at, create_df

SCHEMA = "cluster_name string, snapshot_ts timestamp_ntz, metric string, metric_key string, value double"


def metrics(spark, *key_value_pairs, ts=NOON):
    return create_df(
        spark, SCHEMA, [("c", ts, "M", key, value) for key, value in key_value_pairs]
    )


def read_output_lines(directory):
    return sorted(
        line
        for path in Path(directory).rglob("*.txt")
        for line in path.read_text("utf-8").split("\n")
        if line
    )


def test_unserializable_gauges_are_quarantined(spark, output):
    sink = GaugeSink(Store(spark, output), "p")
    invalid_gauges = [
        ("a:b", 1.0),
        ("a|b", 1.0),
        ("a\nb", 1.0),
        ("a\r", 1.0),
        ("huge", math.inf),
    ]
    sink.write({"r": metrics(spark, ("a.b", 1e7), (None, 0.0), *invalid_gauges)})
    assert read_output_lines(output) == ["p.M.a.b.c:10000000|g", "p.M.default.c:0|g"]
    assert_rows(sink.set_aside().select("metric_key", "value"), invalid_gauges)


def test_delivery_is_deduplicated_per_poll_but_not_across_reports(spark, output):
    first = metrics(spark, ("k", 1.0))
    second = metrics(spark, ("k", 2.0), ts=at(1))
    GaugeSink(Store(spark, output), "p").write({"r": first})
    GaugeSink(Store(spark, output), "p").write(
        {"r": first.union(second), "other": first}
    )
    assert read_output_lines(output) == ["p.M.k.c:1|g", "p.M.k.c:1|g", "p.M.k.c:2|g"]


def test_routes_select_sinks_and_default_point_has_only_cluster_tag(spark, output):
    store = Store(spark, output)
    gauge_sink = GaugeSink(store, "p")
    point_sink = PointSink(store, "p")
    outputs = {
        "plain": metrics(spark, ("k", 1.0)),
        "both": metrics(spark, ('ü"\n', 0.5), (None, 0.0)),
    }
    route_outputs(outputs, {"both": Route(tag="schema")}, gauge_sink, point_sink)
    assert gauge_sink.read().count() == 3
    (array,) = map(json.loads, read_output_lines(point_sink.files.folders()[0]))
    common = {"metric": "p.M", "timestamp": 1_711_886_400}
    assert sorted(array, key=lambda point: point["value"]) == [
        common | {"value": 0.0, "tags": {"ClusterIdentifier": "c"}},
        common | {"value": 0.5, "tags": {"ClusterIdentifier": "c", "schema": 'ü"\n'}},
    ]


def test_custom_sender_replaces_file_output_and_is_retried(spark, output, tmp_path):
    def send(records):
        lines = [
            f"{row.report} {row.cluster_name} {row.snapshot_ts:%H:%M} {row.value}"
            for row in records
        ]
        if lines and not Path(tmp_path, "has failed").exists():
            Path(tmp_path, "has failed").touch()
            raise ConnectionError
        Path(tmp_path, f"{uuid.uuid4().hex}.txt").write_text("\n".join(lines))

    for _ in range(2):
        GaugeSink(Store(spark, output), "p", send).write(
            {"r": metrics(spark, ("k", 1.0), ("a:b", 2.0))}
        )
    assert read_output_lines(tmp_path) == ["r c 12:00 p.M.k.c:1|g"]
    assert read_output_lines(output) == []


def test_only_failed_batch_is_resent(spark, output, tmp_path):
    def send(records):
        lines = [row.value for row in records]
        Path(tmp_path, f"{uuid.uuid4().hex}.txt").write_text("\n".join(lines))
        if "p.M.0.c:1|g" in lines and not Path(tmp_path, "has failed").exists():
            Path(tmp_path, "has failed").touch()
            raise ConnectionError

    n_gauges = 3 * SEND_BATCH_SIZE
    GaugeSink(Store(spark, output), "p", send).write(
        {"r": metrics(spark, *((str(n), 1.0) for n in range(n_gauges)))}
    )
    sent = read_output_lines(tmp_path)
    assert len(set(sent)) == n_gauges < len(sent) <= n_gauges + SEND_BATCH_SIZE


def test_export_writes_each_gauge_exactly_once(spark, awkward, output):
    monitoring.gauge_export(spark, awkward, output=output)
    exported = monitoring.gauge_export(spark, awkward, output=output)
    assert_matches_sql(exported.drop("line"), awkward, monitoring_sql.EXPORTABLE_GAUGES)
    rows = collect_tuples(exported, "gauge_name", "value", "line")
    assert read_output_lines(output) == sorted(line for _, _, line in rows)
    for name, value, line in rows:
        match = re.fullmatch(r"(.*):(-?[0-9]+(?:\.[0-9]+)?)\|g", line)
        assert match[1] == name and abs(float(match[2]) - value) <= 1e-6


def test_json_arrays_group_points_by_poll_and_metric(spark, awkward):
    points = []
    for n_points, payload in collect_tuples(
        inspect_outputs.points_to_json(spark, awkward), "n_points", "payload"
    ):
        array = json.loads(payload)
        assert (
            len(array) == n_points
            and len({(point["metric"], point["timestamp"]) for point in array}) == 1
        )
        points += [tuple(point.values()) for point in array]
    expected = collect_tuples(run_sql(awkward, inspect_outputs_sql.TO_POINTS))
    assert_rows(points, [(*fields, json.loads(tags)) for *fields, tags in expected])


def test_write_points_preserves_user_names(spark, awkward):
    arrays = [
        json.loads(line)
        for (line,) in collect_tuples(inspect_outputs.write_points(spark, awkward))
    ]
    actual = [
        (point["tags"].get("user"), point["value"])
        for array in arrays
        for point in array
    ]
    assert_rows(
        actual,
        collect_tuples(
            run_sql(awkward, monitoring_sql.USER_METRICS), "metric_key", "value"
        ),
    )


def test_node_samples_are_read_once_for_hardware_gauges_and_gaps(spark, fleet, output):
    telemetry = (
        fleet.poll(4, 5, num_nodes=1)
        .add("node_samples", node="Leader", value=7.0)
        .telemetry(spark)
    )
    loaded = []
    metrics = PollMetrics(Store(spark, output), {}, Delivery())
    metrics.update(
        Telemetry(
            lambda relation, period: loaded.append(relation.name)
            or telemetry.load(relation, period)
        )
    )
    assert loaded.count("node_samples") == 1
    assert_rows(
        metrics.read().select("snapshot_ts", "metric", "value"),
        [(at(4), "CPUUtilization", 7.0)],
    )
    assert_rows(
        metrics.node_gaps.read().groupBy("snapshot_ts").count(),
        [(at(4), 9), (at(5), 10)],
    )


def test_interrupted_collector_resumes_and_rerun_writes_nothing(
    spark, awkward, output, monkeypatch
):
    def interrupt(history, batch):
        raise InterruptedError

    telemetry = Telemetry.open(spark, awkward)
    earlier_polls = telemetry.polls.where(
        F.col("snapshot_ts") < F.lit("2024-03-28").cast("timestamp_ntz")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ScanHistory, "_take_in", interrupt)
        Monitor(spark, output).update(telemetry, earlier_polls)

    monitoring.monitoring_run(spark, awkward, output=output)
    files = set(Path(output).rglob("*"))
    assert_matches_sql(
        monitoring.monitoring_run(spark, awkward, output=output),
        awkward,
        monitoring_sql.MONITORING_RUN,
    )
    assert set(Path(output).rglob("*")) == files
