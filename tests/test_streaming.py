"""Streaming job tests. Each test stops its stream after every input batch and restarts it from its checkpoint."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.filesystem import FileSystem
from fleetgauge.schemas import BROADCASTS, NODE_SAMPLES, QUERY_STEPS, SCANS
from fleetgauge.sources.files import stream_telemetry
from fleetgauge.sources.telemetry import get_table_path
from fleetgauge.store import Table
from fleetgauge.streaming import nodes, scans, spills
from tests.compare import assert_rows
from tests.fleet import UNFINISHED_END_TIME, at


@pytest.fixture
def follow(spark, fleet):
    """Return a function that writes the fleet's pending rows and reads the given table as a stream."""
    return lambda relation: stream_telemetry(
        spark, get_table_path(fleet.deliver(), relation), relation
    )


def test_disk_hits_count_each_step_once_per_successful_poll(
    spark, fleet, follow, output
):
    fleet.poll(0, 1, 2).poll(3, ok=False)
    for batch in (((1, "t"), (2, "f"), (3, "t")), ((1, "t"), (0, "t"))):
        for minute, is_diskbased in batch:
            fleet.add(
                "query_steps", snapshot_ts=at(minute), step=0, is_diskbased=is_diskbased
            )
        totals_df = spills.stream_disk_hits(
            follow(QUERY_STEPS), fleet.telemetry(spark), output
        ).wait()
    assert_rows(totals_df, [("c", 1, 2, at(0), at(2))])


def test_steps_are_not_counted_until_their_poll_record_arrives(
    spark, fleet, follow, output
):
    telemetry = fleet.add("query_steps", is_diskbased="t").telemetry(spark)
    stream = spills.stream_disk_hits(
        follow(QUERY_STEPS), telemetry, output, interval="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        assert_rows(stream.read(), [])
        fleet.poll(0).deliver()
        fleet.add("query_steps", snapshot_ts=at(1), is_diskbased="t").deliver()
        stream.query.processAllAvailable()
        assert_rows(stream.read(), [("c", 1, 1, at(0), at(0))])
        assert not stream.query.recentProgress[0].stateOperators
    finally:
        stream.query.stop()


def test_spills_join_broadcasts_regardless_of_arrival_order(fleet, follow, output):
    def run_stream():
        result_df = spills.stream_spills_after_broadcast(
            follow(QUERY_STEPS), follow(BROADCASTS), output
        ).wait()
        return result_df.drop("cluster_name")

    fleet.add("query_steps", step=1, is_diskbased="t").add(
        "broadcasts", query_id=2, step=1, row_count=5
    )
    assert_rows(run_stream(), [])
    fleet.add("query_steps", query_id=2, snapshot_ts=at(10), is_diskbased="t")
    for logged_at, row_count in (
        (at(-10), 7),
        (at(0), None),
        (at(-10, microseconds=-1), 100),
        (at(microseconds=1), 100),
    ):
        fleet.add("broadcasts", logged_at=logged_at, row_count=row_count)
    assert_rows(run_stream(), [(at(0), 1, 1, 2, 7), (at(10), 2, 1, 1, 5)])
    fleet.add("query_steps", step=1, is_diskbased="t").add(
        "query_steps", step=2, is_diskbased="t"
    )
    fleet.add("broadcasts", query_id=2, step=1, row_count=5)
    assert_rows(run_stream(), [(at(0), 1, 2, 2, 7), (at(10), 2, 1, 1, 5)])


def test_month_late_sample_is_counted_once_and_its_batch_reads_only_its_date_partition(
    fleet, follow, output, monkeypatch
):
    original_scan = Table._scan
    scanned_partitions = []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, paths: scanned_partitions.extend(paths)
        or original_scan(table, paths),
    )
    for batch in (
        ((at(0), 1.0), (at(days=31), 5.0)),
        ((at(0), 1.0), (at(seconds=59), 3.0)),
    ):
        scanned_partitions.clear()
        for sample_ts, value in batch:
            fleet.add("node_samples", sample_ts=sample_ts, value=value, copies=2)
        stream = nodes.stream_node_minutes(follow(NODE_SAMPLES), output)
        stream.query.awaitTermination()
    assert {path.rpartition("=")[2] for path in scanned_partitions} == {"2024-03-31"}
    assert_rows(
        stream.read().select("minute_start", "n_samples", "value"),
        [(at(0), 2, 2.0), (at(days=31), 1, 5.0)],
    )


def test_minute_is_emitted_once_after_its_deadline_when_equal_arrival_times_span_batches(
    fleet, follow, output
):
    def process_samples(*samples):
        for sample_ts, received_at, value in samples:
            fleet.add(
                "node_samples",
                sample_ts=sample_ts,
                received_at=received_at,
                value=value,
            )
        result_df = nodes.stream_settled_node_minutes(
            follow(NODE_SAMPLES), output, prefix="p"
        ).wait()
        return result_df.select("minute_start", "value", "gauge_name")

    clock_skewed_sample = (at(60), at(1), 0.0)
    assert_rows(
        process_samples(
            (at(0.5), at(1), 1.0), clock_skewed_sample, (at(3.9), at(3.9), 0.0)
        ),
        [],
    )
    expected_rows = [(at(0), 2.0, "p.CPUUtilization.Compute-0.c")]
    assert_rows(process_samples((at(0.5), at(1), 1.0), (at(4), at(4), 0.0)), [])
    after_deadline = at(4, microseconds=1)
    final_batch = [
        (at(0), at(4), 3.0),
        (at(0), after_deadline, 90.0),
        (after_deadline, after_deadline, 0.0),
    ]
    for _ in range(2):
        assert_rows(process_samples(*final_batch), expected_rows)


def test_batch_replayed_after_failure_is_not_appended_twice(
    fleet, follow, output, monkeypatch
):
    original_publish = FileSystem.publish

    def publish_then_fail(fs, path, text):
        original_publish(fs, path, text)
        raise InterruptedError

    fleet.add("query_steps", is_diskbased="t").add("broadcasts", row_count=5)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "publish", publish_then_fail)
        spills.stream_spills_after_broadcast(
            follow(QUERY_STEPS), follow(BROADCASTS), output
        ).wait()
    fleet.add("broadcasts", row_count=1)
    resumed_df = spills.stream_spills_after_broadcast(
        follow(QUERY_STEPS), follow(BROADCASTS), output
    ).wait()
    assert_rows(resumed_df, [("c", at(0), 1, 1, 2, 6)])


def test_file_with_missing_column_fails_the_stream_and_is_processed_after_correction(
    fleet, follow, output
):
    file_path = Path(
        fleet.add("node_samples", value=3.0).deliver(),
        "node_samples.parquet",
        "0.parquet",
    )
    original_table = pq.read_table(file_path)
    pq.write_table(original_table.drop_columns("value"), file_path)
    with pytest.raises(
        StreamingQueryException,
        match="node_samples.parquet/0.parquet: value is missing",
    ):
        nodes.stream_node_minutes(follow(NODE_SAMPLES), output).wait()
    pq.write_table(original_table, file_path)
    minutes_df = nodes.stream_node_minutes(follow(NODE_SAMPLES), output).wait()
    assert_rows(
        minutes_df.select("minute_start", "n_samples", "value"), [(at(0), 1, 3.0)]
    )


def test_json_file_with_missing_key_fails_the_stream_even_if_all_rows_are_filtered_out(
    spark, fleet, tmp_path, output
):
    def write_and_stream_json(relation, *omitted_columns):
        table_dir = tmp_path / "json [lines]" / relation.name
        table_dir.mkdir(parents=True, exist_ok=True)
        keys = [name for name in relation.columns if name not in omitted_columns]
        records = (
            {key: row[key] for key in keys if key in row}
            for row in fleet.pending[relation.name]
        )
        (table_dir / "0.json").write_text(
            "".join(f"{json.dumps(record, default=str)}\n" for record in records)
        )
        return stream_telemetry(
            spark, f"{tmp_path}/json*/{relation.name}", relation, "json"
        )

    def run_stream(*omitted_columns):
        return spills.stream_spills_after_broadcast(
            write_and_stream_json(QUERY_STEPS, *omitted_columns),
            write_and_stream_json(BROADCASTS),
            output,
        ).wait()

    fleet.add("query_steps", is_diskbased="t", userid=None).add(
        "query_steps", step_label="sort", workmem=1
    )
    fleet.add("broadcasts", row_count=5)
    with pytest.raises(
        StreamingQueryException, match="query_steps/0.json: is_diskbased is missing"
    ):
        run_stream("is_diskbased")
    assert_rows(run_stream(), [("c", at(0), 1, 1, 1, 5)])


def test_late_samples_split_shorten_and_remove_reporting_gaps(fleet, follow, output):
    def process_samples(**minutes_by_node):
        for node, minutes in minutes_by_node.items():
            for minute in minutes:
                fleet.add(
                    "node_samples", node=node, metric="Anything", sample_ts=at(minute)
                )
        return (
            nodes.stream_node_silences(follow(NODE_SAMPLES), output)
            .wait()
            .drop("cluster_name")
        )

    assert_rows(
        process_samples(a=[0, 3, 13], b=[9]),
        [("a", at(3), at(13), 600.0), ("b", at(9), None, 240.0)],
    )
    assert_rows(
        process_samples(a=[14]),
        [("a", at(3), at(13), 600.0), ("b", at(9), None, 300.0)],
    )
    assert_rows(
        process_samples(a=[8], b=[11]),
        [("a", at(3), at(8), 300.0), ("a", at(8), at(13), 300.0)],
    )
    assert_rows(
        process_samples(a=[-5, 6, 8, 12]),
        [("a", at(-5), at(0), 300.0), ("a", at(8), at(12), 240.0)],
    )


def test_scan_is_counted_once_in_each_of_three_sliding_windows(fleet, follow, output):
    for overrides in (
        {"endtime": UNFINISHED_END_TIME},
        {"starttime": at(microseconds=-1), "endtime": at(seconds=1)},
    ):
        fleet.add("scans", step=0, row_count=4).add("scans", **overrides)
        windows_df = scans.stream_table_scan_windows(follow(SCANS), output).wait()
    assert_rows(
        windows_df.drop("cluster_name", "tablename"),
        [
            (at(0), 1, None, 2.0),
            (at(60), 2, 4.0, 1.0),
            (at(120), 2, 4.0, 1.0),
            (at(180), 1, 4.0, 0.0),
        ],
    )
