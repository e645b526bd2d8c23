"""Daily compaction tests: store metadata scales with day count, and batch cost is independent of earlier batches."""

from collections import Counter
from pathlib import Path

import pytest

from fleetgauge import reports
from fleetgauge.filesystem import FileSystem
from fleetgauge.periods import Period
from fleetgauge.schemas import POLL_KEY
from fleetgauge.sinks.incremental import AppendOnlyReport
from fleetgauge.sinks.metrics import GaugeSink
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Store, Table
from fleetgauge.streaming.nodes import node_minutes
from fleetgauge.streaming.spills import DiskHits, accumulate_disk_hits
from tests.compare import (
    assert_rows,
    get_scanned_day_partitions,
    count_rows_in_files,
    collect_tuples,
)
from tests.fleet import at, create_df

MARCH_30 = "2024-03-30"
MARCH_31 = "2024-03-31"
APRIL_1 = "2024-04-01"
METRICS_SCHEMA = "cluster_name string, snapshot_ts timestamp_ntz, metric string, metric_key string, value double"


def count_folders_by_day(table: Table) -> dict[str, int]:
    """Return the number of folders per day in the table's published version."""
    published = Store(table.store.spark, table.store.path).table(table.name)
    return dict(
        Counter(folder.partition("/day=")[2][:10] for folder in published.folders())
    )


def list_day_folders(table: Table, day: str) -> list[str]:
    return [folder for folder in table.folders() if f"day={day}" in folder]


@pytest.fixture
def add_times(spark, output):
    """Provide a function that appends one row per timestamp to a day-partitioned table and returns the table."""

    def append_timestamps(*timestamps):
        df = create_df(spark, "ts timestamp_ntz", list(zip(timestamps)))
        table = Store(spark, output).create_table("t", df.schema, by_day_of="ts")
        table.append(df, Period.covering(zip(timestamps, timestamps, strict=True)))
        return table

    return append_timestamps


@pytest.fixture
def folders_opened(monkeypatch):
    original_scan, opened = Table._scan, []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, folders: opened.extend(folders) or original_scan(table, folders),
    )
    return opened


def test_completed_gauge_days_are_compacted_and_incremental_reads_return_each_line_once(
    spark, output
):
    timestamps = [at(minute, days=day) for day in (-1, 0, 1) for minute in range(4)]
    consumed_lines = []
    last_version = 0
    for i, ts in enumerate(timestamps):
        sink = GaugeSink(Store(spark, output), "p")
        sink.write(
            {"r": create_df(spark, METRICS_SCHEMA, [("c", ts, "M", "k", i)])},
            Period.between(ts, ts),
        )
        if i in (1, 6, 11):
            consumed_lines += collect_tuples(
                spark.read.text(sink.files.folders(after_version=last_version)).select(
                    "value"
                )
            )
            last_version = sink.store.version.number
    expected_lines = [(f"p.M.k.c:{i}|g",) for i in range(12)]
    assert (
        count_folders_by_day(sink.records)
        == count_folders_by_day(sink.files)
        == {MARCH_30: 1, MARCH_31: 1, APRIL_1: 4}
    )
    assert_rows(consumed_lines, expected_lines)
    assert_rows(sink.read_text(), expected_lines)
    day_df = sink.read(period=Period.between(at(hours=-12), at(hours=11)))
    assert (
        get_scanned_day_partitions(day_df) == {MARCH_31}
        and len(day_df.inputFiles()) == 1
        and day_df.count() == 4
    )
    assert len(sink.read(period=Period.between(timestamps[-1])).inputFiles()) == 1


def test_partition_is_compacted_despite_continuous_late_data(add_times, monkeypatch):
    monkeypatch.setattr("fleetgauge.store.MAX_LATE_FOLDERS", 3)
    folder_counts = [
        count_folders_by_day(add_times(at(minute, days=-1), at(minute)))[MARCH_30]
        for minute in range(5)
    ]
    table = add_times()
    assert folder_counts == [1, 2, 1, 2, 1] and table.read().count() == 10
    incremental_df = table.store.spark.read.parquet(
        *table.folders(after_version=1)
    ).select("ts")
    assert_rows(
        incremental_df,
        [(at(minute, days=day),) for minute in range(1, 5) for day in (-1, 0)],
    )


def test_far_future_timestamp_does_not_trigger_compaction_of_current_day(add_times):
    add_times(at(0), at(days=400))
    assert [
        count_folders_by_day(add_times(at(minute)))[MARCH_31] for minute in (1, 2)
    ] == [2, 3]


def test_late_data_does_not_rewrite_large_partition(add_times, monkeypatch):
    monkeypatch.setattr("fleetgauge.store.SETTLED_BYTES", 5000)
    [large_folder] = add_times(
        *(at(seconds=second**1.1, days=-1) for second in range(5000))
    ).folders()
    for minute in (1, 2, 3):
        add_times(at(minute, days=-1))
        table = add_times(at(minute))
        assert (
            list_day_folders(table, MARCH_30)[0] == large_folder
            and count_folders_by_day(table)[MARCH_30] == 2
        )
    assert table.read().count() == 5006


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(add_times, monkeypatch):
    def interrupt_publish(filesystem, path, text):
        raise InterruptedError

    add_times(at(0))
    add_times(at(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "publish", interrupt_publish)
        add_times(at(days=1))
    table = add_times(at(days=1))
    assert count_folders_by_day(table) == {MARCH_31: 1, APRIL_1: 1}
    assert_rows(table.read(), [(at(0),), (at(1),), (at(days=1),)])


def test_append_only_report_compacts_completed_days_across_clusters_and_batches(
    spark, fleet, output
):
    def select_poll_keys(telemetry):
        return telemetry.polls.select(*POLL_KEY)

    for ts in (at(0), at(1), at(2), at(days=1)):
        for cluster in "abc":
            fleet.add("polls", cluster_name=cluster, snapshot_ts=ts)
        telemetry = fleet.telemetry(spark)
        report = AppendOnlyReport(
            Store(spark, output),
            "seen",
            select_poll_keys,
            select_poll_keys(telemetry).schema,
        )
        report.update(telemetry)
    assert count_folders_by_day(report.table) == {MARCH_31: 1, APRIL_1: 1}
    assert (
        len(list(Path(*list_day_folders(report.table, MARCH_31)).rglob("*.parquet")))
        == 3
    )
    assert_rows(report.read(), select_poll_keys(telemetry))


@pytest.fixture
def copy_polls(spark, output):
    """Provide a function that updates a report of poll keys from an archive, optionally for a single cluster."""

    def update_report(archive, cluster=None):
        schema = create_df(
            spark, "cluster_name string, snapshot_ts timestamp_ntz", []
        ).schema
        report = AppendOnlyReport(
            Store(spark, output),
            "seen",
            lambda batch: batch.polls.select(*POLL_KEY),
            schema,
        )
        report.update(Telemetry.from_archive(spark, archive, cluster))
        return report

    return update_report


def test_aggregate_rows_written_per_batch_do_not_grow_during_the_day(
    spark, fleet, output
):
    def write_batch_and_count_rows(minutes):
        for minute in minutes:
            fleet.add("node_samples", sample_ts=at(minute, hours=-12), value=1.0)
        period = Period.between(at(minutes[0], hours=-12), at(minutes[-1], hours=-12))
        count_before = count_rows_in_files(output, "node_minutes")
        store = Store(spark, output)
        with store.transaction():
            node_minutes(store).update(
                period.keep(fleet.telemetry(spark).node_samples, "sample_ts")
            )
        return count_rows_in_files(output, "node_minutes") - count_before

    batches = [range(59), [59], range(60, 1439), [1439], [1440], [30.5], [2 * 1440]]
    assert [write_batch_and_count_rows(minutes) for minutes in batches] == [
        59,
        60,
        1379,
        60,
        1,
        60,
        1 + 1440,
    ]
    aggregates_df = node_minutes(Store(spark, output)).read()
    assert_rows(aggregates_df.groupBy("n_samples").count(), [(1, 1441), (2, 1)])
    assert (
        count_folders_by_day(Store(spark, output).table("node_minutes"))[MARCH_31] == 1
    )


def test_on_time_query_steps_batch_scans_constant_number_of_folders(
    spark, fleet, output, folders_opened
):
    fleet.add("query_steps", snapshot_ts=at(days=-3), is_diskbased="t")
    folder_counts = []
    for minute in range(7):
        for query_id in (minute, minute + 1):
            fleet.add(
                "query_steps",
                snapshot_ts=at(minute),
                query_id=query_id,
                is_diskbased="t",
                copies=2,
            )
        telemetry = fleet.poll(minute - 1).telemetry(spark)
        store = Store(spark, output)
        batch_df = spark.read.parquet(
            f"{fleet.source}/query_steps.parquet/{minute}.parquet"
        )
        folders_opened.clear()
        with store.transaction():
            DiskHits(store, telemetry).update(batch_df)
        folder_counts.append(len(set(folders_opened)))
    assert (
        folder_counts[3]
        == folder_counts[4]
        == folder_counts[5]
        == folder_counts[6]
        == 6
    )
    assert_rows(
        DiskHits(store, telemetry).read(),
        accumulate_disk_hits(telemetry.query_steps, telemetry.polls),
    )
