"""Tests for text exports, the archive, and poll batches."""

import json
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge import reports
from fleetgauge.primitives.joins import KeyFilter
from fleetgauge.schemas import (
    NODE_SAMPLES,
    POLLS,
    QUERY_KEY,
    RECENT_QUERIES,
    SCANS,
    SchemaError,
)
from fleetgauge.sources import files
from fleetgauge.sources.files import (
    check_columns,
    load_export,
    read_telemetry,
    compute_scan_load_counts,
    write_export,
)
from fleetgauge.sources.telemetry import PollBatch, Telemetry, get_table_path
from fleetgauge.store import Store
from tests.compare import assert_rows, collect_tuples
from tests.fleet import NOON, at

# Synthetic query texts: every short sequence of characters that tend to break delimited files, plus other edge cases.
SPECIAL_CHARACTERS = " ,\"\\\r\n\t#'a\0﻿ 𝒳"
EDGE_CASE_STRINGS = [
    *(
        "".join(characters)
        for length in range(4)
        for characters in product(SPECIAL_CHARACTERS, repeat=length)
    ),
    *(None, "\\N", "null", '"' * 9, "ü" * 70_000),
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_exports_round_trip_unchanged(spark, fleet, output, file_format):
    for text in EDGE_CASE_STRINGS:
        string_fields = {
            "cluster_name": text or "",
            "user_name": text,
            "query_text": text,
        }
        fleet.add("recent_queries", starttime=at(microseconds=1), **string_fields)
    statements_df = fleet.telemetry(spark).recent_queries
    write_export(statements_df, output, file_format)
    assert_rows(
        read_telemetry(spark, output, RECENT_QUERIES, file_format), statements_df
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_telemetry_open_reads_non_parquet_exports(spark, awkward, output, file_format):
    polls_df = Telemetry.open(spark, awkward).polls
    write_export(polls_df, get_table_path(output, POLLS, file_format), file_format)
    assert_rows(Telemetry.open(spark, output).polls, polls_df)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, output):
    # The second and third records are deliberately corrupted for the test.
    records = [
        'c,1,0,0,0,,"a,""b""\nc",5,2024-03-31 12:00:00,2024-03-31T12:00:01.5,t',
        f"c,1,0,0,1,,{'x' * 5000},n/a,2024-03-31 12:00:00,2024-03-31 13:00:00,t",
        "c,1,0,0,2,,t,7,2024-03-31 12:00:00",
        "c,1,0,0,3,,t,,2024-03-31 12:00:00,,",
    ]
    path = tmp_path / "scans.csv"
    path.write_text("\n".join([",".join(SCANS.columns), *records, ""]))
    export = load_export(Store(spark, output), str(path), SCANS, "csv")
    assert_rows(
        export.loaded.select("perm_table_name", "row_count"),
        [('a,"b"\nc', 5), ("t", None)],
    )
    assert_rows(export.quarantined.select("raw_record"), [(records[1],), (records[2],)])
    assert_rows(
        compute_scan_load_counts(export), [("c", NOON.date(), 2, 2, 5, at(seconds=1.5))]
    )


def test_json_schema_is_validated_per_file_and_records_may_omit_null_fields(
    spark, tmp_path, output
):
    def write_json_lines(file_name, *records):
        (folder / file_name).write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )

    folder = tmp_path / "scans"
    full_record = dict.fromkeys(SCANS.columns)
    folder.mkdir()
    write_json_lines("first.json", {"query_id": 1}, full_record)
    write_json_lines("empty.json")
    check_columns(spark, str(folder), SCANS, "json")
    write_json_lines("second.json", full_record | {"row_count": "many"})
    with pytest.raises(SchemaError, match="Malformed"):
        check_columns(spark, str(folder), SCANS, "json")
    write_json_lines(
        "second.json",
        {name: None for name in full_record if name != "endtime"}
        | {"nested": {"endtime": None}},
    )
    with pytest.raises(SchemaError, match="second.json: endtime is missing"):
        load_export(Store(spark, output), str(folder), SCANS, "json")


def test_poll_batch_filters_by_time_range_and_query_keys(spark, fleet):
    for minute in (0, 10, 20):
        fleet.poll(minute).add("queue_state", snapshot_ts=at(minute), query_id=minute)
        fleet.add("scans", query_id=minute, starttime=at(days=-9)).add(
            "scans", query_id=minute, starttime=at(30)
        )
        fleet.add("node_samples", sample_ts=at(minute))
    telemetry = fleet.telemetry(spark)
    batch = PollBatch(telemetry, telemetry.polls.where("minute(snapshot_ts) = 10"))
    assert collect_tuples(batch.queue_state, "query_id") == [(10,)]
    batch_scans_df = batch.query_log(
        "scans", KeyFilter(batch.queue_state.select(*QUERY_KEY))
    )
    assert collect_tuples(batch_scans_df, "query_id", "starttime") == [
        (10, at(days=-9))
    ]
    assert collect_tuples(batch.recent_log("node_samples", 240), "sample_ts") == [
        (at(10),)
    ]
    batch_with_gap = PollBatch(
        telemetry, telemetry.polls.where("minute(snapshot_ts) <> 10")
    )
    assert_rows(batch_with_gap.queue_state.select("query_id"), [(0,), (20,)])


@pytest.mark.parametrize(
    ("relation", "column"),
    [
        (SCANS, "row_count"),
        (SCANS, "endtime"),
        (SCANS, "is_rrscan"),
        (POLLS, "ok"),
        (NODE_SAMPLES, "value"),
    ],
)
def test_parquet_schema_is_validated_per_file(spark, fleet, relation, column):
    path = get_table_path(fleet.add(relation.name).deliver(), relation)
    check_columns(spark, path, relation)
    valid_table = pq.read_table(f"{path}/0.parquet")
    pq.write_table(valid_table.drop_columns(column), f"{path}/a second.parquet")
    with pytest.raises(SchemaError, match=f"second.parquet: {column} is missing"):
        check_columns(spark, path, relation)
    pq.write_table(
        valid_table.drop_columns(column).append_column(column, [[b"x"]]),
        f"{path}/a second.parquet",
    )
    with pytest.raises(SchemaError, match="different types"):
        check_columns(spark, path, relation)


def test_orc_schema_is_validated_per_file(spark, fleet, output):
    scans_df = fleet.add("scans").telemetry(spark).scans
    scans_df.write.orc(output)
    check_columns(spark, output, SCANS, "orc")
    scans_df.drop("endtime").write.orc(output, mode="append")
    with pytest.raises(SchemaError, match="endtime is missing"):
        check_columns(spark, output, SCANS, "orc")


@pytest.mark.parametrize("n_files", [1, files.FEW_FILES_THRESHOLD + 1])
@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_telemetry_validates_each_raw_file_once(
    spark, fleet, output, monkeypatch, file_format, n_files
):
    def append_files(df):
        df.coalesce(1).write.save(
            path, file_format, "append", maxRecordsPerFile=1, ignoreNullFields=False
        )

    def check_spy(table, new_files):
        checked_file_counts.append(len(new_files))
        original_check(table, new_files)

    for _ in range(n_files):
        fleet.add("scans")
    scans_df = fleet.telemetry(spark).scans
    path = get_table_path(output, SCANS, file_format)
    original_check = files.RawTable._check
    checked_file_counts = []
    monkeypatch.setattr(files.RawTable, "_check", check_spy)
    telemetry = Telemetry.from_files(spark, output, file_format)
    for n_appends in (1, 2):
        append_files(scans_df)
        assert telemetry.scans.count() == telemetry.scans.count() == n_appends * n_files
    assert checked_file_counts == [n_files, n_files]
    append_files(scans_df.drop("endtime"))
    for _ in range(2):
        with pytest.raises(SchemaError, match="endtime is missing"):
            telemetry.table("scans")


def test_new_file_name_is_not_treated_as_glob_pattern(spark, fleet):
    telemetry = fleet.add("scans").telemetry(spark)
    folder = Path(fleet.source, "scans.parquet")
    assert telemetry.scans.count() == 1
    pq.write_table(
        pq.read_table(folder / "0.parquet").drop_columns("userid"),
        folder / "{a,b} [1] 5%+é.parquet",
    )
    with pytest.raises(SchemaError, match="userid is missing"):
        telemetry.table("scans")


def test_schema_validation_accepts_partition_columns_and_zero_byte_files(
    spark, fleet, output
):
    fleet.add("scans").add("scans", cluster_name="other")
    scans_df = fleet.telemetry(spark).scans
    path = get_table_path(output, SCANS)
    scans_df.write.parquet(path, partitionBy="cluster_name")
    Path(path, "cluster_name=c", "placeholder.parquet").touch()
    assert_rows(Telemetry.from_files(spark, output).scans, scans_df)


def test_reports_run_on_caller_supplied_dataframes(spark, fleet):
    telemetry = (
        fleet.poll(0)
        .poll(0, cluster_name="other")
        .add("recent_queries", user_name="ann")
        .telemetry(spark)
    )
    filtered_telemetry = Telemetry.from_frames(
        polls=telemetry.polls.where("cluster_name = 'c'"),
        recent_queries=telemetry.recent_queries,
    )
    assert_rows(
        reports.user_activity(filtered_telemetry),
        [("c", NOON, "RunningQueries", "ann", 1.0)],
    )
