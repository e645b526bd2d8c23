"""Tests that table writes are atomic and never overwrite existing files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.filesystem import FileSystem
from fleetgauge.periods import Period
from fleetgauge.schemas import SchemaError
from fleetgauge.store import Store
from tests.compare import (
    assert_rows,
    get_scanned_day_partitions,
    get_physical_plan,
    collect_tuples,
)
from tests.fleet import at, create_df


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, "key int, value string", list(records))


def test_missing_table_is_created_empty(spark, output, rows):
    table = Store(spark, output).create_table("t", rows().schema)
    assert (
        table.is_new
        and table.read().columns == ["key", "value"]
        and table.read().isEmpty()
    )
    with pytest.raises(KeyError, match="no table 'other'"):
        table.store.table("other")


def test_upsert_rewrites_only_affected_partitions_and_read_needs_no_shuffle(
    spark, output
):
    def create_dated_df(*records):
        return create_df(
            spark, "key int, value string, ts timestamp_ntz", list(records)
        )

    table = Store(spark, output).create_table(
        "t", create_dated_df().schema, by_day_of="ts"
    )
    table.upsert(
        create_dated_df(
            (0, "old", at(days=-9)), (1, "a", at(0)), (2, "b", at(0)), (3, "c", None)
        ),
        ["key"],
    )
    oldest_folder = table.folders()[0]
    table.upsert(create_dated_df((1, None, at(0))), ["key"])
    table.upsert(
        create_dated_df((4, "d", at(days=1))),
        ["key"],
        replacing=create_dated_df((2, "b", at(0)), (3, "c", None)),
    )
    table.upsert(create_dated_df(), ["key"])
    table.upsert(create_dated_df((3, "back", None)), ["key"])
    reopened = Store(spark, output).table("t")
    assert_rows(
        reopened.read().drop("ts"), [(0, "old"), (1, None), (3, "back"), (4, "d")]
    )
    assert "Exchange" not in get_physical_plan(reopened.read())
    assert (
        reopened.folders()[0] == oldest_folder
        and len(reopened.folders()) == 4
        and len(reopened.unused_folders()) == 3
    )


def test_opening_store_finds_latest_version_with_few_existence_checks(
    spark, output, monkeypatch
):
    store = Store(spark, output)
    original_exists = FileSystem.exists
    checked_paths = []
    for version_number in range(1, 71):
        with store.transaction():
            store.version.notes["count"] = version_number
        assert (
            version_number > 9 or Store(spark, output).version.number == version_number
        )
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    assert (
        Store(spark, output).version.notes == {"count": 70} and len(checked_paths) <= 14
    )


def test_failed_transaction_rolls_back_to_previous_version(spark, output, rows):
    store = Store(spark, output)
    text_table = store.create_table(
        "lines", rows().select("value").schema, file_format="text"
    )
    store.save("t", rows((1, "old")))
    with pytest.raises(InterruptedError), store.transaction():
        store.save("t", rows((1, "new")))
        text_table.append(rows((1, "new")))
        raise InterruptedError
    for reader_store in (store, Store(spark, output)):
        assert_rows(reader_store.table("t").read(), [(1, "old")])
        assert reader_store.table("lines").read().isEmpty()


def test_replacing_table_preserves_existing_files_and_reader_snapshots(
    spark, output, rows
):
    store = Store(spark, output)
    previous_df = store.save("t", rows((1, "old")))
    paths_before = set(Path(output).rglob("*"))
    assert_rows(store.save("t", rows((2, "new"))), [(2, "new")])
    assert_rows(previous_df, [(1, "old")])
    assert paths_before < set(Path(output).rglob("*"))
    assert_rows(spark.read.parquet(*store.table("t").unused_folders()), [(1, "old")])


def test_commit_from_stale_concurrent_writer_is_rejected(spark, output, rows):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.save("t", rows((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.save("t", rows((1, "second")))
    assert_rows(Store(spark, output).table("t").read(), [(1, "first")])


def test_append_rejects_column_type_mismatch(spark, output, rows):
    store = Store(spark, output)
    store.save("t", rows((1, "a")))
    with pytest.raises(SchemaError, match="key is bigint, expected int"):
        store.table("t").append(
            rows((1, "a")).withColumn("key", F.col("key").cast("bigint"))
        )


def test_consumer_can_read_text_files_incrementally(spark, output, rows):
    text_table = Store(spark, output).create_table(
        "lines", rows().select("value").schema, file_format="text"
    )
    text_table.append(rows((1, "a")))
    last_seen_version = text_table.store.version.number
    text_table.append(rows((2, "b")))
    assert collect_tuples(
        spark.read.text(text_table.folders(after_version=last_seen_version))
    ) == [("b",)]


def test_arbitrary_cluster_names_round_trip_and_support_partition_pruning(
    spark, output
):
    names = ["", "007", "a/b=c%20", "{x} *+[?]", "größe", "x" * 400]
    df = create_df(
        spark,
        "cluster_name string, ts timestamp_ntz",
        [(n, at(days=day)) for n in names for day in (0, 1)],
    )
    table = Store(spark, output).create_table(
        "t", df.schema, by_day_of="ts", by_cluster=True
    )
    assert_rows(table.append_and_read(df), df)
    for name in names:
        filtered_df = table.read(name, Period.between(at(hours=20)))
        assert_rows(filtered_df, [(name, at(days=1))])
    partition_filters = (
        get_physical_plan(filtered_df).split("PartitionFilters:")[1].splitlines()[0]
    )
    assert "cluster" in partition_filters and get_scanned_day_partitions(
        filtered_df
    ) == {"2024-04-01"}
    undated_table = table.store.create_table("undated", df.schema, by_cluster=True)
    for _ in range(2):
        undated_table.upsert(df, df.columns)
    assert_rows(undated_table.read(), df)


def test_period_merges_adjacent_days_and_preserves_gaps():
    period = Period.covering(
        [(at(days=5), at(days=5)), (at(0), at(1)), (at(days=1), at(days=1))]
    )
    assert period.spans == ((at(0), at(days=1)), (at(days=5), at(days=5)))
    assert [day for day in range(-1, 7) if period.touches(at(days=day).date())] == [
        0,
        1,
        5,
    ]
    assert (period & Period.between(at(30), at(days=4))).spans == (
        (at(30), at(days=1)),
    )
    assert period.widened(before=60).and_later() == Period.between(first=at(-1))
    assert period.and_earlier() == Period.between(last=at(days=5))
