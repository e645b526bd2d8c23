"""Edge case tests for the scan, table and storage jobs, with hand-computed expected results."""

import math

from fleetgauge.plans import scans, storage, tables
from tests.compare import assert_rows, count_rows_in_files
from tests.fleet import UNFINISHED_END_TIME, at


def add_blocks(fleet, count, **values):
    for _ in range(count):
        fleet.add("blocks", **values)


def test_frequent_table_threshold_includes_exactly_one_percent(spark, fleet):
    for table_name, copies in (
        ("big", 197),
        ("edge ", 1),
        ("edge", 1),
        ("Edge", 1),
        (" ", 50),
        (None, 50),
    ):
        fleet.add("scans", perm_table_name=table_name, copies=copies)
    assert_rows(
        scans.find_frequent_tables(spark, fleet.deliver()),
        [("c", "big", 200, 197), ("c", "edge", 200, 2)],
    )


def test_adjacent_scans_do_not_overlap(spark, fleet):
    for start, end in ((0, 2), (2, 4), (1, 3), (90, 91), (90, 91), (5, 5), (7, 6)):
        fleet.add("scans", starttime=at(start), endtime=at(end), copies=2)
    fleet.add("scans", starttime=UNFINISHED_END_TIME, endtime=at(9))
    assert_rows(
        scans.compute_peak_scan_concurrency(spark, fleet.deliver()),
        [("c", "t", 5, 2, at(1), 5 * 60 * 10**6)],
    )


def test_slice_skew_is_relative_to_the_mean_of_each_scan_step(spark, fleet):
    slice_scans = [
        (1, 0, 2, 0.5),
        (1, 1, 6, 1.5),
        (2, 0, 4, 0.0),
        (2, 1, -1, 9),
        (2, 2, 9, -1),
    ]
    for step, slice_number, row_count, elapsed in slice_scans:
        fleet.add(
            "scans",
            step=step,
            slice=slice_number,
            row_count=row_count,
            endtime=at(seconds=elapsed),
            copies=2,
        )
    fleet.add("scans", perm_table_name="empty ", slice=3, row_count=0).add(
        "scans", perm_table_name="uncounted"
    )
    skew_df = scans.compute_scan_slice_skew(spark, fleet.deliver()).drop("cluster_name")
    assert_rows(skew_df, [("t", 2, 1.25, 1.5, 1.0, 0), ("empty", 1, None, 0.0, 0.0, 3)])


def test_incremental_run_recomputes_sketches_only_for_days_with_new_scans(
    spark, fleet, output
):
    for day in (0, -3, -9):
        fleet.add("scans", starttime=at(days=day), userid=1)
    scans.table_distinct_readers(spark, fleet.deliver(), output=output)
    fleet.add("scans", starttime=at(5, days=-3), query_id=2, userid=1)
    readers_df = scans.table_distinct_readers(
        spark, fleet.deliver(), output=output
    ).drop("cluster_name", "tablename")
    assert_rows(readers_df, [(1, 1, 1, 1), (7, 2, 2, 1), (31, 3, 2, 1)])
    assert count_rows_in_files(output, "reader_sketches") == 4


def test_schema_growth_classifies_schemas_as_new_gone_or_kept_between_snapshots(
    spark, fleet
):
    fleet.poll(0, 720).add("catalog_objects", kind="database", oid=1, object_name="d")
    for oid, (schema, sizes) in enumerate(
        {"kept": (1, 4), "gone": (2, 0), "new": (0, 1)}.items()
    ):
        fleet.add("catalog_objects", kind="schema", oid=oid, object_name=schema)
        fleet.add(
            "catalog_objects", kind="table", oid=oid, object_name="t", relnamespace=oid
        )
        for minute, size in zip((0, 720), sizes, strict=True):
            add_blocks(
                fleet.add("table_slices", snapshot_ts=at(minute), id=oid),
                size,
                snapshot_ts=at(minute),
                tbl=oid,
            )
    assert_rows(
        storage.schema_growth(spark, fleet.deliver()).drop(
            "cluster_name", "snapshot_ts", "prev_ts"
        ),
        [
            ("kept", 4, 1, "kept", 6.0),
            ("gone", 0, 2, "gone", -4.0),
            ("new", 1, 0, "new", 2.0),
        ],
    )


def test_blocks_are_counted_once_per_slice_and_per_table(spark, fleet):
    for slice_number, table_id, count in ((0, 8, 3), (0, 7, 3), (1, 8, 2)):
        add_blocks(fleet, count, slice=slice_number, tbl=table_id)
    fleet.add("table_slices", id=8, table_name="a", row_count=5).add(
        "table_slices", id=8, table_name="b ", row_count=2
    )
    source = (
        fleet.add("table_slices", id=7)
        .add("table_slices", id=9)
        .poll(0, copies=2)
        .deliver()
    )
    balance_df = storage.slice_disk_balance(spark, source)
    sizes_df = storage.table_storage(spark, source)
    assert_rows(
        balance_df.drop("cluster_name", "snapshot_ts"),
        [(0, 6, 1.5, 7, 3), (1, 2, 0.5, 8, 2)],
    )
    assert_rows(
        sizes_df.drop("cluster_name", "snapshot_ts"),
        [(8, "b", 2, 7, 5, 5), (7, "t", 1, None, None, 3)],
    )


def test_seven_day_lookback_excludes_both_bounds(spark, fleet):
    week_ago = at(days=-7)
    fleet.poll(0).add("table_info", table_id=1, table_name="idle").add(
        "table_info", table_id=2, table_name="never"
    )
    fleet.add("table_info", table_id=3, sortkey1="INTERLEAVED(x)").add("blocks", tbl=1)
    for table_name, start_time in (
        ("idle", week_ago),
        ("never", at(0)),
        ("never", UNFINISHED_END_TIME),
    ):
        fleet.add("scans", perm_table_name=table_name, starttime=start_time)
    for is_rrscan, row_count in (("t", 100), ("f", 3), (None, 4), ("T", None)):
        fleet.add(
            "scans",
            starttime=at(days=-7, microseconds=1),
            endtime=UNFINISHED_END_TIME,
            is_rrscan=is_rrscan,
            row_count=row_count,
        )
    source = fleet.deliver()
    unused_df = tables.unused_tables(spark, source).select(
        "tablename", "last_scan_ts", "mbytes"
    )
    assert_rows(unused_df, [("idle", week_ago, 1), ("never", None, 0)])
    assert_rows(
        tables.sort_key_effectiveness(spark, source),
        [("c", 3, "s", "t", "interleaved", 4, 1, 25.0, 7)],
    )


def test_design_version_ends_when_table_is_changed_or_dropped(spark, fleet):
    for minute, style in enumerate((None, None, "ALL", "absent", "ALL")):
        fleet.poll(minute).add(
            "table_info",
            snapshot_ts=at(minute),
            table_id=1 + (style == "absent"),
            diststyle=style,
        )
    versions_df = tables.table_design_changes(spark, fleet.poll(0.5).deliver()).where(
        "table_id = 1"
    )
    assert_rows(
        versions_df.select(
            "version_no", "diststyle", "valid_from", "valid_to", "ended_by"
        ),
        [
            (1, None, at(0), at(2), "changed"),
            (2, "ALL", at(2), at(3), "dropped"),
            (3, "ALL", at(4), None, None),
        ],
    )


def test_maintenance_ranking_breaks_ties_by_lowest_id_and_excludes_invalid_scores(
    spark, fleet
):
    table_stats = [
        (2, 6.0, 0.0, 1),
        (1, 3.0, math.nan, 2),
        (3, 9.0, 1.0, 1),
        (4, 9.0, 9.0, 0),
    ]
    for table_id, unsorted, stats_off, n_scans in table_stats:
        fleet.add(
            "table_info",
            table_id=table_id,
            table_name=f"t{table_id}",
            unsorted=unsorted,
            stats_off=stats_off,
        )
        for day in (-8, *[-1] * n_scans):
            fleet.add("scans", perm_table_name=f"t{table_id}", starttime=at(days=day))
    ranking_df = tables.table_maintenance_ranking(spark, fleet.poll(0).deliver())
    assert_rows(
        ranking_df.select("task", "rank", "table_id", "score"),
        [
            ("resort", 1, 3, 9.0),
            ("resort", 2, 1, 6.0),
            ("resort", 3, 2, 6.0),
            ("analyze", 1, 3, 1.0),
        ],
    )
