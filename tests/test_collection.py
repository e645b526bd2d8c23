"""Tests for scheduled report collection from files and from a database embedded in the test JVM."""

import pytest
from fleetgauge.collection import Collector, scheduled_collection
from fleetgauge.sources.database import Database
from fleetgauge.sources.retention import expire_archive
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Table
from tests.compare import assert_rows, collect_tuples
from tests.fleet import Fleet, at

PERIODS = {
    "user_activity": 1,
    "queue_metrics": 2,
    "query_profile": 3,
    "query_scan_profile": 2,
    "schema_disk_usage": 2,
    "table_usage": 1,
}

SPECIAL_CHARS_NAME = "it's größe_\\"


@pytest.fixture
def fill(spark, fleet):
    """Provide a function that flushes pending fleet rows and returns a database loaded with the named tables."""
    database = Database.embedded(spark)

    def load_tables(*table_names):
        telemetry = fleet.telemetry(spark)
        for name in table_names:
            telemetry.table(name).coalesce(1).write.jdbc(
                database.url, name, "overwrite"
            )
        return database

    return load_tables


@pytest.fixture
def collect_at(spark, tmp_path_factory, output):
    """Provide a function that collects from a new source built from a {poll timestamp: running query count} mapping."""

    def run_collection(running_counts, period=3):
        source = Fleet(tmp_path_factory.mktemp("source"))
        for ts, n_running in running_counts.items():
            source.add("polls", snapshot_ts=ts)
            for _ in range(n_running):
                source.add("recent_queries", snapshot_ts=ts, user_name="ann")
        folders = source.deliver(), f"{output}/archive", f"{output}/reports"
        return scheduled_collection(spark, *folders, {"user_activity": period})

    return run_collection


def get_ordered_totals(states_df):
    return [
        total for _, total in sorted(collect_tuples(states_df, "snapshot_ts", "total"))
    ]


def test_on_time_run_prunes_earlier_partitions_and_late_poll_shifts_schedule(
    spark, collect_at, output, monkeypatch
):
    collect_at({at(days=-9): 1, at(days=-8): 2, at(days=-7): 3, at(days=-6): 4})
    collect_at({at(0): 5})
    original_scan, scans = Table._scan, []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, folders: scans.append(folders) or original_scan(table, folders),
    )
    states_df = collect_at({at(1): 6})
    *collection_scans, _ = scans
    days = {
        folder.partition("day=")[2][:10]
        for folders in collection_scans
        for folder in folders
        if "day=" in folder
    }
    assert days == {str(at(0).date())} and get_ordered_totals(states_df) == [
        1,
        1,
        1,
        4,
        4,
        4,
    ]
    assert get_ordered_totals(collect_at({at(days=-3): 9, at(1): 6})) == [
        1,
        1,
        1,
        4,
        4,
        4,
        6,
    ]
    assert get_ordered_totals(collect_at({})) == [1, 1, 1, 4, 4, 4, 6]
    latest_df = (
        Collector(spark, f"{output}/archive", f"{output}/reports").states().latest()
    )
    assert_rows(latest_df, [("c", at(1), "user_activity", "refreshed", at(1), 1, 6.0)])


def test_expired_polls_count_toward_schedule_and_are_not_reingested(
    spark, collect_at, output
):
    collect_at({at(minute): minute for minute in range(1, 6)})
    expire_archive(spark, f"{output}/archive", at(3))
    assert get_ordered_totals(
        collect_at({at(minute): minute for minute in (2, 6, 7)})
    ) == [1, 1, 1, 4, 4, 4, 7]
    assert Telemetry.open(spark, f"{output}/archive").polls.count() == 5
    assert not collect_tuples(
        Collector(spark, f"{output}/archive", f"{output}/reports").failed_reads()
    )


@pytest.mark.parametrize("periods", [{}, {"table_usage": 0}, {"weather": 1}])
def test_schedule_requires_known_reports_and_positive_periods(spark, output, periods):
    with pytest.raises(ValueError, match="period of 1 or more"):
        Collector(spark, output, output, periods)
