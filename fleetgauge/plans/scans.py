"""Scan log jobs covering every scanned table name, whether or not it appears in a table snapshot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.operators import affinity, scans
from fleetgauge.operators.polls import sample_polls
from fleetgauge.periods import Period
from fleetgauge.plans.defaults import REPORT_TIME
from fleetgauge.schemas import CLUSTER, SCANS
from fleetgauge.session import checkpoint
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output


def scan_horizon_stats(
    spark: SparkSession, source: str, *, as_of: datetime | str = REPORT_TIME
) -> DataFrame:
    """Aggregate scans per table name over the five lookback horizons ending at `as_of`."""
    return scans.scan_horizon_stats(Telemetry.open(spark, source).scans, as_of)


def rolling_table_usage(
    spark: SparkSession, source: str, *, period: int = 60
) -> DataFrame:
    """Compute rolling table usage over the five lookback horizons at every `period`-th poll, if it succeeded."""
    telemetry = Telemetry.open(spark, source)
    sampled_polls = sample_polls(
        telemetry.polls, {"rolling_table_usage": period}
    ).where("ok")
    refresh_times = checkpoint(
        sampled_polls.select(CLUSTER, F.col("snapshot_ts").alias("as_of"))
    )
    return scans.rolling_table_usage(
        reports.read_scans_within_horizons(telemetry, refresh_times), refresh_times
    )


def scan_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail duration of each table's scans."""
    return scans.scan_time_percentiles(Telemetry.open(spark, source).scans)


def find_frequent_tables(
    spark: SparkSession, source: str, *, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: tables that account for a large share of their cluster's scans."""
    return scans.frequent_tables(Telemetry.open(spark, source).scans, min_percent)


def compute_peak_scan_concurrency(spark: SparkSession, source: str) -> DataFrame:
    """Compute each table's peak scan concurrency and total time with at least one active scan."""
    return scans.peak_scan_concurrency(Telemetry.open(spark, source).scans)


def table_distinct_readers(
    spark: SparkSession,
    source: str,
    *,
    last_day: date = REPORT_TIME.date(),
    output: str | None = None
) -> DataFrame:
    """Persist daily sketches per table and estimate distinct queries and users over a day, week and month.

    Later runs with the same `output` are incremental, rebuilding sketches only for days with new scan log rows.
    """
    telemetry = Telemetry.open(spark, source)
    store = open_output(spark, output, "reports")
    daily_counts = checkpoint(scans.daily_scan_counts(telemetry.scans))
    processed_days = store.create_table("sketched_days", daily_counts.schema)
    changed_period = Period.of(
        daily_counts.subtract(processed_days.read()), "first_ts", "last_ts"
    )
    updated_sketches = scans.daily_reader_sketches(
        telemetry.load(SCANS, changed_period)
    )
    sketch_table = store.create_table(
        "reader_sketches", updated_sketches.schema, by_day_of="scan_day"
    )
    with store.transaction():
        sketch_table.rewrite(sketch_table.parts_in(changed_period), updated_sketches)
        processed_days.replace(daily_counts)
    return scans.table_distinct_readers(sketch_table.read(), last_day)


def compute_scan_slice_skew(spark: SparkSession, source: str) -> DataFrame:
    """Compute each table's scan skew across slices and its cost in scan time."""
    return scans.scan_slice_skew(Telemetry.open(spark, source).scans)


def find_tables_scanned_together(spark: SparkSession, source: str) -> DataFrame:
    """Find tables that co-occur in queries and may benefit from a shared distribution key."""
    telemetry = Telemetry.open(spark, source)
    return affinity.table_cooccurrence(
        affinity.table_reads(telemetry.scans, telemetry.catalog_objects)
    )


def table_affinity_groups(
    spark: SparkSession, source: str, *, min_shared: int = 3
) -> DataFrame:
    """Group tables linked by shared queries into connected components that could migrate to another cluster."""
    telemetry = Telemetry.open(spark, source)
    return affinity.table_affinity_groups(
        affinity.table_reads(telemetry.scans, telemetry.catalog_objects), min_shared
    )
