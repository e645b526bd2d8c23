"""Jobs that expose the intermediate steps of the disk and table reports, for debugging unexpected values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.functions import numbers, text, times
from fleetgauge.operators import scans, storage, tables
from fleetgauge.operators.polls import ok_polls
from fleetgauge.plans.defaults import REPORT_TIME
from fleetgauge.schemas import QUERY_KEY, TABLE_INFO
from fleetgauge.sources.telemetry import Telemetry


def read_telemetry(
    spark: SparkSession, source: str, *, table: str = "scans"
) -> DataFrame:
    """Read a raw telemetry table with its declared schema."""
    return Telemetry.open(spark, source).table(table)


def strip_padding(spark: SparkSession, source: str) -> DataFrame:
    """Return the catalog objects with the trimmed names used in reports."""
    return Telemetry.open(spark, source).catalog_objects.withColumn(
        "name", text.strip_padding("object_name")
    )


def table_row_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum row counts across slices per table and poll."""
    return storage.table_row_totals(Telemetry.open(spark, source).table_slices)


def table_block_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count disk blocks per table and poll."""
    return storage.table_block_counts(Telemetry.open(spark, source).blocks)


def join_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Join stored tables to the catalog, keeping those with a matching schema and database."""
    telemetry = Telemetry.open(spark, source)
    return storage.join_catalog(telemetry.table_slices, telemetry.catalog_objects)


def join_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Join cataloged tables to their block counts to get each table's size in megabytes."""
    return storage.join_blocks(
        join_catalog(spark, source), Telemetry.open(spark, source).blocks
    )


def schema_megabytes(spark: SparkSession, source: str) -> DataFrame:
    """Sum megabytes per schema and poll, before failed polls are dropped."""
    return storage.schema_megabytes(join_blocks(spark, source))


def percent_of_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Compute cluster disk utilization at each successful poll with disk data, including uncataloged tables."""
    telemetry = Telemetry.open(spark, source)
    pct = numbers.percent_of_capacity(F.col("mbytes"), F.col("total_disk_space_mb"))
    return storage.cluster_disk_use(telemetry.blocks, telemetry.polls).withColumn(
        "pct", pct
    )


def sort_schema_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compute and sort the schema disk usage report without writing it."""
    return storage.sort_schema_usage(
        reports.schema_disk_usage(Telemetry.open(spark, source))
    )


def normalize_sortkey(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw and normalized first sort key of each table in `table_info`."""
    reported_sortkey = text.normalize_sortkey(F.col("sortkey1")).alias(
        "reported_sortkey"
    )
    return TABLE_INFO.distinct(
        Telemetry.open(spark, source).table_info, "sortkey1", reported_sortkey
    )


def table_health(spark: SparkSession, source: str) -> DataFrame:
    """Return table health from each cluster's latest table snapshot, without reading the scan log."""
    telemetry = Telemetry.open(spark, source)
    return tables.current_health(telemetry.table_info, telemetry.polls)


def sort_table_health(spark: SparkSession, source: str) -> DataFrame:
    """Return table health from each cluster's latest table snapshot, sorted by schema and table name."""
    return tables.sort_table_health(table_health(spark, source))


def horizon_start(spark: SparkSession, source: str) -> DataFrame:
    """Compute the start times of the five lookback horizons relative to each successful poll."""
    starts = {
        f"{horizon.name}_start": times.horizon_start(F.col("snapshot_ts"), horizon)
        for horizon in times.HORIZONS
    }
    return ok_polls(Telemetry.open(spark, source).polls).withColumns(starts)


def scan_seconds(spark: SparkSession, source: str) -> DataFrame:
    """Return each scan's duration in whole seconds, or null for unfinished scans."""
    return scans.deduplicate_scans(Telemetry.open(spark, source).scans, "seconds")


def distinct_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct (query, table name) pairs in the scan log."""
    return (
        scans.enrich_scans(Telemetry.open(spark, source).scans)
        .select(*QUERY_KEY, "tablename")
        .distinct()
    )


def filter_scan_horizon(
    spark: SparkSession, source: str, *, as_of: datetime | str = REPORT_TIME
) -> DataFrame:
    """Return the finished scans within any lookback horizon ending at `as_of`."""
    return scans.filter_scan_horizon(Telemetry.open(spark, source).scans, as_of)


def join_table_scans(spark: SparkSession, source: str) -> DataFrame:
    """Compute the table usage report without sorting or writing it."""
    return reports.table_usage(Telemetry.open(spark, source))


def fill_table_sentinel(spark: SparkSession, source: str) -> DataFrame:
    """Compute the table usage report in its legacy format, with nulls replaced by sentinel values."""
    return tables.fill_table_sentinel(join_table_scans(spark, source))
