"""Jobs that report table health, usage and design from table snapshots."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import reports
from fleetgauge.operators import advice, tables
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output


def table_usage(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write each table's health and scan metrics for the month, week, day, six and three hours before its snapshot."""
    usage = reports.table_usage(Telemetry.open(spark, source))
    return open_output(spark, output, "reports").save(
        "table_usage", tables.sort_table_health(usage)
    )


def rank_table_usage(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Rank the `k` most and least scanned tables per cluster and lookback horizon."""
    return tables.rank_table_usage(
        reports.table_usage(Telemetry.open(spark, source)), k=k
    )


def table_maintenance_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank tables by the expected benefit of re-sorting them or refreshing their statistics."""
    return tables.table_maintenance_ranking(
        reports.table_usage(Telemetry.open(spark, source), [tables.WEEK])
    )


def unused_tables(spark: SparkSession, source: str) -> DataFrame:
    """List tables with no scans in the past week and the disk space that dropping them would reclaim."""
    telemetry = Telemetry.open(spark, source)
    return tables.find_unused_tables(
        reports.compute_table_health(telemetry), telemetry.scans, telemetry.blocks
    )


def sort_key_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often each table's sort key enabled data skipping in the past week's scans."""
    telemetry = Telemetry.open(spark, source)
    health = reports.compute_table_health(telemetry)
    return tables.sort_key_effectiveness(
        health, reports.read_scans_within_horizons(telemetry, health, [tables.WEEK])
    )


def table_design_changes(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each table's distribution style, sort key and encoding."""
    telemetry = Telemetry.open(spark, source)
    versions = tables.table_design_changes(telemetry.table_info, telemetry.polls)
    return open_output(spark, output, "reports").save("table_design_changes", versions)


def table_design_advice(spark: SparkSession, source: str) -> DataFrame:
    """Recommend the distribution styles and sort keys that address the most broadcast and full-scan rows."""
    telemetry = Telemetry.open(spark, source)
    return advice.table_design_advice(
        reports.compute_table_health(telemetry),
        telemetry.scans,
        telemetry.plan_nodes,
        telemetry.broadcasts,
        telemetry.blocks,
        telemetry.polls,
    )
