"""Jobs for disk usage reporting and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import reports
from fleetgauge.operators import storage
from fleetgauge.session import checkpoint
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output


def schema_disk_usage(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write each schema's size in MB and share of capacity per disk snapshot, smallest first."""
    usage = reports.schema_disk_usage(Telemetry.open(spark, source))
    return open_output(spark, output, "reports").save(
        "schema_disk_usage", storage.sort_schema_usage(usage)
    )


def carry_forward(spark: SparkSession, source: str) -> DataFrame:
    """Forward-fill disk usage to every poll so gauges have no gaps between infrequent disk snapshots."""
    return reports.forward_fill_disk_usage(Telemetry.open(spark, source))


def schema_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each schema's daily growth rate between disk snapshots and flag added or removed schemas."""
    return storage.schema_growth(
        checkpoint(reports.schema_disk_usage(Telemetry.open(spark, source)))
    )


def table_storage(spark: SparkSession, source: str) -> DataFrame:
    """Report each stored table's slice count, row count and size in MB per disk snapshot."""
    telemetry = Telemetry.open(spark, source)
    return storage.table_storage(
        telemetry.table_slices, telemetry.blocks, telemetry.polls
    )


def slice_disk_balance(spark: SparkSession, source: str) -> DataFrame:
    """Measure disk usage skew across slices, since the fullest slice limits the whole cluster."""
    telemetry = Telemetry.open(spark, source)
    return storage.slice_disk_balance(telemetry.blocks, telemetry.polls)


def disk_full_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the days until each cluster's disk is full by extrapolating its historical growth rate."""
    telemetry = Telemetry.open(spark, source)
    return storage.forecast_disk_full(telemetry.blocks, telemetry.polls)
