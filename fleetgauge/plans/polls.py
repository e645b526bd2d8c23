"""Jobs that report on the collector's schedule, outages and polling coverage."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import polls, workload
from fleetgauge.sources.telemetry import Telemetry


def sample_polls(spark: SparkSession, source: str) -> DataFrame:
    """List the reports scheduled at each poll. Expensive reports are refreshed less frequently."""
    return polls.sample_polls(Telemetry.open(spark, source).polls)


def find_collector_outages(
    spark: SparkSession, source: str, *, max_gap: int = 2 * polls.POLL_INTERVAL
) -> DataFrame:
    """Find each cluster's monitoring gaps, counting failed polls and in-flight queries missing after each gap."""
    telemetry = Telemetry.open(spark, source)
    return polls.detect_collector_outages(
        telemetry.polls, telemetry.queue_state, max_gap
    )


def poll_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of the logged workload was captured or missed by polling, per cluster and day."""
    telemetry = Telemetry.open(spark, source)
    return workload.poll_coverage(
        telemetry.plan_nodes, telemetry.queue_state, telemetry.scans, telemetry.polls
    )
