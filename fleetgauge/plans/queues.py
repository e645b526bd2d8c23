"""Jobs for queue capacity planning and resource attribution."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import reports
from fleetgauge.operators import profiles, queues, users
from fleetgauge.sources.telemetry import Telemetry


def compute_queue_hourly_load(spark: SparkSession, source: str) -> DataFrame:
    """Compute each queue's mean and peak hourly load to help size its slot count."""
    telemetry = Telemetry.open(spark, source)
    return queues.queue_hourly_load(telemetry.queue_state, telemetry.polls)


def queue_wait_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each queue's median and tail wait times, which the mean does not capture."""
    telemetry = Telemetry.open(spark, source)
    return queues.queue_wait_percentiles(telemetry.queue_state, telemetry.polls)


def find_queue_blockers(spark: SparkSession, source: str) -> DataFrame:
    """Find users whose queries held queue slots while others waited, and attribute a share of the wait to each."""
    telemetry = Telemetry.open(spark, source)
    queries = queues.polled_queries(telemetry.queue_state, telemetry.polls)
    queries_with_users = profiles.join_steps(
        queries, telemetry.query_steps, telemetry.catalog_objects
    )
    return queues.queue_blockers(profiles.fill_query_nulls(queries_with_users))


def query_state_spells(spark: SparkSession, source: str) -> DataFrame:
    """Group each query's consecutive polls into intervals with the same state and queue."""
    telemetry = Telemetry.open(spark, source)
    return queues.query_state_spells(telemetry.queue_state, telemetry.polls)


def compute_user_daily_resources(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate slot time, memory, spills and broadcasts per user and day for chargeback."""
    return users.user_daily_resources(
        reports.query_history(Telemetry.open(spark, source).without("plan_nodes"))
    )
