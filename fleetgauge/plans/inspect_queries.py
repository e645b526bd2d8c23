"""Jobs that expose each step of the user, queue and query reports, for tracing unexpected values to source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import reports
from fleetgauge.functions import numbers, times
from fleetgauge.functions.text import RETURNING, RUNNING, WAITING
from fleetgauge.operators import profiles, queues, users
from fleetgauge.schemas import POLLED_QUERY_KEY, QUERY_KEY, QUERY_STEPS
from fleetgauge.sources.telemetry import Telemetry


def filter_running(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated running statements for each poll, with their full text."""
    return users.filter_running(Telemetry.open(spark, source).recent_queries).distinct()


def running_by_user(spark: SparkSession, source: str) -> DataFrame:
    """Count each user's running statements per poll, before failed polls are dropped."""
    return users.count_running_by_user(Telemetry.open(spark, source).recent_queries)


def filter_queue_state(
    spark: SparkSession, source: str, *, state: str = WAITING
) -> DataFrame:
    """Return the queue rows in the given state."""
    return queues.filter_queue_state(Telemetry.open(spark, source).queue_state, state)


def _queue_measure(
    spark: SparkSession, source: str, state: str, measure: str
) -> DataFrame:
    queue_load = queues.queue_state_load(
        Telemetry.open(spark, source).queue_state, state
    )
    return queue_load.select(*queues.POLLED_QUEUE_KEY, measure)


def queue_running_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the running queries per poll and queue."""
    return _queue_measure(spark, source, RUNNING, "n")


def queue_waiting_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the waiting queries per poll and queue."""
    return _queue_measure(spark, source, WAITING, "n")


def queue_returning_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the queries that are returning results, per poll and queue."""
    return _queue_measure(spark, source, RETURNING, "n")


def queue_running_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average execution time of running queries per poll and queue, in microseconds."""
    return _queue_measure(spark, source, RUNNING, "avg_us")


def queue_waiting_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average queue time of waiting queries per poll and queue, in microseconds."""
    return _queue_measure(spark, source, WAITING, "avg_us")


def queue_returning_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average execution time of returning queries per poll and queue, in microseconds."""
    return _queue_measure(spark, source, RETURNING, "avg_us")


def _get_polled_queries(telemetry: Telemetry) -> DataFrame:
    return queues.polled_queries(telemetry.queue_state, telemetry.polls)


def to_local_time(
    spark: SparkSession, source: str, *, time_zone: str = times.DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return the time each polled query was queued, in UTC and in the reporting time zone."""
    local_ts = times.to_local_time(F.col("wlm_start_time"), time_zone).alias(
        "starttime"
    )
    return _get_polled_queries(Telemetry.open(spark, source)).select(
        *POLLED_QUERY_KEY, "wlm_start_time", local_ts
    )


def scale_units(spark: SparkSession, source: str) -> DataFrame:
    """Return each polled query's queue time and execution time in seconds."""
    duration_columns = [
        numbers.scale_units(F.col(name), times.MICROS_PER_SECOND).alias(name)
        for name in ("queue_time", "exec_time")
    ]
    return _get_polled_queries(Telemetry.open(spark, source)).select(
        *POLLED_QUERY_KEY, *duration_columns
    )


def join_users(spark: SparkSession, source: str) -> DataFrame:
    """Look up the username for each execution step."""
    telemetry = Telemetry.open(spark, source)
    user_steps = profiles.join_users(
        QUERY_STEPS.distinct(telemetry.query_steps, "userid"), telemetry.catalog_objects
    )
    return user_steps.select(*QUERY_STEPS.key, "userid", "username")


def join_steps(spark: SparkSession, source: str) -> DataFrame:
    """Return each polled query's memory usage, disk hits and user, with nulls for queries without steps."""
    telemetry = Telemetry.open(spark, source)
    queries = queues.distinct_query_polls(telemetry.queue_state, telemetry.polls)
    return profiles.join_steps(
        queries, telemetry.query_steps, telemetry.catalog_objects
    )


def _step_measure(spark: SparkSession, source: str, measure: str) -> DataFrame:
    telemetry = Telemetry.open(spark, source)
    queries = queues.distinct_query_polls(telemetry.queue_state, telemetry.polls)
    return profiles.join_steps(queries, telemetry.query_steps).select(
        *POLLED_QUERY_KEY, measure
    )


def query_workmem(spark: SparkSession, source: str) -> DataFrame:
    """Sum the working memory of each polled query's steps, in gigabytes."""
    return _step_measure(spark, source, "workmem")


def query_disk_hits(spark: SparkSession, source: str) -> DataFrame:
    """Count each polled query's steps that spilled to disk."""
    return _step_measure(spark, source, "num_diskhits")


def filter_broadcast_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated plan nodes for broadcast joins, with their full join conditions."""
    return profiles.filter_broadcast_plans(
        Telemetry.open(spark, source).plan_nodes
    ).distinct()


def join_running_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return the plan nodes of queries that were running at any successful poll."""
    telemetry = Telemetry.open(spark, source)
    return profiles.join_running_plans(
        _get_polled_queries(telemetry), telemetry.plan_nodes
    )


def inner_broadcast_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the broadcast joins of each query that was running at any successful poll."""
    broadcast_joins = profiles.filter_broadcast_plans(join_running_plans(spark, source))
    return broadcast_joins.groupBy(*QUERY_KEY).agg(
        F.count("*").alias("inner_bcast_count")
    )


def broadcast_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sum the rows broadcast by each query in the broadcast log."""
    return profiles.sum_broadcast_rows(Telemetry.open(spark, source).broadcasts)


def _broadcast_measure(spark: SparkSession, source: str, measure: str) -> DataFrame:
    telemetry = Telemetry.open(spark, source)
    events = profiles.broadcast_events(
        telemetry.broadcasts, telemetry.plan_nodes
    ).dropna(subset=measure)
    return profiles.join_broadcasts(
        _get_polled_queries(telemetry), events, telemetry.polls
    ).select(*POLLED_QUERY_KEY, measure)


def join_broadcast_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return each polled query's cumulative broadcast row count as of the poll."""
    return _broadcast_measure(spark, source, "bcast_rows")


def join_broadcast_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of broadcast joins logged for each polled query as of the poll, while it is running."""
    return _broadcast_measure(spark, source, "inner_bcast_count")


def fill_query_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Compute the query profiles, with `was_filled` marking rows where a null was replaced by a default."""
    profile = reports.query_profile(Telemetry.open(spark, source), fill=False)
    null_checks = [
        F.col(column).isNull() for column in profile.columns if column != "starttime"
    ]
    return profiles.fill_query_nulls(
        profile.withColumn("was_filled", F.greatest(*null_checks))
    )


def sort_query_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the query profiles in the report's sort order, without writing them."""
    return profiles.sort_query_profile(
        reports.query_profile(Telemetry.open(spark, source))
    )


def join_running_scans(spark: SparkSession, source: str) -> DataFrame:
    """Return the counts and sums used to compute the scan profile averages."""
    telemetry = Telemetry.open(spark, source)
    queries = _get_polled_queries(telemetry).select(*POLLED_QUERY_KEY, "state")
    return profiles.join_running_scans(queries, telemetry.scans).drop("state")


def range_scan_pct(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentage of range-restricted scans per poll, running query and table."""
    profile = reports.query_scan_profile(Telemetry.open(spark, source))
    return profile.select(*POLLED_QUERY_KEY, "tablename", "range_scan_pct")


def scan_averages(spark: SparkSession, source: str) -> DataFrame:
    """Return the average scan row count and duration in seconds per poll, running query and table."""
    profile = reports.query_scan_profile(Telemetry.open(spark, source))
    return profile.select(*POLLED_QUERY_KEY, "tablename", "rows_scan", "avg_time")


def sort_scan_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the scan profiles in the report's sort order, without writing them."""
    return profiles.sort_scan_profile(
        reports.query_scan_profile(Telemetry.open(spark, source))
    )
