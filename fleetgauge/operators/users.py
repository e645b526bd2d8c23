"""Query activity and resource usage per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import scale_units
from fleetgauge.functions.text import RUNNING, in_state, statement_shape, strip_padding
from fleetgauge.functions.times import MICROS_PER_SECOND
from fleetgauge.operators.metrics import fill_missing_metrics, to_metric_frame
from fleetgauge.operators.polls import drop_failed_polls
from fleetgauge.schemas import CLUSTER, POLL_KEY, RECENT_QUERIES

RUNNING_QUERIES_METRIC = "RunningQueries"


def filter_running(recent_queries: DataFrame) -> DataFrame:
    """Return the statements that were still running at poll time."""
    return recent_queries.where(in_state(RUNNING, "status"))


def count_running_by_user(recent_queries: DataFrame) -> DataFrame:
    """Count running statements (`n`) per poll and non-null user name, ignoring trailing padding in names."""
    with_user = filter_running(recent_queries).where(F.col("user_name").isNotNull())
    statements = RECENT_QUERIES.distinct(
        with_user, strip_padding("user_name", "right").alias("user_name")
    )
    return statements.groupBy(*POLL_KEY, "user_name").agg(F.count("*").alias("n"))


def user_activity(recent_queries: DataFrame, polls: DataFrame) -> DataFrame:
    """Build the metric frame of running statement counts per user at each successful poll."""
    counts = to_metric_frame(
        count_running_by_user(recent_queries),
        F.col("user_name"),
        {RUNNING_QUERIES_METRIC: "n"},
    )
    return fill_missing_metrics(counts, polls, [RUNNING_QUERIES_METRIC])


def user_daily_resources(query_history: DataFrame) -> DataFrame:
    """Compute each user's daily totals and share of slot time, attributing queries to their last-seen UTC date."""
    totals = query_history.groupBy(
        CLUSTER, F.col("last_modified_on").cast("date").alias("day"), "username"
    ).agg(
        F.count("*").alias("n_queries"),
        F.sum("exec_time").alias("exec_seconds"),
        F.sum("queue_time").alias("queue_seconds"),
        F.sum("num_diskhits").alias("num_diskhits"),
        F.sum("bcast_rows").alias("bcast_rows"),
        F.sum(F.col("exec_time") * F.col("slot_count")).alias("slot_seconds"),
        F.max("workmem").alias("max_workmem"),
    )
    # Queries are already aggregated, so each window partition holds only one row per user.
    total_slot_seconds = F.sum("slot_seconds").over(Window.partitionBy(CLUSTER, "day"))
    return totals.withColumn(
        "slot_share", F.try_divide("slot_seconds", total_slot_seconds)
    )


def recurring_statements(recent_queries: DataFrame, polls: DataFrame) -> DataFrame:
    """Aggregate run counts, user counts and durations in seconds per cluster and statement `shape`.

    Each run is counted once, using its maximum observed duration.
    """
    user = strip_padding("user_name", "right")
    shape = statement_shape(F.col("query_text"))
    with_text = recent_queries.where(F.col("query_text").isNotNull())
    statements = RECENT_QUERIES.distinct(
        with_text, user.alias("user_name"), "duration", shape.alias("shape")
    )
    return (
        drop_failed_polls(statements, polls)
        .groupBy(CLUSTER, "pid", "starttime", "shape")
        .agg(F.max("user_name").alias("user_name"), F.max("duration").alias("duration"))
        .groupBy(CLUSTER, "shape")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct("user_name").alias("n_users"),
            scale_units(F.sum("duration"), MICROS_PER_SECOND).alias("total_seconds"),
            scale_units(F.max("duration"), MICROS_PER_SECOND).alias("longest_seconds"),
            F.max("starttime").alias("last_start_ts"),
        )
    )
