"""Queue load metrics: running and waiting query counts, wait times, and the users causing contention."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import count_or_null, zero_if_null, quantile_columns
from fleetgauge.functions.text import (
    RETURNING,
    RUNNING,
    WAITING,
    in_state,
    strip_padding,
)
from fleetgauge.functions.times import HOUR, floor_time
from fleetgauge.operators.metrics import fill_missing_metrics, to_metric_frame
from fleetgauge.operators.polls import (
    MAX_POLL_GAP,
    drop_failed_polls,
    ok_polls,
    to_poll_intervals,
)
from fleetgauge.primitives.joins import salted_join
from fleetgauge.primitives.ordering import merge_runs
from fleetgauge.schemas import (
    CLUSTER,
    POLL_KEY,
    POLLED_QUERY_KEY,
    QUERY_KEY,
    QUEUE_STATE,
)

QUEUE_KEY = [CLUSTER, "service_class"]
POLLED_QUEUE_KEY = [*POLL_KEY, "service_class"]

# Minimum number of consecutive polls with waiting queries that counts as a backlog.
BACKLOG_MIN_POLLS = 3


class StateMetrics(NamedTuple):
    """The count and mean-time metric names for a query state, and its duration column."""

    n_queries: str
    mean_time: str
    time_column: str


STATE_METRICS = {
    RUNNING: StateMetrics("WlmRunningQueries", "WlmRunningQueriesAvgTime", "exec_time"),
    WAITING: StateMetrics("WlmQueuedQueries", "WlmQueuedQueriesAvgTime", "queue_time"),
    RETURNING: StateMetrics(
        "WlmReturningQueries", "WlmReturningQueriesAvgTime", "exec_time"
    ),
}


def filter_queue_state(queue_state: DataFrame, state: str) -> DataFrame:
    """Return the distinct rows in `state`. Rows that differ are all kept, even for the same query."""
    return QUEUE_STATE.distinct(queue_state.where(in_state(state)))


def queue_state_load(queue_state: DataFrame, state: str) -> DataFrame:
    """Return the row count (`n`) and mean microseconds (`avg_us`) in `state` per poll and queue with such rows."""
    return (
        filter_queue_state(queue_state, state)
        .groupBy(*POLLED_QUEUE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.avg(STATE_METRICS[state].time_column).alias("avg_us"),
        )
    )


def queue_metrics(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Build the `queue_state_load` metric frame for all three states at each successful poll, in a single pass."""
    agg_exprs = {}
    for state, metrics in STATE_METRICS.items():
        agg_exprs[metrics.n_queries] = count_or_null(in_state(state))
        agg_exprs[metrics.mean_time] = F.avg(
            F.when(in_state(state), F.col(metrics.time_column))
        )
    load_df = (
        QUEUE_STATE.distinct(queue_state)
        .groupBy(*POLLED_QUEUE_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    metrics_df = to_metric_frame(
        load_df, F.col("service_class"), {name: name for name in agg_exprs}
    )
    return fill_missing_metrics(metrics_df, polls, list(agg_exprs))


def polled_queries(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Return one row per successful poll and in-flight query, with `state` trimmed and the service class as `queue`.

    A query that changed during the read has several rows; the maximum is kept so deduplication is deterministic.
    """
    query_struct = F.struct(
        strip_padding("state", "right").alias("state"),
        F.col("service_class").alias("queue"),
        "exec_time",
        "queue_time",
        "slot_count",
        "wlm_start_time",
    )
    deduplicated_df = queue_state.groupBy(*POLLED_QUERY_KEY).agg(
        F.max(query_struct).alias("chosen")
    )
    return drop_failed_polls(
        deduplicated_df.select(*POLLED_QUERY_KEY, "chosen.*"), polls
    )


def distinct_query_polls(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Return only the distinct (poll, query) keys of the queries in flight at successful polls."""
    return drop_failed_polls(queue_state.select(*POLLED_QUERY_KEY).distinct(), polls)


def queue_hourly_load(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute mean and peak load per queue and hour. Means cover all successful polls, including idle ones."""
    hour_start = floor_time(F.col("snapshot_ts"), HOUR).alias("hour_start")
    poll_load_df = (
        QUEUE_STATE.distinct(queue_state)
        .groupBy(*POLLED_QUEUE_KEY)
        .agg(
            F.count_if(in_state(RUNNING)).alias("running"),
            F.count_if(in_state(WAITING)).alias("waiting"),
            zero_if_null(F.sum(F.when(in_state(RUNNING), F.col("slot_count")))).alias(
                "slots"
            ),
        )
    )
    hourly_load_df = (
        drop_failed_polls(poll_load_df, polls)
        .groupBy(*QUEUE_KEY, hour_start)
        .agg(
            F.count("*").alias("busy_polls"),
            F.sum("running").alias("running"),
            F.sum("waiting").alias("waiting"),
            F.max("running").alias("peak_running"),
            F.max("waiting").alias("peak_waiting"),
            F.max("slots").alias("slots"),
            F.count_if(F.col("waiting") > 0).alias("backlog_polls"),
        )
    )
    n_polls = F.col("n_polls")
    poll_counts_df = (
        ok_polls(polls).groupBy(CLUSTER, hour_start).agg(F.count("*").alias("n_polls"))
    )
    return hourly_load_df.join(poll_counts_df, [CLUSTER, "hour_start"]).select(
        *QUEUE_KEY,
        "hour_start",
        n_polls,
        (F.col("running") / n_polls).alias("avg_running"),
        (F.col("waiting") / n_polls).alias("avg_waiting"),
        "peak_running",
        "peak_waiting",
        F.greatest("slots", F.when(F.col("busy_polls") < n_polls, 0)).alias(
            "peak_slots"
        ),
        (F.col("backlog_polls") / n_polls).alias("backlog_share"),
    )


def queue_wait_percentiles(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute median and tail wait times per queue. Each query counts once per queue, using its longest wait."""
    wait_times_df = (
        queue_state.select(*POLLED_QUEUE_KEY, "query_id", "queue_time")
        .dropna(subset="queue_time")
        .distinct()
    )
    return (
        drop_failed_polls(wait_times_df, polls)
        .groupBy(*QUEUE_KEY, "query_id")
        .agg(F.max("queue_time").alias("wait"))
        .groupBy(*QUEUE_KEY)
        .agg(
            F.count("*").alias("n_queries"),
            F.max("wait").alias("max_wait"),
            *quantile_columns("wait", "_wait"),
        )
    )


def queue_blockers(queries: DataFrame) -> DataFrame:
    """Attribute each queue's waiting queries proportionally to the users running queries there at the same polls.

    `queries` has one row per poll and query, with `state`, `queue`, `slot_count` and `username`.
    """
    join_keys = [*POLL_KEY, "queue"]
    state = F.col("state")
    contention_df = (
        queries.groupBy(*join_keys)
        .agg(
            F.try_divide(
                F.count_if(state == WAITING), F.count_if(state == RUNNING)
            ).alias("waiting_each")
        )
        .where(F.col("waiting_each") > 0)
    )
    return (
        salted_join(queries.where(state == RUNNING), contention_df, join_keys)
        .groupBy(CLUSTER, "queue", "username")
        .agg(
            F.count_distinct("snapshot_ts").alias("n_polls"),
            F.count_distinct("query_id").alias("n_queries"),
            F.sum("slot_count").alias("slots_held"),
            F.sum("waiting_each").alias("waiting_caused"),
        )
    )


def query_state_spells(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Merge each query's consecutive successful polls in the same state and queue into runs, adding the next state."""
    intervals_df = to_poll_intervals(
        polled_queries(queue_state, polls), ok_polls(polls)
    )
    runs_df = merge_runs(
        intervals_df, QUERY_KEY, same=["state", "queue"], measures={"n_polls": F.sum}
    )
    next_state = F.lead("state").over(Window.partitionBy(*QUERY_KEY).orderBy("run_no"))
    return runs_df.select(
        *QUERY_KEY,
        F.col("run_no").alias("spell_no"),
        "state",
        "queue",
        "first_ts",
        "last_ts",
        "n_polls",
        next_state.alias("next_state"),
    )


def queue_depths(queue_state: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the waiting rows (`depth`) per successful poll and queue, omitting queues with none."""
    waiting_df = queue_state_load(queue_state, WAITING).select(
        *POLLED_QUEUE_KEY, F.col("n").alias("depth")
    )
    return drop_failed_polls(waiting_df, polls)


def queue_backlogs(
    depths: DataFrame,
    poll_times: DataFrame,
    min_polls: int = BACKLOG_MIN_POLLS,
    max_gap: int = MAX_POLL_GAP,
) -> DataFrame:
    """Find runs of at least `min_polls` closely spaced polls at which a queue had waiting queries.

    `depths` comes from `queue_depths`. `poll_times` lists each successful poll once, even if no queries were waiting.
    """
    intervals_df = to_poll_intervals(
        depths.withColumnRenamed("depth", "peak_depth"), poll_times, max_gap
    )
    return (
        merge_runs(
            intervals_df, QUEUE_KEY, measures={"n_polls": F.sum, "peak_depth": F.max}
        )
        .where(F.col("n_polls") >= min_polls)
        .select(*QUEUE_KEY, "first_ts", "last_ts", "n_polls", "peak_depth")
    )
