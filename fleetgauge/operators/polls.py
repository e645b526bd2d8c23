"""Poll filtering, sequencing and outage detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.times import seconds, seconds_between
from fleetgauge.primitives.joins import (
    LIGHT_SALT_WAYS,
    JoinType,
    repartition_for_fan_out,
    salted_join,
)
from fleetgauge.primitives.ordering import (
    with_row_number_by_time,
    with_latest_time,
    with_next_time,
)
from fleetgauge.schemas import CLUSTER, POLL_KEY, POLLED_QUERY_KEY, POLLS

# Seconds that the collector pauses between polls.
POLL_INTERVAL = 60

# A condition observed at two polls is treated as continuous if they are at most this many seconds apart.
MAX_POLL_GAP = 5 * POLL_INTERVAL

# Refresh period of each report, in polls.
REFRESH_PERIODS = {
    "user_activity": 1,
    "queue_metrics": 1,
    "query_profile": 1,
    "query_scan_profile": 1,
    "schema_disk_usage": 100,
    "table_usage": 1000,
}

KEPT = "kept"
FAILED = "failed"
UNLISTED = "unlisted"


def ok_polls(polls: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return the distinct polls in which all reads succeeded, with any `extra_cols`."""
    return POLLS.distinct(polls.where("ok"), *extra_cols)


def join_polls(
    df: DataFrame, poll_attributes: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join rows to per-poll attributes, salting the join key to handle skewed polls."""
    return salted_join(df, poll_attributes, POLL_KEY, how, LIGHT_SALT_WAYS)


def drop_failed_polls(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Keep only rows from successful polls. A failed or unlisted poll may have read only part of a table."""
    return join_polls(df, ok_polls(polls), "left_semi")


def with_poll_status(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Add each row's poll status as `verdict`: 'kept' (successful), 'failed' or 'unlisted' (not in `polls`)."""
    status = F.when(F.col("ok"), KEPT).when(~F.col("ok"), FAILED).otherwise(UNLISTED)
    return join_polls(df, POLLS.distinct(polls, "ok"), "left").select(
        *df.columns, status.alias("verdict")
    )


def count_by_poll_status(df: DataFrame) -> DataFrame:
    """Return the row count, poll count and latest poll time per cluster and `verdict`."""
    return (
        df.groupBy(*POLL_KEY, "verdict")
        .count()
        .groupBy(CLUSTER, "verdict")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_polls"),
            F.max("snapshot_ts").alias("last_ts"),
        )
    )


def polls_with_snapshots(
    polls: DataFrame, snapshots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the successful polls that have a snapshot of an infrequently read table, such as disk blocks."""
    return ok_polls(polls, *extra_cols).join(
        snapshots.select(*POLL_KEY).distinct(), POLL_KEY, "left_semi"
    )


def with_next_poll(polls: DataFrame) -> DataFrame:
    """Add `next_ts`, the time of the cluster's next poll in `polls`. The input must already be deduplicated."""
    return with_next_time(polls, [CLUSTER], "snapshot_ts", "next_ts")


def to_poll_intervals(
    df: DataFrame, poll_times: DataFrame, max_gap: int | None = None
) -> DataFrame:
    """Convert rows to intervals for `merge_runs`. Each extends to the next poll, if that is within `max_gap` seconds."""
    poll_ts = F.col("snapshot_ts")
    next_ts = F.col("next_ts")
    if max_gap is not None:
        next_ts = F.when(next_ts <= poll_ts + seconds(max_gap), next_ts)
    joined = join_polls(df, with_next_poll(poll_times))
    return joined.withColumns(
        {
            "first_ts": poll_ts,
            "last_ts": poll_ts,
            "reach_ts": next_ts,
            "n_polls": F.lit(1),
        }
    )


def sample_polls(
    polls: DataFrame,
    periods: Mapping[str, int] = REFRESH_PERIODS,
    prior_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per poll and due report. A report is due when its period divides the poll's per-cluster index.

    For incremental batches, `prior_counts` offsets the index by each cluster's number of earlier polls (`n_polls`).
    """
    indexed_polls = with_row_number_by_time(
        POLLS.distinct(polls, "ok"), [CLUSTER], "snapshot_ts", "poll_index"
    )
    if prior_counts is not None:
        absolute_index = F.col("poll_index") + zero_if_null("n_polls")
        indexed_polls = salted_join(
            indexed_polls, prior_counts, [CLUSTER], "left"
        ).withColumn("poll_index", absolute_index)
    reports = [
        F.struct(F.lit(name).alias("report"), F.lit(period).alias("period"))
        for name, period in periods.items()
    ]
    is_due = F.col("poll_index") % F.col("period") == 0
    return indexed_polls.select(
        *POLL_KEY, F.inline(F.array(*reports)), "poll_index", "ok"
    ).where(is_due)


def carry_forward(polls: DataFrame, results: DataFrame) -> DataFrame:
    """Forward-fill all rows of each cluster's latest result to every poll, successful or not.

    `source_ts` holds the result's original timestamp, which may predate the given polls.
    """
    poll_times = POLLS.distinct(polls).withColumn("listed", F.lit(True))
    refresh_times = (
        results.select(*POLL_KEY).distinct().withColumn("refreshed", F.lit(True))
    )
    timeline = poll_times.join(refresh_times, POLL_KEY, "full")
    with_source_ts = with_latest_time(
        timeline, [CLUSTER], "snapshot_ts", "source_ts", F.col("refreshed")
    )
    target_polls = repartition_for_fan_out(
        with_source_ts.where("listed").select(*POLL_KEY, "source_ts")
    )
    filled = salted_join(
        target_polls,
        results.withColumnRenamed("snapshot_ts", "source_ts"),
        [CLUSTER, "source_ts"],
    )
    return filled.select(
        *target_polls.columns,
        *(column for column in results.columns if column not in POLL_KEY)
    )


def detect_collector_outages(
    polls: DataFrame, queue_state: DataFrame, max_gap: int = 2 * POLL_INTERVAL
) -> DataFrame:
    """Find gaps over `max_gap` seconds between successful polls and count the queries that disappeared during each."""
    last_ok_ts = F.col("last_ok_ts")
    next_ok_ts = F.col("next_ok_ts")
    outage_key = [CLUSTER, "last_ok_ts"]
    # Grouping by `next_ok_ts` puts each successful poll in the same group as the failed polls that follow it.
    outages = (
        with_next_time(
            POLLS.distinct(polls, "ok"),
            [CLUSTER],
            "snapshot_ts",
            "next_ok_ts",
            F.col("ok"),
        )
        .groupBy(CLUSTER, "next_ok_ts")
        .agg(
            F.max(F.when(F.col("ok"), F.col("snapshot_ts"))).alias("last_ok_ts"),
            F.count_if(~F.col("ok")).alias("n_failed"),
        )
        .where(next_ok_ts > last_ok_ts + seconds(max_gap))
    )
    boundary_polls = outages.select(
        *outage_key, F.explode(F.array(last_ok_ts, next_ok_ts)).alias("snapshot_ts")
    )
    in_flight_counts = (
        salted_join(
            queue_state.select(*POLLED_QUERY_KEY).distinct(), boundary_polls, POLL_KEY
        )
        .groupBy(*outage_key, "query_id")
        .agg(
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .where(F.col("first_seen") == last_ok_ts)
        .groupBy(*outage_key)
        .agg(
            F.count("*").alias("n_in_flight"),
            F.count_if(F.col("last_seen") == last_ok_ts).alias("n_lost"),
        )
    )
    gap_seconds = seconds_between(last_ok_ts, next_ok_ts).alias("gap_seconds")
    return (
        outages.join(in_flight_counts, outage_key, "left")
        .select(
            *outage_key, next_ok_ts, gap_seconds, "n_failed", "n_in_flight", "n_lost"
        )
        .fillna(0)
    )
