"""Validation, per-poll gauges and long-term statistics for node hardware samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.hardware import (
    ACCEPTED,
    HARDWARE_UNITS,
    LEADER,
    NODES_PER_BLOCK,
    is_compute_node,
    is_configured_node,
    node_names,
    sample_validation_status,
)
from fleetgauge.functions.numbers import zero_if_null, quantile_columns
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    seconds,
    seconds_between,
)
from fleetgauge.primitives.joins import repartition_for_fan_out, salted_join
from fleetgauge.primitives.ordering import merge_runs
from fleetgauge.schemas import CLUSTER, NODE_SAMPLES, POLL_KEY, POLLS

# Samples arrive with a delay, so each one-minute window is read this many seconds after it ends.
ALLOWED_LATENESS = 3 * MINUTE

# A node is considered inactive after sending no samples for more than this many seconds.
INACTIVITY_GAP = 3 * MINUTE

# Rollup bucket sizes in seconds, finest first. Each must evenly divide the next.
RESOLUTIONS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}

NODE_KEY = [CLUSTER, "node"]
SERIES_KEY = [*NODE_KEY, "metric"]
READING_KEY = [*POLL_KEY, "node", "metric"]


def validate_samples(node_samples: DataFrame) -> DataFrame:
    """Deduplicate samples, adding the validation status (`verdict`) and number of duplicates dropped (`n_repeats`)."""
    deduplicated = node_samples.groupBy(*NODE_SAMPLES.columns).agg(
        (F.count("*") - 1).alias("n_repeats")
    )
    return deduplicated.withColumn("verdict", sample_validation_status())


def count_samples_by_verdict(validated_samples: DataFrame) -> DataFrame:
    """Count distinct samples, duplicates and samples too late for the gauges, per cluster, metric and `verdict`."""
    is_late = F.col("received_at") > F.col("sample_ts") + seconds(ALLOWED_LATENESS)
    return validated_samples.groupBy(CLUSTER, "metric", "verdict").agg(
        F.count("*").alias("n_samples"),
        F.sum("n_repeats").alias("n_repeats"),
        F.count_if(is_late).alias("n_late"),
    )


def filter_valid_samples(node_samples: DataFrame) -> DataFrame:
    """Keep distinct samples with a node, a finite value and a monitored metric in the expected unit. Supports streaming."""
    return NODE_SAMPLES.distinct(
        node_samples.where(sample_validation_status() == ACCEPTED)
    )


def lagged_minute_start(poll_time: Column) -> Column:
    """Return the start of the lagged one-minute window that a poll reads."""
    return poll_time - seconds(ALLOWED_LATENESS + MINUTE)


def filter_lagged_minute(node_samples: DataFrame, polls: DataFrame) -> DataFrame:
    """Join each poll, successful or not, to the valid samples from its configured nodes in its lagged window.

    The window overlaps at most two clock minutes, which allows an equi-join that partitions each cluster by time.
    """
    window_start = F.col("window_start")
    sample_ts = F.col("sample_ts")
    first_minute = period_index(window_start, MINUTE)
    poll_windows = (
        POLLS.distinct(polls, "num_nodes")
        .withColumn("window_start", lagged_minute_start(F.col("snapshot_ts")))
        .withColumn("minute", F.explode(F.array(first_minute, first_minute + 1)))
    )
    return (
        filter_valid_samples(node_samples)
        .withColumn("minute", period_index(sample_ts, MINUTE))
        .join(poll_windows, [CLUSTER, "minute"])
        .where(
            (sample_ts >= window_start) & (sample_ts < window_start + seconds(MINUTE))
        )
        .where(is_configured_node(F.col("node"), F.col("num_nodes")))
        .select(*READING_KEY, "sample_ts", "value", "received_at")
    )


def node_metric_average(node_samples: DataFrame, polls: DataFrame) -> DataFrame:
    """Average the samples received by poll time, per poll, node and metric. The value is null if all arrived late."""
    on_time_value = F.when(F.col("received_at") <= F.col("snapshot_ts"), F.col("value"))
    return (
        filter_lagged_minute(node_samples, polls)
        .groupBy(*READING_KEY)
        .agg(F.avg(on_time_value).alias("value"))
    )


def node_health(readings: DataFrame) -> DataFrame:
    """Convert readings to metric rows keyed by node. No defaults are added, as a 0 would look like a real measurement."""
    non_null_readings = readings.where(F.col("value").isNotNull())
    return non_null_readings.select(
        *POLL_KEY, "metric", F.col("node").alias("metric_key"), "value"
    )


def configured_nodes(polls: DataFrame) -> DataFrame:
    """Return one row per poll and expected `node`, based on the poll's configured node count."""
    num_nodes = F.col("num_nodes")
    block_starts = F.explode(
        F.sequence(F.lit(0), num_nodes - 1, F.lit(NODES_PER_BLOCK))
    )
    blocks = repartition_for_fan_out(
        POLLS.distinct(polls.where(num_nodes > 0), "num_nodes").withColumn(
            "first_node", block_starts
        )
    )
    return blocks.select(
        *POLL_KEY, F.explode(node_names(num_nodes, F.col("first_node"))).alias("node")
    )


def node_metric_grid(polls: DataFrame) -> DataFrame:
    """Return every expected combination of poll, node and hardware metric."""
    return configured_nodes(polls).withColumn(
        "metric", F.explode(F.lit(list(HARDWARE_UNITS)))
    )


def missing_node_metrics(grid: DataFrame, readings: DataFrame) -> DataFrame:
    """Find expected node metrics with no reading. `reason` is 'late' if a sample arrived after the poll, else 'absent'."""
    return (
        grid.join(readings.withColumn("reason", F.lit("late")), READING_KEY, "left")
        .where(F.col("value").isNull())
        .select(*READING_KEY, F.coalesce("reason", F.lit("absent")).alias("reason"))
    )


def to_sample_buckets(node_samples: DataFrame) -> DataFrame:
    """Convert each valid sample to a single-sample bucket for `roll_up_buckets`."""
    value = F.col("value")
    sample_ts = F.col("sample_ts")
    return filter_valid_samples(node_samples).select(
        *SERIES_KEY,
        sample_ts.alias("bucket_start"),
        F.lit(1).alias("n_samples"),
        *(
            value.alias(name)
            for name in ("min_value", "max_value", "sum_value", "last_value")
        ),
        sample_ts.alias("last_ts"),
    )


def roll_up_buckets(buckets: DataFrame, bucket_seconds: int) -> DataFrame:
    """Roll up buckets to a resolution of `bucket_seconds`. Sums and counts are kept to avoid averaging averages."""
    return (
        buckets.groupBy(
            *SERIES_KEY,
            floor_time(F.col("bucket_start"), bucket_seconds).alias("bucket_start"),
        )
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
            F.max_by("last_value", F.struct("last_ts", "last_value")).alias(
                "last_value"
            ),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn("avg_value", F.col("sum_value") / F.col("n_samples"))
    )


def node_metric_percentiles(node_samples: DataFrame) -> DataFrame:
    """Compute the fleet-wide median and tail percentiles per metric and node role (leader or compute)."""
    role = (
        F.when(F.col("node") == LEADER, "leader")
        .otherwise("compute")
        .alias("node_role")
    )
    return (
        filter_valid_samples(node_samples)
        .groupBy("metric", role)
        .agg(
            F.count("*").alias("n_samples"),
            F.max("value").alias("max_value"),
            *quantile_columns("value"),
        )
    )


def node_imbalance(node_samples: DataFrame) -> DataFrame:
    """Compare each compute node's hourly mean for each metric with the mean of its peers."""
    group_key = [CLUSTER, "metric", "hour_start"]
    node_means = (
        filter_valid_samples(node_samples.where(is_compute_node(F.col("node"))))
        .withColumn("hour_start", floor_time(F.col("sample_ts"), HOUR))
        .groupBy(*group_key, "node")
        .agg(F.avg("value").alias("node_mean"))
    )
    return compare_with_peers(node_means, group_key)


def compare_with_peers(node_means: DataFrame, group_key: list[str]) -> DataFrame:
    """Add `n_peers`, `peer_mean` and `ratio`, comparing each `node_mean` with the other nodes in its group."""
    # Each window partition has one row per node. Sum the preceding and following rows separately, because subtracting
    # an outlier from the group total would cause catastrophic cancellation.
    peer_windows = [
        Window.partitionBy(*group_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("node"), F.desc("node"))
    ]
    n_peers = sum(F.count("*").over(window) for window in peer_windows)
    peer_total = sum(
        zero_if_null(F.sum("node_mean").over(window)) for window in peer_windows
    )
    with_peer_stats = node_means.withColumns(
        {"n_peers": n_peers, "peer_mean": F.try_divide(peer_total, n_peers)}
    )
    return with_peer_stats.withColumn(
        "ratio", F.when(F.col("peer_mean") > 0, F.col("node_mean") / F.col("peer_mean"))
    )


def node_activity_spans(
    node_samples: DataFrame, max_gap: int = INACTIVITY_GAP
) -> DataFrame:
    """Return each node's first and last sample time per `max_gap`-second bucket, including invalid samples.

    A bucket is too short to contain an inactivity gap.
    """
    return (
        node_samples.where(F.col("node").isNotNull())
        .groupBy(*NODE_KEY, period_index(F.col("sample_ts"), max_gap))
        .agg(F.min("sample_ts").alias("first_ts"), F.max("sample_ts").alias("last_ts"))
        .select(*NODE_KEY, "first_ts", "last_ts")
    )


def sessionize_activity(spans: DataFrame, max_gap: int = INACTIVITY_GAP) -> DataFrame:
    """Merge each node's possibly overlapping activity spans into sessions, split at gaps over `max_gap` seconds.

    `resumed_at` is the start of the next session. `silent_seconds` is the time until then or, for a node's last
    session, until the latest activity on any node in the cluster.
    """
    sessions = merge_runs(
        spans.withColumn("reach_ts", F.col("last_ts") + seconds(max_gap)), NODE_KEY
    )
    next_start = F.lead("first_ts").over(
        Window.partitionBy(*NODE_KEY).orderBy("run_no")
    )
    with_next_start = sessions.select(
        *NODE_KEY, "first_ts", "last_ts", next_start.alias("resumed_at")
    )
    latest_activity = spans.groupBy(CLUSTER).agg(
        F.max("last_ts").alias("cluster_last_ts")
    )
    gap_seconds = seconds_between(
        F.col("last_ts"), F.coalesce("resumed_at", "cluster_last_ts")
    )
    return salted_join(with_next_start, latest_activity, [CLUSTER]).select(
        *with_next_start.columns, gap_seconds.alias("silent_seconds")
    )


def node_silences(sessions: DataFrame, max_gap: int = INACTIVITY_GAP) -> DataFrame:
    """Return the inactivity gaps that follow the given sessions. An ongoing gap has a null `resumed_at`."""
    gaps = sessions.where(F.col("silent_seconds") > max_gap)
    return gaps.select(
        *NODE_KEY, F.col("last_ts").alias("silent_from"), "resumed_at", "silent_seconds"
    )
