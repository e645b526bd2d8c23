"""Per-poll resource profiles of in-flight queries: memory, spills, broadcasts and scans.

The logs contain the full history, so each poll uses only the log rows written as of its timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import BYTES_PER_GIGABYTE, zero_if_null, scale_units
from fleetgauge.functions.text import RUNNING, is_broadcast_join, is_set
from fleetgauge.functions.times import (
    DEFAULT_TIME_ZONE,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    to_local_time,
)
from fleetgauge.operators.catalog import select_catalog_objects
from fleetgauge.operators.metrics import to_metric_frame
from fleetgauge.operators.queues import polled_queries, distinct_query_polls
from fleetgauge.operators.scans import deduplicate_scans
from fleetgauge.primitives.intervals import snap_to_marks, totals_as_of
from fleetgauge.primitives.joins import (
    LIGHT_SALT_WAYS,
    repartition_by_row_count,
    salted_join,
    union_by_name,
)
from fleetgauge.schemas import (
    BROADCASTS,
    CLUSTER,
    PLAN_NODES,
    POLL_KEY,
    POLLED_QUERY_KEY,
    QUERY_KEY,
    QUERY_STEPS,
)
from fleetgauge.session import checkpoint

# The placeholder for an unknown user, and the prefix for per-query metric names.
UNKNOWN_USER = "NULL"
QUERY_METRIC = "QueryLevelMetrics"


def _ok_poll_timestamps(polls: DataFrame) -> DataFrame:
    return polls.where("ok").select(CLUSTER, F.col("snapshot_ts").alias("mark_ts"))


def aggregate_steps(query_steps: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `workmem` in bytes and count the steps that spilled to disk (`num_diskhits`), per poll and query."""
    steps = QUERY_STEPS.distinct(
        query_steps, *extra_keys, "workmem", is_set("is_diskbased").alias("spilled")
    )
    return steps.groupBy(*POLLED_QUERY_KEY, *extra_keys).agg(
        F.sum("workmem").alias("workmem"), F.count_if("spilled").alias("num_diskhits")
    )


def join_users(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up `username` by `userid`, leaving it null for users no longer in the catalog."""
    return salted_join(
        rows,
        select_catalog_objects(catalog, "user", "userid", "username"),
        [CLUSTER, "userid"],
        "left",
    )


def join_steps(
    queries: DataFrame, query_steps: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Add each polled query's `workmem` in gigabytes, `num_diskhits` and, if `catalog` is provided, `username`.

    Only the steps identify the user. A query with no steps has 0 disk hits and null memory and user.
    """
    if catalog is None:
        totals = aggregate_steps(query_steps)
    else:
        totals = (
            join_users(aggregate_steps(query_steps, "userid"), catalog)
            .groupBy(*POLLED_QUERY_KEY)
            .agg(
                F.sum("workmem").alias("workmem"),
                F.sum("num_diskhits").alias("num_diskhits"),
                F.max("username").alias("username"),
            )
        )
    return queries.join(totals, POLLED_QUERY_KEY, "left").withColumns(
        {
            "workmem": scale_units(F.col("workmem"), BYTES_PER_GIGABYTE),
            "num_diskhits": zero_if_null("num_diskhits"),
        }
    )


def filter_broadcast_plans(plan_nodes: DataFrame) -> DataFrame:
    """Keep the plan nodes for joins that broadcast their inner side."""
    return plan_nodes.where(is_broadcast_join(F.col("plannode")))


def join_running_plans(queries: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Return the plan nodes logged as of the last poll at which their query was running (`last_running_ts`)."""
    running_queries = queries.where(F.col("state") == RUNNING)
    last_polls = running_queries.groupBy(*QUERY_KEY).agg(
        F.max("snapshot_ts").alias("last_running_ts")
    )
    distinct_nodes = PLAN_NODES.distinct(plan_nodes, "plannode", "logged_at")
    joined = salted_join(distinct_nodes, last_polls, QUERY_KEY, ways=LIGHT_SALT_WAYS)
    return joined.where(F.col("logged_at") <= F.col("last_running_ts"))


def sum_broadcast_rows(broadcasts: DataFrame) -> DataFrame:
    """Sum the rows broadcast by each query (`bcast_rows`)."""
    return (
        BROADCASTS.distinct(broadcasts, "row_count")
        .groupBy(*QUERY_KEY)
        .agg(F.sum("row_count").alias("bcast_rows"))
    )


def broadcast_events(broadcasts: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Union both logs into one row per broadcast step (`n_steps`, `bcast_rows`) or planned join (`inner_bcast_count`)."""
    executed = BROADCASTS.distinct(broadcasts, "logged_at", "row_count")
    planned = PLAN_NODES.distinct(filter_broadcast_plans(plan_nodes), "logged_at")
    return union_by_name(
        [
            planned.select(
                *QUERY_KEY, "logged_at", F.lit(1).alias("inner_bcast_count")
            ),
            executed.select(
                *QUERY_KEY,
                "logged_at",
                F.lit(1).alias("n_steps"),
                F.col("row_count").alias("bcast_rows"),
            ),
        ]
    )


def query_broadcast_totals(broadcasts: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Sum planned and executed broadcasts per query, with a `finding` of 'planned_only', 'unplanned' or 'both'."""
    measures = ["inner_bcast_count", "n_steps", "bcast_rows"]
    totals = (
        broadcast_events(broadcasts, plan_nodes)
        .groupBy(*QUERY_KEY)
        .agg(*(zero_if_null(F.sum(measure)).alias(measure) for measure in measures))
    )
    finding = F.when(F.col("n_steps") == 0, "planned_only").when(
        F.col("inner_bcast_count") == 0, "unplanned"
    )
    return totals.withColumn("finding", finding.otherwise("both"))


def join_broadcasts(
    queries: DataFrame, events: DataFrame, polls: DataFrame
) -> DataFrame:
    """Add each polled query's cumulative `bcast_rows` and, while running, `inner_bcast_count`; null if there are none."""
    broadcast_stats = (
        snap_to_marks(events, "logged_at", _ok_poll_timestamps(polls))
        .groupBy(*QUERY_KEY, "mark_ts")
        .agg(
            F.sum("inner_bcast_count").alias("inner_bcast_count"),
            F.sum("bcast_rows").alias("bcast_rows"),
        )
    )
    count_while_running = F.when(F.col("state") == RUNNING, F.col("inner_bcast_count"))
    return totals_as_of(queries, "snapshot_ts", broadcast_stats, QUERY_KEY).withColumn(
        "inner_bcast_count", count_while_running
    )


def fill_query_nulls(profile: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and null usernames with `UNKNOWN_USER`."""
    return profile.fillna(0).fillna({"username": UNKNOWN_USER})


def query_profile(
    queue_state: DataFrame,
    query_steps: DataFrame,
    catalog: DataFrame,
    broadcasts: DataFrame,
    plan_nodes: DataFrame,
    polls: DataFrame,
    time_zone: str = DEFAULT_TIME_ZONE,
    fill: bool = True,
) -> DataFrame:
    """Build the resource profile of each in-flight query at each successful poll. Nulls are kept if `fill` is false."""
    with_steps = join_steps(polled_queries(queue_state, polls), query_steps, catalog)
    profile = join_broadcasts(
        with_steps, broadcast_events(broadcasts, plan_nodes), polls
    ).select(
        *POLLED_QUERY_KEY,
        "state",
        "queue",
        to_local_time(F.col("wlm_start_time"), time_zone).alias("starttime"),
        "slot_count",
        "username",
        "inner_bcast_count",
        "bcast_rows",
        scale_units(F.col("exec_time"), MICROS_PER_SECOND).alias("exec_time"),
        scale_units(F.col("queue_time"), MICROS_PER_SECOND).alias("queue_time"),
        "workmem",
        "num_diskhits",
    )
    return fill_query_nulls(profile) if fill else profile


def sort_query_profile(profile: DataFrame) -> DataFrame:
    """Sort the rows within each poll by query, state and queue."""
    return profile.repartition(*POLL_KEY).sortWithinPartitions(
        *POLLED_QUERY_KEY, "state", "queue"
    )


def query_series(
    queue_state: DataFrame, query_steps: DataFrame, polls: DataFrame
) -> DataFrame:
    """Build a metric DataFrame with two series per in-flight query: memory (where known) and disk hits."""
    queries = distinct_query_polls(queue_state, polls)
    measures = {"workmem": "workmem", "num_diskhits": "num_diskhits"}
    # Here the query id is part of the metric name, and the measure is the metric key.
    return to_metric_frame(
        join_steps(queries, query_steps), F.col("query_id"), measures
    ).select(
        *POLL_KEY,
        F.concat_ws(".", F.lit(QUERY_METRIC), "metric_key").alias("metric"),
        F.col("metric").alias("metric_key"),
        "value",
    )


def _with_scanned_tables(
    running_queries: DataFrame, scan_stats: DataFrame, n_rows: int
) -> DataFrame:
    """Return one row per polled query and table it has started scanning. `n_rows` is the row count of both inputs."""
    # Include the hour in the join key to spread a long-running query's polls across tasks.
    hour_key = [*QUERY_KEY, "hour"]
    query_polls = running_queries.withColumn(
        "hour", period_index(F.col("snapshot_ts"), HOUR)
    )
    query_hours = repartition_by_row_count(
        query_polls.select(*hour_key), QUERY_KEY, n_rows
    ).distinct()
    first_scans = (
        repartition_by_row_count(scan_stats, QUERY_KEY, n_rows)
        .groupBy(*QUERY_KEY, "tablename")
        .agg(F.min("mark_ts").alias("begun_ts"))
    )
    return (
        repartition_by_row_count(query_polls, hour_key, n_rows)
        .join(
            repartition_by_row_count(
                query_hours.join(first_scans, QUERY_KEY), hour_key, n_rows
            ),
            hour_key,
        )
        .where(F.col("begun_ts") <= F.col("snapshot_ts"))
        .drop("hour", "begun_ts")
    )


def join_running_scans(queries: DataFrame, scans: DataFrame) -> DataFrame:
    """Return cumulative scan statistics per poll, running query and table it has started scanning.

    Each scan is assigned to its own query's next poll, so even one minute of a busy cluster is spread across tasks.
    """
    query_table_key = [*QUERY_KEY, "tablename"]
    running_queries = checkpoint(queries.where(F.col("state") == RUNNING))
    n_running = running_queries.count()
    poll_times = running_queries.select(
        *QUERY_KEY, F.col("snapshot_ts").alias("mark_ts")
    )
    table_scans = scans.where(F.col("perm_table_name").isNotNull())
    distinct_scans = deduplicate_scans(
        table_scans, "starttime", "row_count", "seconds", "is_ranged"
    )
    scan_stats = checkpoint(
        snap_to_marks(
            distinct_scans,
            "starttime",
            poll_times,
            MINUTE,
            QUERY_KEY,
            scans.count() + n_running,
        )
        .groupBy(*query_table_key, "mark_block", "mark_ts")
        .agg(
            F.count("*").alias("n_scans"),
            F.count_if("is_ranged").alias("n_ranged"),
            F.count("row_count").alias("n_counted"),
            F.sum(F.col("row_count").cast("double")).alias("total_rows"),
            F.count("seconds").alias("n_finished"),
            F.sum("seconds").alias("total_seconds"),
        )
        .drop("mark_block")
    )
    query_tables = _with_scanned_tables(
        running_queries, scan_stats, n_running + scan_stats.count()
    )
    return totals_as_of(query_tables, "snapshot_ts", scan_stats, query_table_key)


def query_scan_profile(
    scans: DataFrame,
    queue_state: DataFrame,
    polls: DataFrame,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Compute scan efficiency per running query and table as of each poll. `avg_time` excludes unfinished scans."""
    # Selecting one row per polled query requires a sort. Repartition first so it doesn't buffer a whole input split.
    partitioned_state = repartition_by_row_count(
        queue_state, POLLED_QUERY_KEY, queue_state.count()
    )
    return join_running_scans(polled_queries(partitioned_state, polls), scans).select(
        *POLLED_QUERY_KEY,
        "queue",
        "tablename",
        to_local_time(F.col("wlm_start_time"), time_zone).alias("query_start_time"),
        (F.col("n_ranged") * 100.0 / F.col("n_scans")).alias("range_scan_pct"),
        F.try_divide("total_rows", "n_counted").alias("rows_scan"),
        F.try_divide("total_seconds", "n_finished").alias("avg_time"),
    )


def sort_scan_profile(profile: DataFrame) -> DataFrame:
    """Sort the rows within each poll by query and table. The partition count scales with row count to limit task size."""
    checkpointed = checkpoint(profile)
    # Spark keeps only the last of two consecutive repartitions, so the first one only takes effect for small reports.
    by_poll = repartition_by_row_count(
        checkpointed.repartition(*POLL_KEY), POLL_KEY, checkpointed.count()
    )
    return by_poll.sortWithinPartitions(*POLLED_QUERY_KEY, "tablename")
