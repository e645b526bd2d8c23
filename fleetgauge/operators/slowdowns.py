"""Detect slow periods per cluster and rank the queries, users, tables and nodes most likely to have caused them.

A query is delayed while it is queued or spilling to disk. A slow period is a run of consecutive polls with unusually
many delayed queries. A contributor (`suspect`) is any entity that put more load on the cluster during that period
than during normal polls, i.e. those outside any slow period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.hardware import LOAD_METRICS, is_compute_node
from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.text import RUNNING, WAITING
from fleetgauge.functions.times import HOUR, MINUTE, period_index
from fleetgauge.operators.catalog import select_catalog_objects
from fleetgauge.operators.nodes import filter_valid_samples
from fleetgauge.operators.polls import (
    MAX_POLL_GAP,
    join_polls,
    ok_polls,
    to_poll_intervals,
)
from fleetgauge.operators.scans import deduplicate_scans
from fleetgauge.primitives.intervals import snap_to_marks
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.primitives.ordering import (
    merge_runs,
    with_row_number_by_time,
    get_top_k_per_group,
)
from fleetgauge.schemas import CLUSTER, POLL_KEY, QUERY_KEY, TABLE_NAME_KEY
from fleetgauge.session import checkpoint

# Maps each resource that running queries compete for to the profile column that measures it.
QUERY_RESOURCES = {
    "slots": "slot_count",
    "memory": "workmem",
    "spills": "num_diskhits",
    "broadcasts": "bcast_rows",
    "broadcast_joins": "inner_bcast_count",
}

# Baseline window size in preceding successful polls (about half a day), and the minimum needed to evaluate a poll.
BASELINE_POLLS = 720
MIN_BASELINE_POLLS = 5

# A poll is slow if its delayed query count is at least baseline + max(MIN_INCREASE, NOISE_MULTIPLIER * noise).
MIN_INCREASE = 3
NOISE_MULTIPLIER = 4

# A null `period_start` represents all of a cluster's normal polls.
PERIOD_KEY = [CLUSTER, "period_start"]

# Identifies a query within one slow period or the normal polls. Joins use `stay` because `period_start` can be null.
_QUERY_SESSION_KEY = [*QUERY_KEY, "stay"]


def _with_baseline(delayed_counts: DataFrame) -> DataFrame:
    """Add the baseline count (`usual`) and typical poll-to-poll change (`step`), computed from preceding polls.

    These are the lower quartile and the median respectively, so congestion only becomes the baseline once it fills
    three quarters of the window. Each window partition holds one block of a cluster's polls, plus the previous block
    as lookback.
    """
    position = F.col("position")
    block_index = F.floor(position / (BASELINE_POLLS + 1))
    block_window = Window.partitionBy(CLUSTER, "block").orderBy(position)
    baseline_window = block_window.rowsBetween(-BASELINE_POLLS, -1)
    return (
        with_row_number_by_time(delayed_counts, [CLUSTER], "snapshot_ts", "position")
        .withColumn("block", F.explode(F.array(block_index, block_index + 1)))
        .withColumn(
            "change",
            F.abs(F.col("peak_held_up") - F.lag("peak_held_up").over(block_window)),
        )
        .withColumn("usual", F.percentile("peak_held_up", 0.25).over(baseline_window))
        .withColumn("step", F.percentile("change", 0.5).over(baseline_window))
        .where((F.col("block") == block_index) & (position >= MIN_BASELINE_POLLS))
        .select(*delayed_counts.columns, "usual", "step")
    )


def detect_slow_periods(
    profile: DataFrame,
    polls: DataFrame,
    min_increase: int = MIN_INCREASE,
    min_polls: int = 2,
) -> DataFrame:
    """Find runs of at least `min_polls` polls whose delayed query count is well above the rolling baseline.

    Noise is the median absolute poll-to-poll change, floored at Poisson noise (the square root of the baseline count).
    """
    is_delayed = (F.col("state") == WAITING) | (F.col("num_diskhits") > 0)
    per_poll = profile.groupBy(*POLL_KEY).agg(
        F.count_if(is_delayed).alias("peak_held_up")
    )
    delayed_counts = checkpoint(
        ok_polls(polls).join(per_poll, POLL_KEY, "left").fillna(0)
    )
    margin = F.greatest(
        F.lit(min_increase), NOISE_MULTIPLIER * F.greatest("step", F.sqrt("usual"))
    )
    slow_polls = _with_baseline(delayed_counts).where(
        F.col("peak_held_up") >= F.col("usual") + margin
    )
    intervals = to_poll_intervals(slow_polls, ok_polls(polls), MAX_POLL_GAP)
    return (
        merge_runs(
            intervals, [CLUSTER], measures={"n_polls": F.sum, "peak_held_up": F.max}
        )
        .where(F.col("n_polls") >= min_polls)
        .withColumnsRenamed({"first_ts": "period_start", "last_ts": "period_end"})
        .select(*PERIOD_KEY, "period_end", "n_polls", "peak_held_up")
    )


def _weighted_polls(polls: DataFrame, periods: DataFrame) -> DataFrame:
    """Return successful polls with their `minute`, period, and a `weight` that turns period sums into per-poll means."""
    poll_ts = F.col("snapshot_ts")
    start = F.col("period_start")
    end = F.col("period_end")
    bucketed = ok_polls(polls).withColumn("minute", period_index(poll_ts, MINUTE))
    minutes = F.explode(
        F.sequence(period_index(start, MINUTE), period_index(end, MINUTE))
    )
    slow = bucketed.join(
        periods.withColumn("minute", minutes), [CLUSTER, "minute"]
    ).where(poll_ts.between(start, end))
    normal = bucketed.join(slow, POLL_KEY, "left_anti")
    normal_with_counts = salted_join(
        normal, normal.groupBy(CLUSTER).agg(F.count("*").alias("n_polls")), [CLUSTER]
    )
    return union_by_name([slow, normal_with_counts]).select(
        *POLL_KEY, "minute", start, (1 / F.col("n_polls")).alias("weight")
    )


def _query_loads(profile: DataFrame, weighted_polls: DataFrame) -> DataFrame:
    """Compute `load` per period, query and resource, normalized so that an average poll's loads sum to 1."""
    id_columns = [*POLL_KEY, "query_id", "username"]
    usage = (
        profile.where(F.col("state") == RUNNING)
        .select(
            *id_columns,
            *(
                F.col(column).cast("double").alias(name)
                for name, column in QUERY_RESOURCES.items()
            )
        )
        .unpivot(id_columns, None, "resource", "amount")
        .where(F.col("amount") > 0)
    )
    scales = (
        usage.groupBy(CLUSTER, "resource")
        .agg(F.sum("amount").alias("total"))
        .join(weighted_polls.groupBy(CLUSTER).count(), CLUSTER)
        .select(
            CLUSTER,
            "resource",
            (F.col("total") / F.col("count") * len(QUERY_RESOURCES)).alias("scale"),
        )
    )
    mean_usage = (
        join_polls(usage, weighted_polls)
        .groupBy(*PERIOD_KEY, "query_id", "username", "resource")
        .agg(F.sum(F.col("amount") * F.col("weight")).alias("amount"))
    )
    return salted_join(mean_usage, scales, [CLUSTER, "resource"]).withColumn(
        "load", F.col("amount") / F.col("scale")
    )


def _table_shares(
    query_loads: DataFrame, periods: DataFrame, scans: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each table's `share` of the catalog-table rows a query read in scans started by the period's end."""
    tables = select_catalog_objects(catalog, "table", "table_id", "tablename").select(
        *TABLE_NAME_KEY
    )
    period_ends = periods.select(*PERIOD_KEY, "period_end")
    nonempty_scans = deduplicate_scans(
        scans.where(F.col("row_count") > 0), "row_count", "starttime"
    )
    bucket_totals = (
        snap_to_marks(
            nonempty_scans,
            "starttime",
            period_ends.select(CLUSTER, F.col("period_end").alias("mark_ts")),
            HOUR,
        )
        .groupBy(*QUERY_KEY, "tablename", "mark_ts")
        .agg(F.sum(F.col("row_count").cast("double")).alias("n_rows"))
    )
    sessions = (
        query_loads.select(*PERIOD_KEY, "query_id", "stay")
        .distinct()
        .join(period_ends, PERIOD_KEY, "left")
    )
    rows_read = checkpoint(
        salted_join(
            salted_join(bucket_totals, tables, TABLE_NAME_KEY, "left_semi"),
            sessions,
            QUERY_KEY,
            ways=LIGHT_SALT_WAYS,
        )
        .where(F.col("period_end").isNull() | (F.col("mark_ts") <= F.col("period_end")))
        .groupBy(*_QUERY_SESSION_KEY, "tablename")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    totals = rows_read.groupBy(*_QUERY_SESSION_KEY).agg(F.sum("n_rows").alias("total"))
    share = (F.col("n_rows") / F.col("total")).alias("share")
    return salted_join(
        rows_read, totals, _QUERY_SESSION_KEY, ways=LIGHT_SALT_WAYS
    ).select(*_QUERY_SESSION_KEY, "tablename", share)


def _node_loads(node_samples: DataFrame, weighted_polls: DataFrame) -> DataFrame:
    """Compute `load` per period, compute node and metric, normalized so that an average node's loads sum to 1."""
    load_samples = node_samples.where(
        F.col("metric").isin(*LOAD_METRICS) & is_compute_node(F.col("node"))
    )
    samples = filter_valid_samples(
        load_samples.where(F.col("value") >= 0)
    ).withColumnRenamed("metric", "resource")
    scales = samples.groupBy(CLUSTER, "resource").agg(
        (F.avg("value") * len(LOAD_METRICS)).alias("scale")
    )
    mean_usage = (
        samples.withColumn("minute", period_index(F.col("sample_ts"), MINUTE))
        .join(weighted_polls, [CLUSTER, "minute"])
        .groupBy(*PERIOD_KEY, "node", "resource")
        .agg(F.avg("value").alias("amount"))
    )
    return salted_join(mean_usage, scales, [CLUSTER, "resource"]).withColumn(
        "load", F.try_divide("amount", "scale")
    )


def _rank_contributors(loads: DataFrame, k: int) -> DataFrame:
    """Return the top `k` contributors per period and kind, ranked by excess load relative to normal polls."""
    contributor_key = [CLUSTER, "kind", "suspect"]
    totals = checkpoint(
        loads.groupBy(*contributor_key, "period_start", "resource").agg(
            F.sum("load").alias("load")
        )
    )
    is_normal = F.col("period_start").isNull()
    normal_loads = totals.where(is_normal).select(
        *contributor_key, "resource", F.col("load").alias("usual_load")
    )
    # Round loads so that floating-point summation order across tasks cannot reorder tied contributors.
    load_increase = F.round(F.col("load") - zero_if_null("usual_load"), 9)
    scored = (
        totals.where(~is_normal)
        .join(normal_loads, [*contributor_key, "resource"], "left")
        .groupBy(*contributor_key, "period_start")
        .agg(
            F.max_by("resource", F.struct(load_increase, "resource")).alias(
                "main_resource"
            ),
            F.round(F.sum("load"), 6).alias("load"),
            F.round(zero_if_null(F.sum("usual_load")), 6).alias("usual_load"),
        )
        .withColumn("excess_load", F.round(F.col("load") - F.col("usual_load"), 6))
        .where(F.col("excess_load") > 0)
    )
    return get_top_k_per_group(
        scored, [*PERIOD_KEY, "kind"], [F.desc("excess_load"), F.asc("suspect")], k
    )


def slowdown_causes(
    profile: DataFrame,
    scans: DataFrame,
    catalog: DataFrame,
    node_samples: DataFrame,
    polls: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` contributors by excess load per slow period and `kind` ('query', 'user', 'table', 'node').

    A query's load is attributed to its user, and split across the tables it reads in proportion to the rows of scans
    started by the period's end. `main_resource` is the resource with the largest load increase, which may be the
    broadcast joins in the contributor's plans. A period with no contributors yields one row with null contributor
    columns.
    """
    periods = checkpoint(detect_slow_periods(profile, polls))
    weighted_polls = checkpoint(_weighted_polls(polls, periods))
    period_id = F.coalesce(F.col("period_start").cast("string"), F.lit("calm"))
    query_loads = checkpoint(
        _query_loads(profile, weighted_polls).withColumn("stay", period_id)
    )
    shares = salted_join(
        _table_shares(query_loads, periods, scans, catalog),
        query_loads,
        _QUERY_SESSION_KEY,
        ways=LIGHT_SALT_WAYS,
    )
    table_loads = shares.withColumn("load", F.col("load") * F.col("share"))
    loads_by_kind = {
        "query": (query_loads, "query_id"),
        "user": (query_loads, "username"),
        "table": (table_loads, "tablename"),
        "node": (_node_loads(node_samples, weighted_polls), "node"),
    }
    loads = union_by_name(
        df.select(
            *PERIOD_KEY,
            F.lit(kind).alias("kind"),
            F.col(id_column).cast("string").alias("suspect"),
            "resource",
            "load"
        )
        for kind, (df, id_column) in loads_by_kind.items()
    )
    ranking_columns = [
        "kind",
        "rank",
        "suspect",
        "main_resource",
        "load",
        "usual_load",
        "excess_load",
    ]
    return periods.join(_rank_contributors(loads, k), PERIOD_KEY, "left").select(
        *periods.columns, *ranking_columns
    )
