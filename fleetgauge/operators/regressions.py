"""Detect performance regressions in recurring query plans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.times import timestamp_literal, seconds_between
from fleetgauge.operators.scans import is_valid_timestamp
from fleetgauge.primitives.forests import compute_tree_digests
from fleetgauge.primitives.ordering import compute_exact_medians
from fleetgauge.schemas import CLUSTER, PLAN_NODES, QUERY_KEY, SCANS
from fleetgauge.session import checkpoint

# Marks the start of a plan node's cost estimates, which vary with the data even when the plan is unchanged.
COST_ESTIMATE_MARKER = " (cost="

_PLAN_KEY = [CLUSTER, "digest"]


def plan_digests(plan_nodes: DataFrame) -> DataFrame:
    """Compute a plan `digest` per query. Identical plans have the same digest.

    Only queries whose plan nodes form exactly one tree and all have text are included.
    """
    label = F.substring_index("plannode", COST_ESTIMATE_MARKER, 1).alias("label")
    nodes = PLAN_NODES.distinct(plan_nodes, F.col("parentid").alias("parent"), label)
    return compute_tree_digests(nodes.withColumnRenamed("nodeid", "node"), QUERY_KEY)


def query_scan_spans(scans: DataFrame) -> DataFrame:
    """Aggregate scans with valid times per query: first start (`started`), `seconds` to the last end, total `rows`."""
    start, end = F.col("starttime"), F.col("endtime")
    valid_scans = SCANS.distinct(
        scans.where(is_valid_timestamp("starttime") & (end >= start)),
        start,
        end,
        "row_count",
    )
    return valid_scans.groupBy(*QUERY_KEY).agg(
        F.min(start).alias("started"),
        seconds_between(F.min(start), F.max(end)).alias("seconds"),
        F.sum(zero_if_null("row_count").cast("decimal(20,0)"))
        .cast("double")
        .alias("rows"),
    )


def plan_regressions(
    plan_nodes: DataFrame, scans: DataFrame, cutoff: datetime | str
) -> DataFrame:
    """Compare each plan's median duration and row count at or after `cutoff` with those before it.

    A plan is identified by its lowest query ID and included only if it has queries in both periods. A `slowdown` above
    1 with an unchanged row count suggests a cluster or table maintenance issue; more rows suggest data growth.
    """
    period = F.when(F.col("started") < timestamp_literal(cutoff), "earlier").otherwise(
        "recent"
    )
    executions = checkpoint(
        plan_digests(plan_nodes)
        .join(query_scan_spans(scans), QUERY_KEY)
        .withColumn("era", period)
    )
    measures = ("seconds", "rows")
    periods = ("earlier", "recent")
    count_exprs = [
        F.count_if(F.col("era") == name).alias(f"n_{name}") for name in periods
    ]
    plans = executions.groupBy(*_PLAN_KEY).agg(
        F.min("query_id").alias("plan_query_id"), *count_exprs
    )

    unpivoted = executions.unpivot(
        [*_PLAN_KEY, "era", "query_id"], measures, "measure", "value"
    )
    labeled_values = unpivoted.select(
        *_PLAN_KEY,
        F.concat_ws("_", "measure", "era").alias("name"),
        "value",
        "query_id",
    )
    medians = compute_exact_medians(
        labeled_values, [*_PLAN_KEY, "name"], "value", "query_id"
    )
    pivot_columns = [f"{measure}_{name}" for measure in measures for name in periods]
    return (
        plans.where("n_earlier > 0 AND n_recent > 0")
        .join(
            medians.groupBy(*_PLAN_KEY).pivot("name", pivot_columns).max("value"),
            _PLAN_KEY,
        )
        .withColumn("slowdown", F.try_divide("seconds_recent", "seconds_earlier"))
        .drop("digest")
    )
