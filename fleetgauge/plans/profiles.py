"""Jobs that profile individual queries, analyze their plans and identify the most expensive ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import reports
from fleetgauge.functions.times import DEFAULT_TIME_ZONE
from fleetgauge.operators import (
    plan_trees,
    profiles,
    queues,
    regressions,
    slowdowns,
    statements,
    users,
    workload,
)
from fleetgauge.plans.defaults import REGRESSION_CUTOFF
from fleetgauge.primitives.joins import KeyFilter
from fleetgauge.schemas import QUERY_KEY
from fleetgauge.session import checkpoint
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import open_output


def query_profile(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Write the user, queue, timings, memory, spills and broadcasts of each in-flight query at each successful poll."""
    profile = reports.query_profile(Telemetry.open(spark, source), time_zone)
    return open_output(spark, output, "reports").save(
        "query_profile", profiles.sort_query_profile(profile)
    )


def query_scan_profile(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Write the range scan percentage, mean rows and mean seconds per running query, table and successful poll."""
    profile = reports.query_scan_profile(Telemetry.open(spark, source), time_zone)
    return open_output(spark, output, "reports").save(
        "query_scan_profile", profiles.sort_scan_profile(profile)
    )


def compute_query_broadcast_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare planned and actual broadcasts for each logged query."""
    telemetry = Telemetry.open(spark, source)
    return profiles.query_broadcast_totals(telemetry.broadcasts, telemetry.plan_nodes)


def heaviest_queries(spark: SparkSession, source: str, *, k: int = 10) -> DataFrame:
    """Rank each cluster's top `k` queries by runtime, queue time, memory, spills and broadcasts to guide tuning."""
    telemetry = Telemetry.open(spark, source)
    return workload.heaviest_queries(
        reports.query_history(telemetry.without("plan_nodes")), telemetry.scans, k=k
    )


def query_cpu_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Compute CPU utilization during each query's execution to distinguish slow queries from busy clusters."""
    telemetry = Telemetry.open(spark, source)
    return workload.query_cpu_exposure(
        telemetry.queue_state, telemetry.node_samples, telemetry.polls
    )


def compute_plan_tree_depth(spark: SparkSession, source: str) -> DataFrame:
    """Compute the root, depth and ancestor broadcast joins of each plan node."""
    return plan_trees.plan_tree_depth(Telemetry.open(spark, source).plan_nodes)


def broadcast_source_tables(spark: SparkSession, source: str) -> DataFrame:
    """Find tables that are broadcast in query plans and may need a different distribution style."""
    return plan_trees.broadcast_source_tables(Telemetry.open(spark, source).plan_nodes)


def plan_estimate_errors(spark: SparkSession, source: str) -> DataFrame:
    """Measure the planner's cardinality estimation error per table, since poor estimates cause inefficient joins."""
    telemetry = Telemetry.open(spark, source)
    return workload.plan_estimate_errors(telemetry.plan_nodes, telemetry.scans)


def find_recurring_statements(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate runs of statements that differ only in literals to find cheap queries with a high cumulative cost."""
    telemetry = Telemetry.open(spark, source)
    return users.recurring_statements(telemetry.recent_queries, telemetry.polls)


def statement_query_log(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    reach: int = statements.MATCH_TOLERANCE_SECONDS
) -> DataFrame:
    """Write a log of each statement's user and text, with its query's resource usage where a match is found."""
    telemetry = Telemetry.open(spark, source)
    recent_queries = telemetry.recent_queries
    polls = telemetry.polls
    history = checkpoint(reports.query_history(telemetry.without("plan_nodes")))
    latest_statements = statements.latest_statements(recent_queries, polls)
    links = checkpoint(
        statements.link_statements(
            latest_statements,
            recent_queries,
            telemetry.queue_state,
            history,
            polls,
            reach,
        )
    )
    scans = telemetry.query_log("scans", KeyFilter(links.select(*QUERY_KEY).dropna()))
    statement_log = statements.statement_query_log(
        latest_statements, links, history, scans
    )
    return open_output(spark, output, "reports").save(
        "statement_query_log", statement_log
    )


def plan_regressions(
    spark: SparkSession, source: str, *, cutoff: datetime | str = REGRESSION_CUTOFF
) -> DataFrame:
    """Detect performance regressions by comparing each recurring plan's queries before and after `cutoff`."""
    telemetry = Telemetry.open(spark, source)
    return regressions.plan_regressions(telemetry.plan_nodes, telemetry.scans, cutoff)


def find_slow_periods(spark: SparkSession, source: str) -> DataFrame:
    """Find consecutive polls where a cluster had an unusually high number of queries waiting or spilling to disk."""
    telemetry = Telemetry.open(spark, source)
    queries = profiles.join_steps(
        queues.polled_queries(telemetry.queue_state, telemetry.polls),
        telemetry.query_steps,
    )
    return slowdowns.detect_slow_periods(queries, telemetry.polls)


def slowdown_causes(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Find each cluster's slow periods and rank queries, users, tables and nodes by their increase in load."""
    telemetry = Telemetry.open(spark, source)
    profile = checkpoint(reports.query_profile(telemetry))
    return slowdowns.slowdown_causes(
        profile,
        telemetry.scans,
        telemetry.catalog_objects,
        telemetry.node_samples,
        telemetry.polls,
        k,
    )
