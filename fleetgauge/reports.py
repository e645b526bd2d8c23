"""Built-in report definitions that connect operators to their input telemetry tables.

Each accepts a full `Telemetry` or a `PollBatch`, so replays, incremental runs and streams share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions.text import RUNNING, in_state
from fleetgauge.functions.times import DEFAULT_TIME_ZONE, HORIZONS, MINUTE, Horizon
from fleetgauge.operators import (
    extensions,
    history,
    nodes,
    polls,
    profiles,
    queues,
    scans,
    storage,
    tables,
    users,
)
from fleetgauge.periods import Period
from fleetgauge.primitives.joins import KeyFilter
from fleetgauge.schemas import CLUSTER, POLL_KEY, QUERY_KEY, SCANS, TABLE_NAME_KEY
from fleetgauge.session import checkpoint
from fleetgauge.sources.telemetry import Telemetry


def user_activity(telemetry: Telemetry) -> DataFrame:
    """Return metrics for running statements per user."""
    return users.user_activity(telemetry.recent_queries, telemetry.polls)


def queue_metrics(telemetry: Telemetry) -> DataFrame:
    """Return query count and average time metrics per queue and state."""
    return queues.queue_metrics(telemetry.queue_state, telemetry.polls)


def query_series(telemetry: Telemetry) -> DataFrame:
    """Return memory and disk hit metrics per in-flight query."""
    return profiles.query_series(
        telemetry.queue_state, telemetry.query_steps, telemetry.polls
    )


def custom_metric(telemetry: Telemetry, metric: extensions.CustomMetric) -> DataFrame:
    """Return the metric DataFrame for a user-defined metric."""
    return extensions.custom_metric(metric, telemetry.table)


def compute_node_readings(telemetry: Telemetry) -> DataFrame:
    """Return average hardware readings per poll, node and metric, with null where samples arrived too late."""
    samples_df = telemetry.recent_log("node_samples", nodes.ALLOWED_LATENESS + MINUTE)
    return nodes.node_metric_average(samples_df, telemetry.polls)


def node_health(telemetry: Telemetry) -> DataFrame:
    """Return average hardware metrics per node."""
    return nodes.node_health(compute_node_readings(telemetry))


def missing_node_metrics(telemetry: Telemetry) -> DataFrame:
    """Return the node and metric pairs that have no data point at each poll."""
    return nodes.missing_node_metrics(
        nodes.node_metric_grid(telemetry.polls), compute_node_readings(telemetry)
    )


def _build_polled_query_filter(
    queue_state_df: DataFrame, telemetry: Telemetry
) -> KeyFilter:
    """Build a filter for queries seen by a successful poll, used to prune the logs before any shuffle."""
    return KeyFilter(
        polls.drop_failed_polls(
            queue_state_df.select(*POLL_KEY, "query_id"), telemetry.polls
        )[QUERY_KEY]
    )


def query_profile(
    telemetry: Telemetry, time_zone: str = DEFAULT_TIME_ZONE, fill: bool = True
) -> DataFrame:
    """Return the resource profile of each in-flight query."""
    in_flight_filter = _build_polled_query_filter(telemetry.queue_state, telemetry)
    return profiles.query_profile(
        telemetry.queue_state,
        telemetry.query_steps,
        telemetry.catalog_objects,
        telemetry.query_log("broadcasts", in_flight_filter),
        telemetry.query_log("plan_nodes", in_flight_filter),
        telemetry.polls,
        time_zone,
        fill,
    )


def query_scan_profile(
    telemetry: Telemetry, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Return scan efficiency per running query and table."""
    scans_df = telemetry.query_log(
        "scans",
        _build_polled_query_filter(
            telemetry.queue_state.where(in_state(RUNNING)), telemetry
        ),
    )
    return profiles.query_scan_profile(
        scans_df, telemetry.queue_state, telemetry.polls, time_zone
    )


def query_history(
    telemetry: Telemetry, time_zone: str = DEFAULT_TIME_ZONE
) -> DataFrame:
    """Compute the query history from all polls without storing it."""
    merged_df = history.merge_query_history(
        history.query_history_rows(query_profile(telemetry, time_zone))
    )
    history_df = history.close_finished_queries(merged_df, telemetry.polls.where("ok"))
    return history_df.select(*history.QUERY_HISTORY_SCHEMA.names)


def schema_disk_usage(telemetry: Telemetry) -> DataFrame:
    """Return each schema's size in megabytes and share of capacity, for polls that collected disk usage."""
    return storage.schema_disk_usage(
        telemetry.table_slices,
        telemetry.blocks,
        telemetry.catalog_objects,
        telemetry.polls,
    )


def forward_fill_disk_usage(telemetry: Telemetry) -> DataFrame:
    """Forward-fill the latest `schema_disk_usage` result to every poll."""
    filled_df = polls.carry_forward(
        telemetry.polls, checkpoint(schema_disk_usage(telemetry))
    )
    return filled_df.select(*POLL_KEY, "schema_name", "source_ts", "mbytes", "pct")


def disk_usage_metrics(telemetry: Telemetry) -> DataFrame:
    """Return metrics for each schema's share of disk capacity at every poll."""
    return storage.disk_usage_metrics(forward_fill_disk_usage(telemetry))


def compute_table_health(telemetry: Telemetry) -> DataFrame:
    """Return table health from each cluster's latest listing, checkpointed because downstream reports reuse it."""
    return checkpoint(tables.current_health(telemetry.table_info, telemetry.polls))


def read_scans_within_horizons(
    telemetry: Telemetry,
    refreshes_df: DataFrame,
    horizons: Sequence[Horizon] = HORIZONS,
) -> DataFrame:
    """Read the scans within the lookback horizons of each cluster's own refresh times (`as_of`)."""
    spans_df = checkpoint(scans.horizon_spans(refreshes_df, horizons))
    return scans.filter_within_spans(
        telemetry.load(SCANS, Period.of(spans_df, "first_ts", "last_ts")), spans_df
    )


def table_usage(
    telemetry: Telemetry, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return the health and trailing scan activity of each table in its cluster's latest listing."""
    health_df = compute_table_health(telemetry)
    return tables.join_table_scans(
        health_df, read_scans_within_horizons(telemetry, health_df, horizons), horizons
    )


def table_usage_at_each_listing(
    telemetry: Telemetry, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Return `table_usage` for every listing. Each scan is processed once, even when lookback windows overlap."""
    health_df = checkpoint(
        tables.table_health(telemetry.table_info, polls.ok_polls(telemetry.polls))
    )
    refreshes_df = health_df.select(CLUSTER, "as_of").distinct()
    scans_df = read_scans_within_horizons(telemetry, refreshes_df, horizons)
    usage_df = scans.rolling_table_usage(
        scans_df, refreshes_df, horizons, blank_names=True
    )
    measure_columns = [
        name for name in usage_df.columns if name not in health_df.columns
    ]
    return health_df.join(usage_df, [*TABLE_NAME_KEY, "as_of"], "left").select(
        *health_df.columns, *measure_columns
    )


def table_history(
    telemetry: Telemetry, mode: history.TableMergeMode = "upsert"
) -> DataFrame:
    """Compute the table history from all listings without storing it."""
    health_df = checkpoint(
        history.select_history_listings(telemetry.table_info, telemetry.polls, mode)
    )
    usage_df = tables.join_table_scans(
        health_df, read_scans_within_horizons(telemetry, health_df)
    )
    return history.to_history_rows(usage_df, history.TABLE_HISTORY_SCHEMA, "as_of")
