"""Merge rules for the query, scan and table histories.

Each rule reduces its input to one row per key, regardless of row order. The same aggregation therefore handles
incremental loads, backfills and late-arriving polls, and supports partial aggregation before the shuffle.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.times import HORIZONS
from fleetgauge.operators.polls import polls_with_snapshots
from fleetgauge.operators.profiles import UNKNOWN_USER
from fleetgauge.operators.tables import table_health
from fleetgauge.primitives.joins import KeyFilter, salted_join, union_by_name
from fleetgauge.schemas import (
    CLUSTER,
    DOUBLE,
    INT,
    LONG,
    QUERY_KEY,
    TEXT,
    TIMESTAMP,
    schema_of,
)

TableMergeMode = Literal["upsert", "insert_only"]

# The state of a query that has left the queues.
DONE = "Done"

LAST_MODIFIED_COLUMN = "last_modified_on"

SCAN_HISTORY_KEY = [*QUERY_KEY, "queue", "tablename"]
TABLE_HISTORY_KEY = [CLUSTER, "schemaname", "tablename"]

QUERY_HISTORY_SCHEMA = schema_of(
    cluster_name=TEXT,
    query_id=LONG,
    state=TEXT,
    queue=INT,
    starttime=TIMESTAMP,
    slot_count=INT,
    username=TEXT,
    inner_bcast_count=LONG,
    bcast_rows=LONG,
    exec_time=DOUBLE,
    queue_time=DOUBLE,
    workmem=DOUBLE,
    num_diskhits=LONG,
    last_modified_on=TIMESTAMP,
)

SCAN_HISTORY_SCHEMA = schema_of(
    cluster_name=TEXT,
    query_id=LONG,
    queue=INT,
    tablename=TEXT,
    query_start_time=TIMESTAMP,
    range_scan_pct=DOUBLE,
    rows_scan=DOUBLE,
    avg_time=DOUBLE,
    last_modified_on=TIMESTAMP,
)

TABLE_HISTORY_SCHEMA = schema_of(
    cluster_name=TEXT,
    schemaname=TEXT,
    tablename=TEXT,
    pct_mem_used=DOUBLE,
    unsorted_rows=DOUBLE,
    statistics=DOUBLE,
    is_encoded=TEXT,
    diststyle=TEXT,
    sortkey1=TEXT,
    skew_sortkey1=DOUBLE,
    skew_rows=DOUBLE,
    **{
        f"{horizon.name}_{measure}": data_type
        for horizon in HORIZONS
        for measure, data_type in (
            ("num_scan", LONG),
            ("row_scan", DOUBLE),
            ("avg_time", DOUBLE),
        )
    },
    last_modified_on=TIMESTAMP,
)


def to_history_rows(
    report: DataFrame, schema: StructType, time_col: str = "snapshot_ts"
) -> DataFrame:
    """Cast a report to a history schema, using `time_col` as the last-modified timestamp."""
    timestamped = report.withColumn(LAST_MODIFIED_COLUMN, F.col(time_col))
    return timestamped.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )


def _struct_excluding(df: DataFrame, *excluded: str) -> Column:
    return F.struct(*(column for column in df.columns if column not in excluded))


def query_history_rows(profile: DataFrame) -> DataFrame:
    """Convert query profiles to history rows. `username_ts` stops late-arriving polls from overwriting a known user."""
    username_ts = F.when(F.col("username") != UNKNOWN_USER, F.col(LAST_MODIFIED_COLUMN))
    return to_history_rows(profile, QUERY_HISTORY_SCHEMA).withColumn(
        "username_ts", username_ts
    )


def merge_query_history(*histories: DataFrame) -> DataFrame:
    """Return one row per query with its latest values, latest known user and total disk hits across polls.

    Unlike the other merges, this one is not idempotent: disk hits are summed, so each poll must be merged only once.
    """
    combined = union_by_name(histories)
    merged = combined.groupBy(*QUERY_KEY).agg(
        F.max_by(
            _struct_excluding(
                combined, *QUERY_KEY, "username", "username_ts", "num_diskhits"
            ),
            LAST_MODIFIED_COLUMN,
        ).alias("latest"),
        F.coalesce(F.max_by("username", "username_ts"), F.lit(UNKNOWN_USER)).alias(
            "username"
        ),
        F.max("username_ts").alias("username_ts"),
        F.sum("num_diskhits").alias("num_diskhits"),
    )
    return merged.select("*", "latest.*").select(*combined.columns)


def with_outdated_flag(
    df: DataFrame, poll_times: DataFrame, time_col: str = LAST_MODIFIED_COLUMN
) -> DataFrame:
    """Add `is_outdated`, which is true if `poll_times` has a poll for the same cluster later than `time_col`."""
    latest_polls = poll_times.groupBy(CLUSTER).agg(
        F.max("snapshot_ts").alias("latest_poll_ts")
    )
    is_outdated = (F.col(time_col) < F.col("latest_poll_ts")).eqNullSafe(True)
    return salted_join(df, latest_polls, [CLUSTER], "left").select(
        *df.columns, is_outdated.alias("is_outdated")
    )


def close_finished_queries(history: DataFrame, poll_times: DataFrame) -> DataFrame:
    """Mark a query as done if `poll_times` (successful polls) has a later poll for its cluster, even an empty one."""
    state = F.when(F.col("is_outdated"), DONE).otherwise(F.col("state"))
    return (
        with_outdated_flag(history, poll_times)
        .withColumn("state", state)
        .select(*history.columns)
    )


def query_history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the queries that a merge inserted, updated or closed, with their previous state and disk hits."""
    affected = KeyFilter(after.select(*QUERY_KEY)).keep(before)
    previous = affected.select(
        *QUERY_KEY,
        *(
            F.col(name).alias(f"old_{name}")
            for name in ("state", "num_diskhits", LAST_MODIFIED_COLUMN)
        ),
    )
    change_type = (
        F.when(F.col(f"old_{LAST_MODIFIED_COLUMN}").isNull(), "insert")
        .when(
            F.col(LAST_MODIFIED_COLUMN) > F.col(f"old_{LAST_MODIFIED_COLUMN}"), "update"
        )
        .when(F.col("state") != F.col("old_state"), "close")
    )
    return (
        after.join(previous, QUERY_KEY, "left")
        .withColumn("change", change_type)
        .where(F.col("change").isNotNull())
        .select(
            *QUERY_KEY,
            "change",
            "old_state",
            "old_num_diskhits",
            "state",
            "username",
            "num_diskhits",
            LAST_MODIFIED_COLUMN,
        )
    )


def scan_history_rows(scan_profile: DataFrame) -> DataFrame:
    """Convert scan profiles to history rows. `first_seen_ts` lets merges take the start time from the earliest poll."""
    return to_history_rows(scan_profile, SCAN_HISTORY_SCHEMA).withColumn(
        "first_seen_ts", F.col(LAST_MODIFIED_COLUMN)
    )


def merge_scan_history(*histories: DataFrame) -> DataFrame:
    """Return one row per query, queue and table, with the latest poll's measures and the earliest poll's start time."""
    combined = union_by_name(histories)
    merged = combined.groupBy(*SCAN_HISTORY_KEY).agg(
        *(
            F.max_by(measure, LAST_MODIFIED_COLUMN).alias(measure)
            for measure in ("range_scan_pct", "rows_scan", "avg_time")
        ),
        F.min_by("query_start_time", "first_seen_ts").alias("query_start_time"),
        F.min("first_seen_ts").alias("first_seen_ts"),
        F.max(LAST_MODIFIED_COLUMN).alias(LAST_MODIFIED_COLUMN),
    )
    return merged.select(*combined.columns)


def _deduplicate_tables(
    df: DataFrame, mode: TableMergeMode, order_by: Column
) -> DataFrame:
    agg_func = {"upsert": F.max_by, "insert_only": F.min_by}[mode]
    deduplicated = df.groupBy(*TABLE_HISTORY_KEY).agg(
        agg_func(_struct_excluding(df, *TABLE_HISTORY_KEY), order_by).alias("chosen")
    )
    return deduplicated.select("*", "chosen.*").select(*df.columns)


def merge_table_history(
    *histories: DataFrame, mode: TableMergeMode = "upsert"
) -> DataFrame:
    """Keep the latest row per cluster, schema and table name, or the earliest in 'insert_only' mode."""
    return _deduplicate_tables(
        union_by_name(histories), mode, F.col(LAST_MODIFIED_COLUMN)
    )


def select_history_listings(
    table_info: DataFrame, polls: DataFrame, mode: TableMergeMode = "upsert"
) -> DataFrame:
    """Return each table's health from the snapshot that the history retains, breaking ties by highest table id.

    Deduplicating first means that horizon metrics are computed once per table rather than once per snapshot.
    """
    tie_break = F.col("table_id") if mode == "upsert" else -F.col("table_id")
    return _deduplicate_tables(
        table_health(table_info, polls_with_snapshots(polls, table_info)),
        mode,
        F.struct("as_of", tie_break),
    )
