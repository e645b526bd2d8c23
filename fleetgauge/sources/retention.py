"""Expire old telemetry from the archive, retaining everything needed to report on the remaining polls.

A cluster's retention *boundary* is the cutoff, or earlier if its last disk or table snapshot predates the cutoff,
because later polls still report those snapshots. All rows from the boundary onward are retained, along with the
hardware samples and scans in those polls' lookback windows, all log rows of the queries they observed, and the catalog.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.times import DAY, MINUTE, timestamp_literal, seconds
from fleetgauge.operators.nodes import ALLOWED_LATENESS
from fleetgauge.operators.polls import polls_with_snapshots
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.schemas import (
    CLUSTER,
    LONG,
    NODE_SAMPLES,
    POLLS,
    QUERY_KEY,
    QUEUE_STATE,
    RELATIONS_BY_NAME,
    SCANS,
    TEXT,
    TIMESTAMP,
    Relation,
    schema_of,
)
from fleetgauge.session import checkpoint, map_concurrently, checkpoint_iteration
from fleetgauge.sources.telemetry import Telemetry, get_archive_table
from fleetgauge.store import Table

# Report lookback windows in seconds: one minute plus allowed lateness for samples, and the longest month for scans.
LOOKBACKS = {NODE_SAMPLES.name: ALLOWED_LATENESS + MINUTE, SCANS.name: 31 * DAY}


class RetentionPolicy:
    """Determines which rows to retain for a cutoff. Deleting expired rows does not change the result for the rest."""

    def __init__(self, telemetry: Telemetry, cutoff: datetime | str):
        self._cutoff = timestamp_literal(cutoff)
        polls = telemetry.polls.where(F.col("snapshot_ts") <= self._cutoff)
        latest_snapshots = union_by_name(
            polls_with_snapshots(polls, snapshots)
            .groupBy(CLUSTER)
            .agg(F.max("snapshot_ts").alias("boundary"))
            for snapshots in (telemetry.table_slices, telemetry.table_info)
        )
        self._boundaries = checkpoint_iteration(
            latest_snapshots.groupBy(CLUSTER).agg(F.min("boundary").alias("boundary"))
        )
        polled_queries = self.mark(
            telemetry.queue_state.select(*QUERY_KEY, "snapshot_ts"), QUEUE_STATE
        ).where("is_kept")
        self._queries = checkpoint_iteration(
            polled_queries.select(*QUERY_KEY, F.lit(True).alias("is_polled")).distinct()
        )

    def mark(self, df: DataFrame, relation: Relation) -> DataFrame:
        """Add the `is_kept` retention flag to a table that has a time column."""
        retain_from = F.coalesce("boundary", self._cutoff) - seconds(
            LOOKBACKS.get(relation.name, 0)
        )
        is_kept = F.col(relation.time_column) >= retain_from
        joined_df = salted_join(df, self._boundaries, [CLUSTER], "left")
        if relation.is_query_log:
            joined_df = salted_join(
                joined_df, self._queries, QUERY_KEY, "left", LIGHT_SALT_WAYS
            )
            is_kept |= F.col("is_polled").isNotNull()
        return joined_df.select(*df.columns, is_kept.alias("is_kept"))

    def mark_days(self, df: DataFrame, relation: Relation) -> DataFrame:
        """Return one timestamp for each day with retained rows (`is_kept`), and one for each day with expired rows.

        Within a cluster or query, the later rows are retained, so checking its daily min and max timestamps is enough.
        """
        time_col = relation.time_column
        group_keys = QUERY_KEY if relation.is_query_log else [CLUSTER]
        day = F.col(time_col).cast("date").alias("day")
        bounds_df = df.groupBy(*group_keys, day).agg(
            F.array(F.min(time_col), F.max(time_col)).alias("ends")
        )
        flagged_df = self.mark(
            bounds_df.select(*group_keys, F.explode("ends").alias(time_col)), relation
        )
        return checkpoint(
            flagged_df.groupBy(day, "is_kept").agg(F.min(time_col).alias(time_col))
        )


def get_expired_polls_table(polls: Table) -> Table:
    """Return the table of each cluster's expired poll count and last timestamp. Schedules still count these polls."""
    return polls.store.create_table(
        "expired", schema_of(cluster_name=TEXT, n_polls=LONG, last_ts=TIMESTAMP)
    )


def _record_expiry(expired_table: Table, polls: DataFrame) -> None:
    counts_df = POLLS.distinct(polls).select(
        CLUSTER, F.lit(1).alias("n_polls"), F.col("snapshot_ts").alias("last_ts")
    )
    by_cluster = union_by_name([expired_table.read(), counts_df]).groupBy(CLUSTER)
    expired_table.replace(
        by_cluster.agg(
            F.sum("n_polls").alias("n_polls"), F.max("last_ts").alias("last_ts")
        )
    )


def _summarize_retention(
    before_df: DataFrame, after_df: DataFrame, relation: Relation
) -> DataFrame:
    time_col = (
        F.col(relation.time_column)
        if relation.time_column
        else F.lit(None).cast("timestamp_ntz")
    )
    retained_df = after_df.groupBy(CLUSTER).agg(
        F.count("*").alias("n_kept"), F.min(time_col).alias("oldest_ts")
    )
    counts_df = (
        before_df.groupBy(CLUSTER)
        .count()
        .join(retained_df, CLUSTER, "left")
        .withColumn("n_kept", zero_if_null("n_kept"))
    )
    n_expired = (F.col("count") - F.col("n_kept")).alias("n_expired")
    return counts_df.select(
        F.lit(relation.name).alias("relation"),
        CLUSTER,
        "n_kept",
        n_expired,
        "oldest_ts",
    )


def expire_archive(
    spark: SparkSession, archive: str, cutoff: datetime | str
) -> DataFrame:
    """Rewrite daily partitions that contain expired rows, and count retained and expired rows per table and cluster.

    Each table is updated atomically, `polls` first, so a listed poll is never missing its rows and an interrupted run
    is safe to retry. Fully expired partitions are dropped without a rewrite. Files from old versions remain until
    their owner deletes the tables' `unused_folders`.
    """
    policy = RetentionPolicy(Telemetry.from_archive(spark, archive), cutoff)

    def expire_table(relation: Relation) -> DataFrame:
        table = get_archive_table(spark, archive, relation)
        before_df = table.read()
        if not relation.time_column or table.is_new:
            return _summarize_retention(before_df, before_df, relation)
        day_flags_df = policy.mark_days(before_df, relation)
        if affected_days := table.parts_of(day_flags_df.where("NOT is_kept")):
            partial_days = sorted(
                {*affected_days} & {*table.parts_of(day_flags_df.where("is_kept"))}
            )
            with table.store.transaction():
                table.rewrite(
                    affected_days,
                    policy.mark(table.read_parts(partial_days), relation).where(
                        "is_kept"
                    ),
                )
                if relation is POLLS:
                    flagged_df = policy.mark(before_df, relation)
                    _record_expiry(
                        get_expired_polls_table(table), flagged_df.where("NOT is_kept")
                    )
        return _summarize_retention(before_df, table.read(), relation)

    polls, *other_relations = RELATIONS_BY_NAME.values()
    return union_by_name(
        [expire_table(polls), *map_concurrently(spark, expire_table, other_relations)]
    )
