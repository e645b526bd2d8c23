"""Streaming jobs over query execution steps that detect spills to disk."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.text import is_set
from fleetgauge.functions.times import MINUTE, previous_microsecond, seconds
from fleetgauge.operators.history import with_outdated_flag
from fleetgauge.operators.polls import (
    KEPT,
    UNLISTED,
    drop_failed_polls,
    join_polls,
    with_poll_status,
)
from fleetgauge.periods import Period
from fleetgauge.primitives.intervals import snap_to_marks, compute_range_sums
from fleetgauge.primitives.joins import KeyFilter, union_by_name
from fleetgauge.query_tables import QueryTable
from fleetgauge.schemas import (
    BROADCASTS,
    CLUSTER,
    LONG,
    POLL_KEY,
    POLLED_QUERY_KEY,
    POLLS,
    QUERY_KEY,
    QUERY_STEPS,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from fleetgauge.session import checkpoint, create_empty_df
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.store import Store
from fleetgauge.streaming.runner import LiveResult, follow

# Lookback window, in seconds, for attributing a spill to the same query's broadcasts.
BROADCAST_WINDOW = 10 * MINUTE

_TOTALS_SCHEMA = schema_of(
    cluster_name=TEXT,
    query_id=LONG,
    num_diskhits=LONG,
    first_spill_ts=TIMESTAMP,
    last_seen_ts=TIMESTAMP,
)
_FLAGGED_SCHEMA = schema_of(
    cluster_name=TEXT,
    snapshot_ts=TIMESTAMP,
    query_id=LONG,
    num_diskhits=LONG,
    n_broadcasts=LONG,
    bcast_rows=LONG,
)


def _deduplicate_steps(steps: DataFrame) -> DataFrame:
    return QUERY_STEPS.distinct(steps, is_set("is_diskbased").alias("spilled"))


def _count_disk_hits_per_poll(distinct_steps: DataFrame) -> DataFrame:
    return distinct_steps.groupBy(*POLLED_QUERY_KEY).agg(
        F.count_if("spilled").alias("num_diskhits")
    )


def _merge_totals(hits_per_poll: DataFrame, *previous_totals: DataFrame) -> DataFrame:
    snapshot_ts = F.col("snapshot_ts")
    hits = F.col("num_diskhits")
    partials_df = hits_per_poll.select(
        *QUERY_KEY,
        hits,
        F.when(hits > 0, snapshot_ts).alias("first_spill_ts"),
        snapshot_ts.alias("last_seen_ts")
    )
    agg_funcs = {"num_diskhits": F.sum, "first_spill_ts": F.min, "last_seen_ts": F.max}
    return (
        union_by_name([partials_df, *previous_totals])
        .groupBy(*QUERY_KEY)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
    )


def accumulate_disk_hits(steps: DataFrame, polls: DataFrame) -> DataFrame:
    """Count each query's spilled steps across all successful polls, with its first spill and last poll timestamps."""
    return _merge_totals(
        drop_failed_polls(_count_disk_hits_per_poll(_deduplicate_steps(steps)), polls)
    )


class DiskHits:
    """Maintains total disk hits per query, the deduplicated steps, and the polls that have no status record yet."""

    def __init__(self, store: Store, telemetry: Telemetry):
        self.telemetry = telemetry
        steps = _deduplicate_steps(create_empty_df(store.spark, QUERY_STEPS.schema))
        self.steps = store.create_table(
            "counted_steps", steps.schema, by_day_of="snapshot_ts"
        )
        self.awaited = store.create_table(
            "unlisted_polls", steps.select(*POLL_KEY).schema
        )
        self.totals = QueryTable(
            store, "disk_hits", _TOTALS_SCHEMA, QUERY_KEY, "last_seen_ts"
        )

    def update(self, batch_df: DataFrame) -> None:
        new_steps = self.steps.append_unseen(
            _deduplicate_steps(batch_df), QUERY_STEPS.key
        )
        poll_keys = union_by_name(
            [
                new_steps.select(*POLL_KEY),
                self.awaited.read().withColumn("mark", F.lit(True)),
            ]
        )
        poll_keys = poll_keys.groupBy(*POLL_KEY).agg(
            (F.count("mark") > 0).alias("was_awaited")
        )
        polls = checkpoint(
            with_poll_status(
                poll_keys,
                self.telemetry.load(POLLS, Period.of(poll_keys, "snapshot_ts")),
            )
        )
        self.awaited.replace(polls.where(F.col("verdict") == UNLISTED))

        # Once a pending poll is confirmed, count all its stored steps. Steps of polls that stay pending are not reread.
        successful_polls = polls.where(F.col("verdict") == KEPT)
        known_polls = successful_polls.where("NOT was_awaited")
        resolved_polls = successful_polls.where("was_awaited")
        buffered_steps = self.steps.read(
            period=Period.of(resolved_polls, "snapshot_ts")
        )
        sources = ((new_steps, known_polls), (buffered_steps, resolved_polls))
        hits = checkpoint(
            union_by_name(
                join_polls(_count_disk_hits_per_poll(steps), source_polls, "left_semi")
                for steps, source_polls in sources
            )
        )
        self.totals.share_folders(successful_polls)
        totals = with_outdated_flag(
            _merge_totals(hits, self.totals.take(hits)), hits, "last_seen_ts"
        )
        self.totals.put(totals, is_open=~F.col("is_outdated"))

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_disk_hits(
    steps: DataFrame, telemetry: Telemetry, path: str, interval: str | None = None
) -> LiveResult:
    """Maintain a table of total disk hits per query, upserting the totals that each batch changes.

    Steps usually arrive before their poll's status record. They are then counted in the first batch that finds
    that record.
    """
    return follow([steps], path, lambda store: DiskHits(store, telemetry), interval)


def spill_and_broadcast_events(steps: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Union spilled steps (`is_spill`) and broadcasts (`row_count`) as events. Duplicates yield identical rows."""
    spill_events = steps.where(is_set("is_diskbased")).select(
        *QUERY_STEPS.key, F.lit(True).alias("is_spill")
    )
    broadcast_events = broadcasts.select(
        *BROADCASTS.key, "logged_at", "row_count", F.lit(False).alias("is_spill")
    )
    return union_by_name(
        [
            spill_events.withColumnRenamed("snapshot_ts", "event_ts"),
            broadcast_events.withColumnRenamed("logged_at", "event_ts"),
        ]
    )


def find_spills_after_broadcast(
    events: DataFrame, window: int = BROADCAST_WINDOW
) -> DataFrame:
    """Return the polls at which a query spilled and had broadcast rows in the preceding `window` seconds."""
    window_end = F.col("snapshot_ts")
    exclusive_start = previous_microsecond(window_end - seconds(window))
    spills = (
        events.where("is_spill")
        .groupBy(CLUSTER, F.col("event_ts").alias("snapshot_ts"), "query_id")
        .agg(F.count("*").alias("num_diskhits"))
    )
    boundaries = spills.select(
        CLUSTER, F.explode(F.array(exclusive_start, window_end)).alias("mark_ts")
    )
    broadcast_totals = (
        snap_to_marks(events.where(~F.col("is_spill")), "event_ts", boundaries)
        .groupBy(*QUERY_KEY, "mark_ts")
        .agg(F.count("*").alias("n_broadcasts"), F.sum("row_count").alias("bcast_rows"))
    )
    enriched_df = compute_range_sums(
        spills, {"recent": exclusive_start}, window_end, broadcast_totals, QUERY_KEY
    )
    return enriched_df.select(*spills.columns, "recent.*").where(
        F.col("n_broadcasts") > 0
    )


class FlaggedSpills:
    """Maintains the spills that followed a broadcast, and the deduplicated events used to detect them."""

    def __init__(
        self, store: Store, event_schema: StructType, window: int = BROADCAST_WINDOW
    ):
        self.window = window
        self.events = store.create_table("events", event_schema, by_day_of="event_ts")
        self.flagged = store.create_table(
            "flagged_spills", _FLAGGED_SCHEMA, by_day_of="snapshot_ts"
        )

    def update(self, batch_df: DataFrame) -> None:
        new_events = self.events.append_unseen(batch_df.distinct(), batch_df.columns)
        # An event can affect spills up to one window later, and recomputing those needs one window of lookback.
        affected_period = Period.of(new_events, "event_ts").widened(after=self.window)
        candidate_events = KeyFilter(new_events.select(*QUERY_KEY)).keep(
            self.events.read(period=affected_period.widened(self.window))
        )
        matched_df = checkpoint(
            affected_period.keep(
                find_spills_after_broadcast(candidate_events, self.window),
                "snapshot_ts",
            )
        )
        self.flagged.revise(
            affected_period,
            lambda existing_df: union_by_name(
                [
                    existing_df.join(matched_df, POLLED_QUERY_KEY, "left_anti"),
                    matched_df,
                ]
            ),
        )

    def read(self) -> DataFrame:
        return self.flagged.read()


def stream_spills_after_broadcast(
    steps: DataFrame,
    broadcasts: DataFrame,
    path: str,
    interval: str | None = None,
    window: int = BROADCAST_WINDOW,
) -> LiveResult:
    """Maintain a table of spills that followed a broadcast, regardless of which stream's event arrives first.

    A stream-stream join would pair every spilled step with every broadcast of the same query. Instead, events from
    both streams are stored, and each batch recomputes matches only for its own queries and the surrounding time range.
    """
    schema = spill_and_broadcast_events(steps, broadcasts).schema
    sink_factory = partial(FlaggedSpills, event_schema=schema, window=window)
    return follow(
        [steps, broadcasts], path, sink_factory, interval, spill_and_broadcast_events
    )
