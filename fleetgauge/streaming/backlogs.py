"""An incrementally maintained table of queue backlogs that handles late-arriving polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import seconds
from fleetgauge.operators.polls import MAX_POLL_GAP
from fleetgauge.operators.queues import (
    BACKLOG_MIN_POLLS,
    QUEUE_KEY,
    queue_backlogs,
    queue_depths,
)
from fleetgauge.periods import Period
from fleetgauge.primitives.joins import salted_join, union_by_name
from fleetgauge.schemas import CLUSTER, INT, LONG, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint
from fleetgauge.sinks.incremental import IncrementalOutput
from fleetgauge.sources.telemetry import PollBatch
from fleetgauge.store import Store, Table

_DEPTH_SCHEMA = schema_of(
    cluster_name=TEXT, snapshot_ts=TIMESTAMP, service_class=INT, depth=LONG
)
_BACKLOG_SCHEMA = schema_of(
    cluster_name=TEXT,
    service_class=INT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    n_polls=LONG,
    peak_depth=LONG,
)


class QueueBacklogs(IncrementalOutput):
    """Maintains queue backlogs, storing per-poll queue depths so each batch can recompute the backlogs it affects.

    A new poll can only extend, merge or split backlogs that end at most `max_gap` before it. On-time polls therefore
    recompute only the open backlogs, and a late poll triggers reprocessing only for its own cluster.
    """

    def __init__(
        self,
        store: Store,
        min_polls: int = BACKLOG_MIN_POLLS,
        max_gap: int = MAX_POLL_GAP,
    ):
        super().__init__(store, "queue_backlogs")
        self.min_polls, self.max_gap = min_polls, max_gap
        self.depths = store.create_table(
            "queue_depths", _DEPTH_SCHEMA, by_day_of="snapshot_ts"
        )
        self.backlogs = store.create_table(
            "queue_backlogs", _BACKLOG_SCHEMA, by_day_of="last_ts"
        )

    def read(self) -> DataFrame:
        return self.backlogs.read()

    def _take_in(self, batch: PollBatch) -> None:
        self.depths.append(queue_depths(batch.queue_state, batch.polls), batch.period)
        recent_backlogs = self.backlogs.read(
            period=batch.period.widened(before=self.max_gap).and_later()
        )
        bounds_df = self._reach(batch, recent_backlogs)
        recompute_period = Period.of(bounds_df, "restart_ts").and_later()

        def read_since_restart(table: Table) -> DataFrame:
            df = table.read(period=recompute_period)
            recent_df = salted_join(df, bounds_df, [CLUSTER]).where(
                F.col("snapshot_ts") >= F.col("restart_ts")
            )
            return recent_df.select(*df.columns)

        recomputed_df = queue_backlogs(
            read_since_restart(self.depths),
            read_since_restart(self.ledger),
            self.min_polls,
            self.max_gap,
        )
        new_df, old_df = (
            self._affected(backlogs, bounds_df)
            for backlogs in (recomputed_df, recent_backlogs)
        )
        self.backlogs.upsert(new_df, [*QUEUE_KEY, "first_ts"], replacing=old_df)

    def _reach(self, batch: PollBatch, recent_backlogs: DataFrame) -> DataFrame:
        """Return the recomputation bounds for each cluster.

        Backlogs that end at or after `affected_ts` can change, and none of them starts before `restart_ts`.
        """
        affected_from = F.min("snapshot_ts") - seconds(self.max_gap)
        # A run that is still too short to be stored as a backlog starts at most this much earlier.
        short_run_start = affected_from - seconds(self.min_polls * self.max_gap)
        batch_bounds = batch.polls.groupBy(CLUSTER).agg(
            affected_from.alias("affected_ts"), short_run_start.alias("first_ts")
        )
        starts_df = union_by_name(
            [
                batch_bounds,
                self._affected(recent_backlogs, batch_bounds).select(
                    CLUSTER, "first_ts"
                ),
            ]
        )
        agg_exprs = [
            F.min("affected_ts").alias("affected_ts"),
            F.min("first_ts").alias("restart_ts"),
        ]
        return checkpoint(starts_df.groupBy(CLUSTER).agg(*agg_exprs))

    @staticmethod
    def _affected(backlogs: DataFrame, bounds_df: DataFrame) -> DataFrame:
        joined_df = salted_join(
            backlogs, bounds_df.select(CLUSTER, "affected_ts"), [CLUSTER]
        )
        return joined_df.where(F.col("last_ts") >= F.col("affected_ts")).drop(
            "affected_ts"
        )
