"""Incremental outputs that process each poll exactly once, even with duplicate or out-of-order delivery."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetgauge.periods import Period
from fleetgauge.schemas import POLL_KEY, POLLS, TEXT, TIMESTAMP, schema_of
from fleetgauge.sources.telemetry import PollBatch, Telemetry
from fleetgauge.store import Store

Report = Callable[[Telemetry], DataFrame]


class IncrementalOutput(ABC):
    """An output that tracks processed polls in a ledger table.

    The ledger and the output are committed in one transaction, which makes updates idempotent: reruns, overlapping
    runs, replayed micro-batches and resumed runs all process only the polls missing from the ledger. An output that
    reads from an archive also stores a bookmark, so that only newly added polls are checked against the ledger.
    """

    def __init__(self, store: Store, name: str):
        self.store = store
        self.ledger = store.create_table(
            f"{name}_polls",
            schema_of(cluster_name=TEXT, snapshot_ts=TIMESTAMP),
            by_day_of="snapshot_ts",
        )

    def update(self, telemetry: Telemetry, polls_df: DataFrame | None = None) -> None:
        """Process the polls in `polls_df` that are not yet in the ledger. Defaults to all polls in `telemetry`."""
        bookmark = self.store.version.notes.get(self.ledger.name, 0)
        if polls_df is None:
            polls_df, bookmark = telemetry.polls_after(bookmark)
        pending_df = self._relevant(polls_df).select(*POLLS.columns).distinct()
        if not self.ledger.is_new:
            pending_df = pending_df.join(
                self.ledger.read(period=Period.of(pending_df, "snapshot_ts")),
                POLL_KEY,
                "left_anti",
            )
        batch = PollBatch(telemetry, pending_df)
        if batch.n_polls:
            with self.store.transaction():
                self.ledger.revise(batch.period, batch.polls.select(*POLL_KEY).union)
                self._take_in(batch)
                self.store.version.notes[self.ledger.name] = bookmark

    def _relevant(self, polls_df: DataFrame) -> DataFrame:
        """Filter to the polls this output processes: successful ones, unless a subclass overrides this."""
        return polls_df.where("ok")

    @abstractmethod
    def _take_in(self, batch: PollBatch) -> None:
        """Apply a batch of new polls to the output. They are already recorded in the ledger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output."""


class AppendOnlyReport(IncrementalOutput):
    """An append-only table of a report's rows for every poll, partitioned by day and cluster.

    `time` is the name of the report column that holds the poll timestamp.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        report: Report,
        schema: StructType,
        time: str = "snapshot_ts",
    ):
        super().__init__(store, name)
        self.report = report
        self.table = store.create_table(name, schema, by_day_of=time, by_cluster=True)

    def _relevant(self, polls_df: DataFrame) -> DataFrame:
        return polls_df

    def _take_in(self, batch: PollBatch) -> None:
        self.table.append(self.report(batch), batch.period)

    def read(self) -> DataFrame:
        return self.table.read()
