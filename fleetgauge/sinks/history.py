"""The query, scan and table history sinks. Each table is created if missing and partitioned by cluster.

A merge reads and writes only the data its polls can affect, so its cost doesn't grow with the history.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge import reports
from fleetgauge.functions.times import DEFAULT_TIME_ZONE
from fleetgauge.operators import history
from fleetgauge.operators.tables import fill_table_sentinel
from fleetgauge.query_tables import QueryTable
from fleetgauge.schemas import QUERY_KEY, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint, create_empty_df
from fleetgauge.sinks.database import DatabaseTable
from fleetgauge.sinks.incremental import AppendOnlyReport, IncrementalOutput
from fleetgauge.sources.database import Database
from fleetgauge.sources.telemetry import PollBatch, Telemetry
from fleetgauge.store import Store, Table


class KeyedHistory(IncrementalOutput):
    """A history table with one row per key. `last_merged` holds the rows written by the latest batch of polls."""

    table: Table | QueryTable

    # Columns that are truncated when written to a database.
    short_names: Sequence[str] = ()

    def __init__(self, store: Store, name: str, schema: StructType, key: Sequence[str]):
        super().__init__(store, name)
        self.name = name
        self.schema = schema
        self.key = list(key)
        self.last_merged = create_empty_df(store.spark, schema)
        self._published: DatabaseTable | None = None

    def read(self, cluster: str | None = None) -> DataFrame:
        """Read the history of the given cluster, or of all clusters by default."""
        return self.table.read(cluster).select(*self.schema.names)

    def in_database(self, database: Database, name: str | None = None) -> DatabaseTable:
        """Return the database table for this history, creating an empty one if it doesn't exist."""
        return DatabaseTable(
            self.store.spark,
            database,
            name or self.name,
            self.schema,
            self.key,
            self.short_names,
        )

    def publish_to(self, database: Database, name: str | None = None) -> DatabaseTable:
        """Keep a database table in sync with this history.

        Each merge upserts only its own rows before committing, so a failed upsert is retried with the merge.
        A full sync happens only if the target table is empty or has missed a merge.
        """
        target = self._published = self.in_database(database, name)
        is_stale = (
            self.store.version.notes.get(target.identity) != self.store.version.number
        )
        if not self.table.is_new and (is_stale or target.read().isEmpty()):
            with self.store.transaction():
                self._send(self.read())
        return target

    def _take_in(self, batch: PollBatch) -> None:
        self.last_merged = self._merge(batch).select(*self.schema.names)
        if self._published:
            self._send(self.last_merged)

    def _send(self, df: DataFrame) -> None:
        if not df.isEmpty():
            self._published.upsert(df)
        self.store.version.notes[self._published.identity] = self.store.version.number

    @abstractmethod
    def _merge(self, batch: PollBatch) -> DataFrame:
        """Merge new polls into the stored table, and return the rows that may have changed."""

    def _polls_since(self, batch: PollBatch) -> DataFrame:
        """Return successful polls from the batch start onward. Earlier polls already closed rows in their own merge."""
        return self.ledger.read(period=batch.period.and_later())


class QueryHistory(KeyedHistory):
    """Every observed query with cumulative disk hits, closed once absent from a later successful poll of its cluster."""

    short_names = ("username", "state")

    def __init__(self, store: Store, time_zone: str = DEFAULT_TIME_ZONE):
        super().__init__(
            store, "query_history", history.QUERY_HISTORY_SCHEMA, QUERY_KEY
        )
        storage_schema = StructType([*self.schema, *schema_of(username_ts=TIMESTAMP)])
        self.table = QueryTable(
            store, self.name, storage_schema, self.key, history.LAST_MODIFIED_COLUMN
        )
        self.time_zone = time_zone

    def _merge(self, batch: PollBatch) -> DataFrame:
        merged_df = history.merge_query_history(
            history.query_history_rows(reports.query_profile(batch, self.time_zone))
        )
        if not self.table.is_new:
            merged_df = checkpoint(merged_df)
            merged_df = history.merge_query_history(
                merged_df, self.table.take(merged_df)
            )
        history_df = history.close_finished_queries(merged_df, self._polls_since(batch))
        return self.table.put(history_df, is_open=F.col("state") != history.DONE)


class ScanHistory(KeyedHistory):
    """The latest scan efficiency per query, queue and table."""

    def __init__(self, store: Store, time_zone: str = DEFAULT_TIME_ZONE):
        super().__init__(
            store, "scan_history", history.SCAN_HISTORY_SCHEMA, history.SCAN_HISTORY_KEY
        )
        storage_schema = StructType([*self.schema, *schema_of(first_seen_ts=TIMESTAMP)])
        self.table = QueryTable(
            store, self.name, storage_schema, self.key, history.LAST_MODIFIED_COLUMN
        )
        self.time_zone = time_zone

    def _merge(self, batch: PollBatch) -> DataFrame:
        merged_df = history.merge_scan_history(
            history.scan_history_rows(reports.query_scan_profile(batch, self.time_zone))
        )
        if not self.table.is_new:
            merged_df = checkpoint(merged_df)
            merged_df = history.merge_scan_history(
                merged_df, self.table.take(merged_df)
            )
        return self.table.put(
            history.with_outdated_flag(merged_df, self._polls_since(batch)),
            is_open=~F.col("is_outdated"),
        )


class AppendOnlyScanHistory(AppendOnlyReport):
    """An append-only history of scan efficiency per poll, query and table."""

    def __init__(self, store: Store, time_zone: str = DEFAULT_TIME_ZONE):
        def build_history_rows(telemetry: Telemetry) -> DataFrame:
            profile_df = reports.query_scan_profile(telemetry, time_zone)
            return history.to_history_rows(profile_df, history.SCAN_HISTORY_SCHEMA)

        super().__init__(
            store,
            "appended_scan_history",
            build_history_rows,
            history.SCAN_HISTORY_SCHEMA,
            history.LAST_MODIFIED_COLUMN,
        )


class TableHistory(KeyedHistory):
    """The health and usage of every table ever listed, including dropped tables.

    In 'upsert' mode, a listing rewrites its cluster's partition, keeping the latest record per table. 'insert_only'
    is a legacy mode for dashboards that depend on it: rows are never updated, and nulls are stored as a sentinel.
    """

    def __init__(self, store: Store, mode: history.TableMergeMode = "upsert"):
        name = {"upsert": "table_history", "insert_only": "table_history_insert_only"}[
            mode
        ]
        super().__init__(
            store, name, history.TABLE_HISTORY_SCHEMA, history.TABLE_HISTORY_KEY
        )
        self.table = store.create_table(name, self.schema, by_cluster=True)
        self.mode = mode

    def _merge(self, batch: PollBatch) -> DataFrame:
        if batch.table_info.isEmpty():
            return create_empty_df(self.store.spark, self.schema)
        updates_df = checkpoint(reports.table_history(batch, self.mode))
        partitions = self.table.parts_of(updates_df)
        existing_df = self.table.read_parts(partitions)
        if self.mode == "insert_only":
            return self.table.append_and_read(
                fill_table_sentinel(updates_df).join(existing_df, self.key, "left_anti")
            )
        merged_df = (
            history.merge_table_history(updates_df, existing_df)
            if partitions
            else updates_df
        )
        self.table.rewrite(partitions, merged_df)
        return merged_df
