"""Query-level tables with an id range index, so that lookups avoid scanning every daily partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    period_index,
    seconds,
)
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.primitives.joins import KeyFilter
from fleetgauge.primitives.ranges import filter_ranges_containing_ids
from fleetgauge.schemas import CLUSTER, LONG, TEXT, TIMESTAMP, schema_of
from fleetgauge.session import checkpoint, map_concurrently
from fleetgauge.store import Store, Table

_ID_RANGE_SCHEMA = schema_of(
    cluster_name=TEXT,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    first_id=LONG,
    last_id=LONG,
)


class QueryIdRangeIndex:
    """A min/max index of a table's query ids per cluster and day, with hour and minute buckets for recent data.

    A warehouse assigns query ids sequentially, so few ranges contain any given id. Out-of-order ids only widen the
    ranges: a lookup never misses a row, regardless of the query's age.
    """

    def __init__(self, table: Table):
        self._time = table.time
        self._ranges = table.store.create_table(
            f"{table.name}_query_days", _ID_RANGE_SCHEMA
        )

    def record(self, appended_df: DataFrame) -> None:
        """Extend the ranges to cover rows appended in the same transaction, and compact older ranges."""
        start = F.col("first_ts")
        buckets = [period_index(start, DAY)]
        if not self._ranges.is_new:
            if not (latest_ts := appended_df.agg(F.max(self._time)).first()[0]):
                return
            for bucket_size, max_age in ((HOUR, DAY), (MINUTE, HOUR)):
                buckets.append(
                    F.when(
                        start > timestamp_literal(latest_ts) - seconds(max_age),
                        period_index(start, bucket_size),
                    )
                )
        new_ranges_df = appended_df.select(
            CLUSTER, self._time, self._time, "query_id", "query_id"
        )
        aggregations = {
            "first_ts": F.min,
            "last_ts": F.max,
            "first_id": F.min,
            "last_id": F.max,
        }
        grouped = (
            self._ranges.read()
            .union(new_ranges_df)
            .groupBy(CLUSTER, F.array(*buckets).alias("slot"))
        )
        self._ranges.replace(
            grouped.agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
        )

    def period_of(self, queries_df: DataFrame) -> Period:
        """Return a period that covers every stored row of the given queries."""
        return Period.of(
            filter_ranges_containing_ids(
                self._ranges.read(), queries_df, [CLUSTER], "query_id"
            ),
            "first_ts",
            "last_ts",
        )


class QueryTable:
    """A table whose rows are updated while their query runs, and rarely afterwards.

    Open rows are stored in a small table that each batch overwrites. Closed rows are appended to a table partitioned
    by the day of `time`, and a partition is rewritten only when one of its queries reappears. Within one transaction,
    a batch calls `take`, merges its own rows into the result, and calls `put`.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType, key: Sequence[str], time: str
    ):
        self.key = list(key)
        self._open = store.create_table(f"{name}_open", schema, by_cluster=True)
        self._closed = store.create_table(name, schema, by_day_of=time, by_cluster=True)
        self._days = QueryIdRangeIndex(self._closed)

    @property
    def is_new(self) -> bool:
        return self._open.is_new and self._closed.is_new

    def read(self, cluster: str | None = None) -> DataFrame:
        return self._closed.read(cluster).union(self._open.read(cluster))

    def share_folders(self, fleet_df: DataFrame) -> None:
        """Group the closed rows of many clusters into a few partitions per day. See `Table.share_folders`."""
        self._closed.share_folders(fleet_df)

    def take(self, updates_df: DataFrame) -> DataFrame:
        """Remove and return all open rows, plus the closed rows whose key appears in `updates_df`."""
        open_df = self._open.read()
        unmatched_keys_df = updates_df.select(*self.key).join(
            open_df, self.key, "left_anti"
        )
        if (
            self._closed.is_new
            or not (period := self._days.period_of(unmatched_keys_df)).spans
        ):
            return open_df
        reopened_df = checkpoint(
            KeyFilter(unmatched_keys_df).keep(self._closed.read(period=period))
        )
        affected_period = Period.hours_of(reopened_df, self._closed.time)
        self._closed.revise(
            affected_period,
            lambda closed_df: closed_df.join(reopened_df, self.key, "left_anti"),
        )
        return open_df.unionByName(reopened_df)

    def put(self, df: DataFrame, is_open: Column) -> DataFrame:
        """Write the merged rows after a `take`, and return them checkpointed to avoid recomputation."""
        df = checkpoint(df)
        closed_df = df.where(~is_open)
        writes = {
            self._open.replace: df.where(is_open),
            self._add_closed: closed_df,
            self._days.record: closed_df,
        }
        with self._open.store.transaction():
            map_concurrently(
                df.sparkSession, lambda write: write(writes[write]), writes
            )
        return df

    def _add_closed(self, df: DataFrame) -> None:
        self._closed.append(
            df,
            ALL_TIME if self._closed.is_new else Period.hours_of(df, self._closed.time),
        )
