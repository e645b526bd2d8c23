"""A single interface to a fleet's twelve telemetry tables, independent of storage location and format."""

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.filesystem import FileSystem
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.primitives.joins import KeyFilter, broadcast_if_small
from fleetgauge.query_tables import QueryIdRangeIndex
from fleetgauge.schemas import (
    INT,
    POLL_KEY,
    POLLS,
    RELATIONS_BY_NAME,
    SPACES_REMOVED,
    Relation,
    schema_of,
)
from fleetgauge.session import checkpoint, create_empty_df
from fleetgauge.sources.files import RawTable, FileFormat
from fleetgauge.store import Store, Table

# Loads a table's rows for a given period.
Loader = Callable[[Relation, Period], DataFrame]

# Returns a period covering all of a log's rows for the given queries.
Locator = Callable[[Relation, DataFrame], Period]


def is_archive(spark: SparkSession, source: str) -> bool:
    return Store(spark, f"{source}/{POLLS.name}").version.number > 0


def get_archive_table(spark: SparkSession, archive: str, relation: Relation) -> Table:
    """Return an archive table, which is empty if no data has been ingested for it."""
    schema = StructType([*relation.schema, *schema_of(**{SPACES_REMOVED: INT})])
    store = Store(spark, f"{archive}/{relation.name}")
    return store.create_table(
        "rows", schema, by_day_of=relation.time_column, by_cluster=True
    )


def get_table_path(
    source: str, relation: Relation, file_format: FileFormat = "parquet"
) -> str:
    """Return the path of a table's file or subdirectory in a raw telemetry directory."""
    return f"{source.rstrip('/')}/{relation.name}.{file_format}"


def detect_source_format(spark: SparkSession, source: str) -> FileFormat:
    """Detect the file format of a raw telemetry directory from its polls table."""
    fs = FileSystem(spark, source)
    return next(
        (
            fmt
            for fmt in ("orc", "csv", "json")
            if fs.exists(get_table_path(source, POLLS, fmt))
        ),
        "parquet",
    )


class Telemetry:
    """A fleet's telemetry, with one attribute per table. Files are re-listed on each access to pick up new ones."""

    polls: DataFrame
    recent_queries: DataFrame
    queue_state: DataFrame
    query_steps: DataFrame
    scans: DataFrame
    broadcasts: DataFrame
    plan_nodes: DataFrame
    catalog_objects: DataFrame
    table_slices: DataFrame
    blocks: DataFrame
    table_info: DataFrame
    node_samples: DataFrame

    def __init__(
        self, load: Loader, locate: Locator = lambda relation, queries: ALL_TIME
    ):
        self.load, self.locate = load, locate

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RELATIONS_BY_NAME:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Load a table by name."""
        if name not in RELATIONS_BY_NAME:
            raise ValueError(
                f"Unknown telemetry table {name!r}; choose from {', '.join(RELATIONS_BY_NAME)}"
            )
        return self.load(RELATIONS_BY_NAME[name], ALL_TIME)

    def polls_after(self, bookmark: int) -> tuple[DataFrame, int]:
        """Return all polls added since `bookmark` (possibly more) and the next bookmark. Pass 0 on the first call."""
        return self.polls, 0

    def query_log(self, name: str, queries: KeyFilter) -> DataFrame:
        """Return all log rows for the given queries. An archive prunes daily partitions that cannot contain them."""
        return queries.keep_in_bounded_tasks(
            self.load(
                RELATIONS_BY_NAME[name],
                self.locate(RELATIONS_BY_NAME[name], queries.keys),
            )
        )

    def recent_log(self, name: str, lookback: int) -> DataFrame:
        """Load a log for reports covering `lookback` seconds before each poll. `PollBatch` filters out older rows."""
        return self.table(name)

    def without(self, *names: str) -> "Telemetry":
        """Return a view with the named tables empty, for jobs that don't use the report columns derived from them."""

        def load(relation: Relation, period: Period) -> DataFrame:
            if relation.name in names:
                return create_empty_df(SparkSession.active(), relation.schema)
            return self.load(relation, period)

        return Telemetry(load, self.locate)

    @staticmethod
    def open(spark: SparkSession, source: str) -> "Telemetry":
        """Open an archive, or a directory with one `<table>.parquet`, `.orc`, `.csv` or `.json` per table."""
        if is_archive(spark, source):
            return Telemetry.from_archive(spark, source)
        return Telemetry.from_files(spark, source, detect_source_format(spark, source))

    @staticmethod
    def from_files(
        spark: SparkSession, source: str, file_format: FileFormat = "parquet"
    ) -> "Telemetry":
        """Open raw telemetry files. Reading a table fails if any of its files is missing a column."""
        tables = {
            name: RawTable(
                spark,
                get_table_path(source, relation, file_format),
                relation,
                file_format,
            )
            for name, relation in RELATIONS_BY_NAME.items()
        }
        return Telemetry(
            lambda relation, period: period.keep(
                tables[relation.name].read(), relation.time_column
            )
        )

    @staticmethod
    def from_archive(
        spark: SparkSession, archive: str, cluster: str | None = None
    ) -> "Telemetry":
        """Open the cleaned archive, optionally for a single cluster. Period filters prune daily partitions."""
        return ArchivedTelemetry(spark, archive, cluster)

    @staticmethod
    def from_frames(**frames: DataFrame) -> "Telemetry":
        """Wrap existing DataFrames, keyed by table name."""
        return Telemetry(
            lambda relation, period: period.keep(
                frames[relation.name], relation.time_column
            )
        )


class ArchivedTelemetry(Telemetry):
    """Archive-backed telemetry. Appends are tracked, so a bookmarked read covers only the period of the new polls."""

    def __init__(self, spark: SparkSession, archive: str, cluster: str | None = None):
        super().__init__(
            self._load,
            lambda relation, queries: QueryIdRangeIndex(self._open(relation)).period_of(
                queries
            ),
        )
        self._spark = spark
        self._archive = archive
        self._cluster = cluster

    def polls_after(self, bookmark: int) -> tuple[DataFrame, int]:
        polls = self._open(POLLS)
        bookmark_version = bookmark >> 32
        latest_version = polls.store.version.number
        is_valid = (
            0 < bookmark_version <= latest_version
            and bookmark == self._bookmark(polls.store, bookmark_version)
        )
        df = polls.read(
            self._cluster,
            polls.period_appended(bookmark_version) if is_valid else ALL_TIME,
        )
        return df.drop(SPACES_REMOVED), (
            self._bookmark(polls.store, latest_version) if latest_version else 0
        )

    def _bookmark(self, store: Store, version: int) -> int:
        """Pack the version (high bits) with a checksum (low 32 bits) identifying the archive and cluster filter."""
        return version << 32 | zlib.crc32(
            repr((self._cluster, store.published(version))).encode()
        )

    def _open(self, relation: Relation) -> Table:
        return get_archive_table(self._spark, self._archive, relation)

    def _load(self, relation: Relation, period: Period) -> DataFrame:
        df = self._open(relation).read(self._cluster, period)
        # In tables without a key, some rows differ only in how much padding was trimmed.
        return df if relation.padded and not relation.key else df.drop(SPACES_REMOVED)


class PollBatch(Telemetry):
    """Telemetry restricted to a batch of polls, used as input for an incremental run or micro-batch.

    `polls` and the snapshot tables contain only rows for those polls, and the logs stop at the end of their `period`.
    """

    def __init__(self, telemetry: Telemetry, polls: DataFrame):
        super().__init__(self._load, telemetry.locate)
        self._whole = telemetry
        self._polls = checkpoint(polls)
        poll_ts = F.col("snapshot_ts")
        daily_stats = (
            self._polls.groupBy(poll_ts.cast("date"))
            .agg(F.count("*"), F.min(poll_ts), F.max(poll_ts))
            .collect()
        )
        self.n_polls = sum(n_polls for _, n_polls, _, _ in daily_stats)
        self.period = Period.covering(
            (min_ts, max_ts) for day, _, min_ts, max_ts in daily_stats if day
        )

    def recent_log(self, name: str, lookback: int) -> DataFrame:
        return self.load(RELATIONS_BY_NAME[name], self.period.widened(before=lookback))

    def _load(self, relation: Relation, period: Period) -> DataFrame:
        if relation is POLLS:
            return period.keep(self._polls, relation.time_column)
        if relation.is_snapshot:
            poll_keys_df = broadcast_if_small(
                self._polls.select(*POLL_KEY), self.n_polls
            )
            return self._whole.load(relation, period & self.period).join(
                poll_keys_df, POLL_KEY, "left_semi"
            )
        return self._whole.load(relation, period & self.period.and_earlier())
