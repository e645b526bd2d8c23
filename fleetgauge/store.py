"""Plain Parquet tables with atomic commits.

Overwriting a folder loses data if the job fails mid-write. Instead, every write goes to a new folder, and a small
version manifest, written last, lists the folders of each table. Reads scan those folders directly. Updates are
copy-on-write: Spark rewrites the affected day or cluster partitions. A store supports one writer at a time and never
deletes files.

Each batch adds a folder to a day-partitioned table. While a day is *open*, the manifest tracks each folder's time
range, so a batch reads only the folders near its own timestamps. Once writes move past the day, it is *closed*: Spark
compacts its folders into one. The manifest therefore grows with the number of days, not the number of batches.

    <store>/_versions/0000000002.json
    <store>/<table>/write=0000000002-<id>/day=<date>/cluster=<name>/part-*.parquet

A large fleet would produce many small files per day. To avoid this, clusters can be hashed into a few buckets,
`cluster=shared-<n>`, whose files are sorted by cluster.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.filesystem import FileSystem
from fleetgauge.periods import ALL_TIME, Period, Span
from fleetgauge.schemas import CLUSTER, TEXT, require_columns, schema_of
from fleetgauge.session import checkpoint, create_empty_df, resolve_output_path

# An earlier day that receives late rows in every batch is closed anyway once it has this many folders.
MAX_LATE_FOLDERS = 32

# Compaction skips a folder of at least this many bytes until the late data written after it exceeds its size.
SETTLED_BYTES = 128 << 20

# Number of cluster buckets per day. Bucketing only helps fleets with more clusters than this.
NUM_CLUSTER_BUCKETS = 4


@dataclass
class TableEntry:
    """Table metadata: the table definition, the folders of each partition, and the time range of each open folder.

    `last_appended` lists the folders added by the latest version to append, even if it immediately closed their day.
    """

    schema: dict
    time: str | None
    by_cluster: bool
    file_format: Literal["parquet", "text"]
    parts: dict[str, list[str]] = field(default_factory=dict)
    open_spans: dict[str, list[str]] = field(default_factory=dict)
    last_appended: list[str] = field(default_factory=list)

    def appended_in(self, version: int) -> list[str]:
        return [
            folder
            for folder in self.last_appended
            if folder.startswith(_format_version_prefix(version))
        ]

    def span_of(self, folder: str) -> Span:
        bounds = self.open_spans.get(folder)
        return (
            tuple(map(datetime.fromisoformat, bounds))
            if bounds
            else _parse_partition_span(folder)
        )


@dataclass
class Version:
    """A version manifest. `notes` holds job-specific metadata that is committed with the tables."""

    number: int = 0
    notes: dict[str, int] = field(default_factory=dict)
    tables: dict[str, TableEntry] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Version":
        fields = json.loads(text)
        tables = {
            name: TableEntry(**entry) for name, entry in fields.pop("tables").items()
        }
        return cls(**fields, tables=tables)


def cluster_folder_name(cluster: Column) -> Column:
    """Return a cluster's folder name: the cluster name, or its SHA-1 hash if it is empty, too long or not ASCII."""
    num_bytes = F.octet_length(cluster)
    return F.when(
        num_bytes.between(1, 80) & (num_bytes == F.length(cluster)), cluster
    ).otherwise(F.sha1(cluster))


def cluster_bucket_name(cluster: Column) -> Column:
    """Return the folder name of a cluster's hash bucket."""
    return F.concat(
        F.lit("shared-"),
        F.pmod(F.xxhash64(cluster), F.lit(NUM_CLUSTER_BUCKETS)).cast("string"),
    )


class Store:
    """A folder of tables that are committed together. Reads see the version it was opened at, plus its own writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        self._in_transaction = False
        latest = self._latest_number()
        self.version = self.published(latest) if latest else Version()

    def published(self, version: int) -> Version:
        return Version.parse(self.files.read_text(self._version_path(version)))

    def create_table(
        self,
        name: str,
        schema: StructType,
        *,
        by_day_of: str | None = None,
        by_cluster: bool = False,
        file_format: Literal["parquet", "text"] = "parquet",
    ) -> "Table":
        """Open a table, creating it if it does not exist. It can be partitioned by a column's date and by cluster."""
        entry = TableEntry(
            schema.toNullable().jsonValue(), by_day_of, by_cluster, file_format
        )
        self.version.tables.setdefault(name, entry)
        table = Table(self, name)
        require_columns(table.schema, schema, f"Stored table {self.path}/{name}")
        return table

    def table(self, name: str) -> "Table":
        """Open an existing table, or raise `KeyError`."""
        if name not in self.version.tables:
            raise KeyError(
                f"{self.path} has no table {name!r}; it has {sorted(self.version.tables)}"
            )
        return Table(self, name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, preserving row order in the files, and return the stored rows."""
        table = self.create_table(name, df.schema)
        table.replace(df)
        return table.read()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block as one new version, or roll them back on error. Transactions may nest."""
        if self._in_transaction:
            yield
            return
        previous_version = copy.deepcopy(self.version)
        self.version.number += 1
        self._in_transaction = True
        try:
            yield
            self.files.publish(
                self._version_path(self.version.number),
                json.dumps(asdict(self.version)),
            )
        except BaseException:
            self.version = previous_version
            raise
        finally:
            self._in_transaction = False

    def _latest_number(self) -> int:
        """Find the latest version by binary search. Version numbers are consecutive, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


def _format_version_prefix(version: int) -> str:
    return f"write={version:010d}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _parse_partition_span(folder: str) -> Span:
    """Return the time range of a partition folder: a full day, or one hour for a name like `day=2024-03-31T12`."""
    value = _parse_partition_value(folder)
    start = datetime.fromisoformat(value)
    duration = timedelta(hours=1 if "T" in value else 24)
    return start, start + (duration - timedelta.resolution)


class Table:
    """A table in a store. Its *parts* are its top-level partitions: days, else clusters, else the whole table."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name
        self.path = f"{store.path}/{name}"
        self.schema = StructType.fromJson(self._entry.schema)
        self.time = self._entry.time
        self._layout: dict[str, Column] = {}
        if self.time:
            # A null timestamp means the event has not happened yet, so it goes in the last partition.
            self._layout["day"] = F.coalesce(
                F.col(self.time).cast("date").cast("string"), F.lit(str(date.max))
            )
        if self._entry.by_cluster:
            self._layout["cluster"] = cluster_folder_name(F.col(CLUSTER))

    @property
    def _entry(self) -> TableEntry:
        return self.store.version.tables[self.name]

    @property
    def is_new(self) -> bool:
        """Whether the table has no files."""
        return not self._entry.parts

    def read(self, cluster: str | None = None, period: Period = ALL_TIME) -> DataFrame:
        """Read the table, optionally filtered by cluster or period. Folders outside the period are never listed."""
        df = self._scan(self._folders_in(period))
        if cluster is not None:
            df = df.where(F.col(CLUSTER) == cluster)
            if self._entry.by_cluster:
                name = F.lit(cluster)
                df = df.where(
                    F.col("cluster").isin(
                        cluster_folder_name(name), cluster_bucket_name(name)
                    )
                )
        return period.keep(df, self.time).select(*self.schema.names)

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        return self._scan(self._folders_of(partitions)).select(*self.schema.names)

    def parts_in(self, period: Period) -> list[str]:
        """Return the existing partitions that may contain rows in `period`."""
        return [
            part
            for part in self._entry.parts
            if not self.time or period.touches(date.fromisoformat(part))
        ]

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of `df` belong to."""
        if self.is_new or not self._layout:
            return list(self._entry.parts)
        partition_rows = (
            df.select(next(iter(self._layout.values()))).distinct().collect()
        )
        return [part for (part,) in partition_rows if part in self._entry.parts]

    def folders(self, after_version: int = 0) -> list[str]:
        """Return the table's folder paths, for readers that don't use this library.

        Incremental readers pass the last version they read as `after_version` to get the folders appended since.
        Each row is returned exactly once, even if its day has since been compacted.
        """
        if not after_version:
            return [
                f"{self.path}/{folder}"
                for folder in sorted(self._folders_of(self._entry.parts))
            ]
        return [
            f"{self.path}/{folder}" for _, folder in self._appended_after(after_version)
        ]

    def period_appended(self, after_version: int) -> Period:
        """Return a period covering the rows appended to a day-partitioned table since a version, from metadata only."""
        return Period.covering(
            entry.span_of(folder)
            for entry, folder in self._appended_after(after_version)
        )

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders from this and earlier versions. They are safe to delete once readers finish."""
        fs = self.store.files
        referenced = set(self.folders())
        next_prefix = _format_version_prefix(self.store.version.number + 1)
        paths = [
            f"{self.path}/{name}"
            for name in fs.names_in(self.path)
            if _format_version_prefix(0) < name < next_prefix
        ]
        if self._layout:
            paths = [
                f"{write_dir}/{name}"
                for write_dir in paths
                for name in fs.names_in(write_dir)
                if "=" in name
            ]
        return [folder for folder in paths if folder not in referenced]

    def share_folders(self, fleet_df: DataFrame) -> None:
        """Bucket clusters within each day in subsequent writes if `fleet_df` has more clusters than buckets."""
        if (
            self.time
            and self._entry.by_cluster
            and fleet_df.select(CLUSTER).distinct().count() > NUM_CLUSTER_BUCKETS
        ):
            self._layout["cluster"] = cluster_bucket_name(F.col(CLUSTER))

    def append(self, df: DataFrame, period: Period = ALL_TIME) -> None:
        """Append rows. Passing a `period` that covers them lets reads of other time ranges skip the new folders."""
        self._exchange([], df, period)

    def append_and_read(self, df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
        """Append rows and read them back from storage, so the caller can reuse them without recomputation."""
        return self._scan(self._exchange([], df, period)).select(*self.schema.names)

    def append_arranged(self, df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
        """Like `append_and_read`, but skip the shuffle, for rows that are already partitioned by output folder."""
        return self._scan(self._exchange([], df, period, arranged=True)).select(
            *self.schema.names
        )

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append and return rows with new keys. `df` must be deduplicated. Scans only folders in its time range."""
        if self.is_new:
            return self.append_and_read(df)
        period, existing_df = self._stored_near(df)
        new_df = df.join(
            existing_df,
            [df[name].eqNullSafe(existing_df[name]) for name in key_cols],
            "left_anti",
        )
        return self.append_and_read(new_df, period)

    def append_distinct(self, df: DataFrame) -> DataFrame:
        """Append and return new distinct rows. One shuffle deduplicates both within `df` and against the table."""
        columns = self.schema.names
        if self.is_new:
            return self.append_and_read(df.select(*columns).distinct())
        period, existing_df = self._stored_near(df)
        combined_df = df.select(*columns, F.lit(True).alias("_is_new")).union(
            existing_df.select(*columns, F.lit(False))
        )
        new_df = (
            combined_df.groupBy(*columns)
            .agg(F.every("_is_new").alias("_is_new"))
            .where("_is_new")
        )
        return self.append_and_read(new_df, period)

    def rewrite(self, partitions: Iterable[str], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`."""
        self._exchange(self._folders_of(partitions), df)

    def revise(
        self, period: Period, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the stored rows in and around `period` using `transform`, which may add rows within the period.

        Open days are partitioned by hour, so an on-time batch rewrites only one hour regardless of the time of day.
        These days stay open through the following day to accept rows that arrive after midnight.
        """
        if not period.spans:
            return
        hourly_folders = [
            folder
            for folder in self._entry.open_spans
            if "T" in _parse_partition_value(folder)
        ]
        folders = sorted(
            {
                *self._folders_in(period),
                *(
                    folder
                    for folder in hourly_folders
                    if period.overlaps(_parse_partition_span(folder))
                ),
            }
        )
        hourly_days = {
            *map(self._part_of, hourly_folders),
            str(period.spans[-1][1].date()),
        } - {*map(_parse_partition_value, folders)}
        df = transform(self._scan(folders).select(*self.schema.names))
        self._exchange(
            folders,
            df,
            period | Period(tuple(map(self._entry.span_of, folders))),
            sorted(hourly_days),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.rewrite(self._entry.parts, df)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Insert `df` and delete the stored rows that match `replacing` (default: `df`) by key, in its partitions."""
        if self.is_new:
            return self.append(df)
        if replacing is None:
            df = replacing = checkpoint(df)
        partitions = self.parts_of(replacing)
        unchanged_df = self.read_parts(partitions).join(
            replacing, list(key_cols), "left_anti"
        )
        return self.rewrite(
            partitions, unchanged_df.unionByName(df.select(*self.schema.names))
        )

    def _stored_near(self, df: DataFrame) -> tuple[Period, DataFrame]:
        """Return the hours that `df` covers and the stored rows that it could duplicate."""
        period = Period.hours_of(df, self.time) if self.time else ALL_TIME
        return period, Period.covering(period.spans).keep(
            self._scan(self._folders_in(period)), self.time
        )

    def _appended_after(self, after_version: int) -> Iterator[tuple[TableEntry, str]]:
        for version in range(after_version + 1, self.store.version.number + 1):
            if entry := self.store.published(version).tables.get(self.name):
                yield from ((entry, folder) for folder in entry.appended_in(version))

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [folder for part in partitions for folder in self._entry.parts[part]]

    def _part_of(self, folder: str) -> str:
        return (
            _parse_partition_value(folder).partition("T")[0]
            if self.time
            else _parse_partition_value(folder)
        )

    def _folders_in(self, period: Period) -> list[str]:
        folders = self._folders_of(self.parts_in(period))
        return [
            folder
            for folder in folders
            if not self.time or period.overlaps(self._entry.span_of(folder))
        ]

    def _exchange(
        self,
        old_folders: Sequence[str],
        df: DataFrame,
        period: Period = ALL_TIME,
        hourly_days: Sequence[str] = (),
        arranged: bool = False,
    ) -> list[str]:
        """Replace `old_folders` with the rows of `df`, close any finished days, and return the new folders."""
        require_columns(df.schema, self.schema, f"Rows for {self.path}")
        df = df.withColumns(self._layout)
        if hourly_days:
            day_hour = F.format_string("%sT%02d", "day", F.hour(self.time))
            df = df.withColumn(
                "day",
                F.when(F.col("day").isin(*hourly_days), day_hour).otherwise(
                    F.col("day")
                ),
            )
        with self.store.transaction():
            new_folders = self._write(old_folders, df, arranged)
            if not old_folders:
                self._entry.last_appended = (
                    self._entry.appended_in(self.store.version.number) + new_folders
                )
            if self.time and new_folders:
                for folder in new_folders:
                    partition_span = _parse_partition_span(folder)
                    spans = (period & Period((partition_span,))).spans or (
                        partition_span,
                    )
                    self._entry.open_spans[folder] = [
                        spans[0][0].isoformat(),
                        spans[-1][1].isoformat(),
                    ]
                self._close(
                    self._finished_days(
                        set(map(self._part_of, new_folders)),
                        grace_days=1 if hourly_days else 0,
                    )
                )
        return new_folders

    def _finished_days(self, written_days: set[str], grace_days: int) -> set[str]:
        """Return the open days to close. Progress is based on `written_days`, since stored timestamps can be wrong."""
        partitions = self._entry.parts
        open_days = set(map(self._part_of, self._entry.open_spans))
        latest_day = date.fromisoformat(max(written_days))
        expired_days = {
            day
            for day in open_days - written_days
            if (latest_day - date.fromisoformat(day)).days > grace_days
        }
        return expired_days | {
            day
            for day in open_days - {max(partitions)}
            if len(partitions[day]) >= MAX_LATE_FOLDERS
        }

    def _loose_folders(self, day: str) -> list[str]:
        """Return the folders of a day to compact. Large folders are not rewritten for just a few late rows."""
        folders = self._entry.parts[day]
        sizes = (
            [self.store.files.size_of(f"{self.path}/{folder}") for folder in folders]
            if len(folders) > 1
            else []
        )
        for i, size in enumerate(sizes[:-1]):
            if size < max(SETTLED_BYTES, sum(sizes[i + 1 :])):
                return folders[i:]
        return []

    def _close(self, days: set[str]) -> None:
        if to_compact := [
            folder for day in sorted(days) for folder in self._loose_folders(day)
        ]:
            self._write(
                to_compact,
                self._scan(to_compact).withColumn(
                    "day", F.substring_index("day", "T", 1)
                ),
            )
        for folder in self._folders_of(days):
            self._entry.open_spans.pop(folder, None)

    def _write(
        self, old_folders: Sequence[str], df: DataFrame, arranged: bool = False
    ) -> list[str]:
        """Write `df` to new folders, register them in the manifest in place of `old_folders`, and return them."""
        df = df.select(*self.schema.names, *self._layout)
        if self._layout and not arranged:
            # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *self._layout)
        if self.time and self._entry.by_cluster:
            # Sort so that readers can use Parquet statistics to skip other clusters in the same bucket.
            df = df.sortWithinPartitions(*self._layout, CLUSTER)
        write_dir = f"{_format_version_prefix(self.store.version.number)}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*self._layout).format(self._entry.file_format).save(
            f"{self.path}/{write_dir}"
        )
        new_folders = [write_dir]
        if self._layout:
            new_folders = [
                f"{write_dir}/{name}"
                for name in self.store.files.names_in(f"{self.path}/{write_dir}")
                if "=" in name
            ]
        partitions = self._entry.parts
        for folder in old_folders:
            self._entry.open_spans.pop(folder, None)
            partitions[part := self._part_of(folder)].remove(folder)
            if not partitions[part]:
                del partitions[part]
        for folder in new_folders:
            partitions.setdefault(self._part_of(folder), []).append(folder)
        return new_folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        read_schema = StructType(
            [*self.schema, *schema_of(**dict.fromkeys(["write", *self._layout], TEXT))]
        )
        if not folders:
            return create_empty_df(self.store.spark, read_schema)
        reader = self.store.spark.read.schema(read_schema).options(
            basePath=self.path, lineSep="\n"
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in folders], self._entry.file_format
        )


def open_output(spark: SparkSession, path: str | None, label: str) -> Store:
    """Open the store at `path`, or a new store in the shared folder if no path is given."""
    return Store(spark, resolve_output_path(spark, path, label))
