"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's *content* is its UTF-8 bytes with whitespace removed, and its *key* is a 64-bit hash of the content. The
directory maps each key prefix to a bucket. Each task owns a range of buckets and reads their rows in key order. Hash
collisions are resolved by chaining: contents with the same key are compared byte by byte, so they are never conflated.

Splitting a bucket cannot separate duplicates of one text, so a bucket skewed by duplicates gets overflow pages that
are spread across several owner tasks. Each owner stores a content once, and the owners' chains are then merged, again
by comparing bytes. The merge therefore sees at most one row per owner for a text, regardless of its duplicate count.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text, deduplicate_by_id
from fleetgauge.llm.tasks import (
    Batches,
    map_batches,
    shuffle_partitions,
    column_to_numpy,
)
from fleetgauge.llm.texts import WHITE_SPACE, sizes_to_bounds, iter_text_chunks
from fleetgauge.session import create_scratch_folder, checkpoint_iteration

BUCKET_BYTES = 8 << 20

# Approximate maximum bytes sorted per owner task, even if the session has few shuffle partitions.
OWNER_BYTES = 512 << 20

# Estimated per-row overhead, excluding the content.
ROW_BYTES = 64

# The directory is broadcast, so cap it at about a million slots. At this depth, buckets grow instead of splitting,
# which increases task run time but not memory use.
MAX_DEPTH = 20

# Size histograms use this many more prefix bits than the directory, so one aggregation covers that many doublings.
LOOKAHEAD_BITS = 10

_DIRECTORY = "slot long, depth long, bucket long, first_page long, n_pages long"
_PLACE = "page long, owner int, key long, link int"
_ENTRIES = f"{_PLACE}, overflows boolean, doc_id long, n_chars int, content binary, text_sha256 string, bucket long"


def _strip_whitespace(text: Column) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE.decode(), text
    ).cast("binary")


def _key(content: Column | str) -> Column:
    return F.xxhash64(content)


def _leading_bits(key: Column | str, n_bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - n_bits)


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory with one slot per `depth`-bit key prefix, storing the local depth of its bucket."""

    local_depths: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot, numbered in key order."""
        slots_per_bucket = 1 << (self.depth - self.local_depths)
        return np.cumsum(np.arange(len(self.local_depths)) % slots_per_bucket == 0) - 1

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Sum a key-prefix histogram by bucket. The prefixes must have at least `depth` bits."""
        return np.bincount(
            self.buckets, histogram.reshape(len(self.local_depths), -1).sum(axis=1)
        )

    def split(self, overfull: np.ndarray) -> Self:
        """Split the flagged buckets on the next bit, doubling the directory if any of them has only one slot."""
        depths = self.local_depths + overfull[self.buckets]
        return type(self)(np.repeat(depths, 2) if depths.max() > self.depth else depths)


def _grow_directory(
    entries: DataFrame, bucket_bytes: int
) -> tuple[Directory, np.ndarray, float]:
    """Repeatedly split overfull multi-key buckets. Return the directory, pages per bucket and total bytes."""
    size = F.octet_length("content").cast("long") + ROW_BYTES
    key_sizes = checkpoint_iteration(
        entries.groupBy("key").agg(
            F.max(size).alias("once"), F.sum(size).alias("with_copies")
        )
    )
    directory = Directory(np.ones(2, np.int64))
    prefix_bits = 1
    while True:
        if directory.depth == prefix_bits < MAX_DEPTH:
            prefix_bits = min(prefix_bits + LOOKAHEAD_BITS, MAX_DEPTH)
            by_prefix = key_sizes.groupBy(_leading_bits("key", prefix_bits))
            prefix_stats = by_prefix.agg(
                F.count("*"), F.sum("once"), F.sum("with_copies")
            ).toArrow()
            n_keys, distinct_bytes, total_bytes = histograms = np.zeros(
                (3, 1 << prefix_bits)
            )
            histograms[:, prefix_stats[0].to_numpy()] = [
                column.to_numpy() for column in prefix_stats.columns[1:]
            ]
        overfull = (directory.totals(distinct_bytes) > bucket_bytes) & (
            directory.totals(n_keys) > 1
        )
        overfull[directory.buckets[directory.local_depths == MAX_DEPTH]] = False
        if not overfull.any():
            page_bytes = np.maximum(directory.totals(distinct_bytes), bucket_bytes)
            n_pages = np.maximum(
                np.rint(directory.totals(total_bytes) / page_bytes), 1
            ).astype(np.int64)
            return directory, n_pages, total_bytes.sum()
        directory = directory.split(overfull)


def _number_distinct_contents(
    rows: DataFrame, key_cols: list[str], index_col: str
) -> DataFrame:
    """Number the distinct `content` values in each run of equal `key_cols`, and null out repeated contents.

    Only the current collision chain is held in memory, which is a single content unless hashes collide.
    """

    def assign_chain_indices(batches: Batches) -> Batches:
        current_key, chain = None, []
        for batch in batches:
            for span, contents in iter_text_chunks(batch["content"]):
                chunk, indices, deduped_contents = batch[span], [], []
                for content, *key in zip(
                    contents,
                    *(column_to_numpy(chunk, name).tolist() for name in key_cols),
                    strict=True,
                ):
                    if key != current_key:
                        current_key, chain = key, []
                    is_new = content not in chain
                    if is_new:
                        chain.append(content)
                    indices.append(chain.index(content))
                    deduped_contents.append(content if is_new else None)
                chunk = chunk.drop_columns("content").append_column(
                    index_col, pa.array(indices, pa.int32())
                )
                yield chunk.append_column(
                    "content", pa.array(deduped_contents, pa.binary())
                )

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in rows.dtypes if name != "content"
    )
    return map_batches(
        rows,
        assign_chain_indices,
        f"{passthrough_schema}, {index_col} int, content binary",
    )


class DuplicateIndex:
    """Hash index stored in a shared folder as two Parquet tables: `directory`, and `entries` partitioned by bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self.directory = spark.read.schema(_DIRECTORY).parquet(f"{path}/directory")
        self.entries = spark.read.schema(_ENTRIES).parquet(f"{path}/entries")

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
    ) -> Self:
        """Index all documents in a new folder, by default in shared scratch storage. Texts are shuffled once."""
        spark = docs.sparkSession
        path = path or create_scratch_folder(spark, "duplicate-index")
        entries = (
            deduplicate_by_id(select_id_and_text(docs))
            .select(
                "doc_id",
                F.length("text").alias("n_chars"),
                _strip_whitespace(F.col("text")).alias("content"),
            )
            .withColumn("key", _key("content"))
        )
        directory, n_pages, n_bytes = _grow_directory(entries, bucket_bytes)
        buckets = directory.buckets
        page_offsets = sizes_to_bounds(n_pages)
        slots = {
            "slot": np.arange(len(buckets)),
            "depth": np.full(len(buckets), directory.depth),
            "bucket": buckets,
            "first_page": page_offsets[buckets],
            "n_pages": n_pages[buckets],
        }
        slots = spark.createDataFrame(pa.table(slots))
        slots.write.parquet(f"{path}/directory")

        total_pages = int(page_offsets[-1])
        n_partitions = min(
            total_pages, max(shuffle_partitions(docs), math.ceil(n_bytes / OWNER_BYTES))
        )
        page = F.col("first_page") + F.pmod(F.xxhash64("doc_id"), F.col("n_pages"))
        partition_id = (F.col("page") * n_partitions / total_pages).cast("int")
        partitioned = (
            entries.join(
                F.broadcast(slots),
                _leading_bits("key", directory.depth) == F.col("slot"),
            )
            .select(
                "bucket",
                page.alias("page"),
                (F.col("n_pages") > 1).alias("overflows"),
                *entries.columns,
            )
            .repartitionById(n_partitions, partition_id)
            .withColumn("owner", partition_id)
            .sortWithinPartitions("owner", "key", "doc_id")
        )
        indexed = _number_distinct_contents(
            partitioned, ["owner", "key"], "link"
        ).withColumn("text_sha256", F.sha2("content", 256))
        indexed.write.partitionBy("bucket").parquet(
            f"{path}/entries", compression="zstd"
        )
        return cls(spark, path)

    def find(self, text: str) -> DataFrame:
        """Return the `doc_id` of each document equal to `text`, ignoring whitespace. Reads only the text's bucket."""
        content = _strip_whitespace(F.lit(text))
        depth = self.directory.first()["depth"]
        bucket = self.directory.where(
            F.col("slot") == _leading_bits(_key(content), depth)
        ).first()["bucket"]
        chains = self.entries.where(
            (F.col("bucket") == bucket) & (F.col("key") == _key(content))
        )
        return chains.join(
            chains.where(F.col("content") == content), ["owner", "link"], "left_semi"
        ).select("doc_id")

    def groups(self) -> DataFrame:
        """Return the duplicate groups (see `exact_duplicates`). Contents are read only for overflow pages."""
        join_keys = ["owner", "key", "link"]
        overflow = self.entries.where(
            F.col("overflows") & F.col("content").isNotNull()
        ).select(*join_keys, "content")
        merged = _number_distinct_contents(
            overflow.repartition("key").sortWithinPartitions("key", *join_keys),
            ["key"],
            "merged_link",
        )
        keep_order = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")
        # After pre-aggregation, each window partition has one row per owner, regardless of the duplicate count.
        window = Window.partitionBy("key", F.coalesce("merged_link", "link"))
        group_stats = (
            self.entries.groupBy(*join_keys)
            .agg(
                F.count("*").alias("n"),
                F.min(keep_order).alias("best"),
                F.max("text_sha256").alias("text_sha256"),
            )
            .join(merged.drop("content"), join_keys, "left")
            .withColumns(
                {
                    "keep_id": F.min("best").over(window)["doc_id"],
                    "group_size": F.sum("n").over(window),
                }
            )
        )
        is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        members = self.entries.select(*join_keys, "doc_id").join(group_stats, join_keys)
        return members.select(
            "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
        )


def exact_duplicates(
    docs: DataFrame, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose full texts are identical after removing ASCII whitespace.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, and the `text_sha256` of the stripped
    text. Each group keeps the text with the most code points, breaking ties by lowest id. Null, empty and blank texts
    form one group. Rows with a null id are dropped, and the rest are deduplicated by id (`deduplicate_by_id`).
    Other columns are ignored regardless of name, and empty input produces an empty result.

    The index is persisted at `path` and can be reopened with `DuplicateIndex`. If no path is given, the index is
    deleted when the application exits.
    """
    return DuplicateIndex.build(docs, path, bucket_bytes).groups()
