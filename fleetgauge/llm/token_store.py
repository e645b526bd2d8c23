"""Tokenized documents stored as raw binary shards, with constant-time lookup by document ID.

Directory layout:

- `shards/*.ids`: token IDs only, with documents in ascending `doc_id` order. Values are little-endian uint16, or
  uint32 if the vocabulary requires it. Training jobs can memory-map these files directly.
- `index/*.mph`: index parts, hash-partitioned by document ID. Each holds the pilots of a minimal perfect hash,
  followed by one `ENTRY` per slot. The entry's fingerprint is used to reject IDs that are not in the store.
- `documents/`: a Parquet table listing the stored documents.
- `manifest.json`: the names and sizes of the files above. Written last as the commit marker for the store.

Each task attempt writes uniquely named files, and the manifest lists only those from attempts that Spark accepted.
Executor loss or speculative execution can therefore leave orphan files but cannot corrupt the store.
"""

import json
import math
import uuid
from dataclasses import asdict, dataclass
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import FileSystem
from fleetgauge.llm import perfect_hash
from fleetgauge.llm.corpus import select_id_and_text, deduplicate_by_id
from fleetgauge.llm.perfect_hash import FINGERPRINT_SEED, PART_SEED, PILOT_TYPE
from fleetgauge.llm.shared_files import create_file, open_file
from fleetgauge.llm.tasks import (
    Batches,
    map_batches,
    runs,
    shuffle_partitions,
    column_to_numpy,
)
from fleetgauge.llm.texts import sizes_to_bounds, iter_chunk_slices, iter_text_chunks
from fleetgauge.llm.tokenizing import EncodedTexts, Encoder, encoder_for, read_tokenizer
from fleetgauge.session import create_scratch_folder

# Offsets and lengths are measured in tokens, not bytes.
ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)

# Each index part is built in memory by a single task. Target one part per shuffle partition for parallelism, with
# the number of keys per part clamped to this range.
PART_SIZES = (4096, 2_000_000)

# Use at least one shard per this many bytes of input text.
SHARD_TEXT_BYTES = 512 << 20

_DOCUMENTS = "doc_id long, file string, offset long, n_tokens long"


def _read_array(
    file: pa.NativeFile, kind: np.dtype, first: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read `count` values of dtype `kind` starting at index `first`. Raise `ValueError` if the file is truncated."""
    start = byte_offset + int(first) * kind.itemsize
    size = int(count) * kind.itemsize
    return np.frombuffer(file.read_at(size, start), kind, count)


def _entries_offset(n_keys: int) -> int:
    return perfect_hash.n_buckets(n_keys) * PILOT_TYPE.itemsize


def _partition_by_index_part(rows: DataFrame, n_parts: int) -> DataFrame:
    """Add an index `part` column by hashing `doc_id`, and repartition by it."""

    def add_part(batches: Batches) -> Batches:
        for batch in batches:
            parts = perfect_hash.hash_to_range(
                column_to_numpy(batch, "doc_id"), PART_SEED, n_parts
            )
            yield batch.append_column("part", pa.array(parts))

    return _partition_by_file(
        map_batches(rows, add_part, f"{rows.schema.toDDL()}, part long"),
        n_parts,
        "part",
    )


def _partition_by_file(
    rows: DataFrame, n_files: int, file: str, *sort_cols: str
) -> DataFrame:
    """Create one sorted partition per file number. Hash partitioning would spread files unevenly across tasks."""
    return rows.repartitionById(
        max(n_files, 1), F.col(file).cast("int")
    ).sortWithinPartitions(file, *sort_cols)


@dataclass(frozen=True)
class TokenStore:
    """Store manifest listing the file and token count of each shard, and the file and key count of each index part."""

    uri: str
    id_type: str
    shards: list[tuple[str, int]]
    index_parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, uri: str) -> Self:
        """Open the store at a URI or absolute local path. Neither this method nor `get` requires a Spark session."""
        with open_file(f"{uri}/manifest.json") as file:
            return cls(**json.loads(file.read()) | {"uri": uri})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Takes three reads: pilot, index entry and tokens."""
        key = np.array([doc_id], np.int64)
        name, n_keys = self.index_parts[
            perfect_hash.hash_to_range(key, PART_SEED, len(self.index_parts))[0]
        ]
        if not n_keys:
            return None
        with open_file(f"{self.uri}/{name}") as index_file:
            pilot = _read_array(
                index_file, PILOT_TYPE, perfect_hash.bucket_of(key, n_keys)[0], 1
            )
            [entry] = _read_array(
                index_file,
                ENTRY,
                perfect_hash.slot_of(key, pilot, n_keys)[0],
                1,
                _entries_offset(n_keys),
            )
        if entry["fingerprint"] != perfect_hash.splitmix64(key, FINGERPRINT_SEED)[0]:
            return None
        with open_file(f"{self.uri}/{self.shards[entry['shard']][0]}") as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def doc_ids(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_DOCUMENTS)
            .parquet(f"{unquote(self.uri)}/documents")
            .select("doc_id")
        )

    def fetch(self, requested_df: DataFrame) -> DataFrame:
        """Look up each row's `doc_id` in the index and read the document's tokens from its shard.

        Returns `doc_id`, `start` (the global token offset), `n_tokens`, and `ids` as little-endian 32-bit integers.
        Null and unknown document IDs are dropped. Duplicate IDs produce duplicate rows.
        """
        keys_df = requested_df.select(
            F.col("doc_id").cast("long").alias("doc_id")
        ).dropna()
        schema = "doc_id long, shard long, offset long, n_tokens long"
        locations_df = map_batches(
            _partition_by_index_part(keys_df, len(self.index_parts)),
            self._locate,
            schema,
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            _partition_by_file(locations_df, len(self.shards), "shard", "offset"),
            self._load,
            schema,
        )

    def _locate(self, batches: Batches) -> Batches:
        for (part,), part_batches in runs(batches, ["part"]):
            name, n_keys = self.index_parts[part]
            if not n_keys:
                continue
            with open_file(f"{self.uri}/{name}") as index_file:
                pilots = _read_array(
                    index_file, PILOT_TYPE, 0, perfect_hash.n_buckets(n_keys)
                )
                entries = _read_array(
                    index_file, ENTRY, 0, n_keys, _entries_offset(n_keys)
                )
            for batch in part_batches:
                keys = column_to_numpy(batch, "doc_id")
                candidates = entries[
                    perfect_hash.slot_of(
                        keys, pilots[perfect_hash.bucket_of(keys, n_keys)], n_keys
                    )
                ]
                locations = {
                    name: candidates[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                is_stored = candidates["fingerprint"] == perfect_hash.splitmix64(
                    keys, FINGERPRINT_SEED
                )
                yield pa.record_batch({"doc_id": keys, **locations}).filter(is_stored)

    def _load(self, batches: Batches) -> Batches:
        token_dtype = np.dtype(self.id_type)
        shard_starts = sizes_to_bounds([size for _, size in self.shards])
        for (shard,), shard_batches in runs(batches, ["shard"]):
            with open_file(f"{self.uri}/{self.shards[shard][0]}") as file:
                for batch in shard_batches:
                    offsets, sizes = column_to_numpy(batch, "offset"), column_to_numpy(
                        batch, "n_tokens"
                    )
                    for row_slice in iter_chunk_slices(sizes * token_dtype.itemsize):
                        encoded = _read_spans(
                            file, token_dtype, offsets[row_slice], sizes[row_slice]
                        )
                        starts = shard_starts[shard] + offsets[row_slice]
                        columns = [
                            batch["doc_id"][row_slice],
                            starts,
                            sizes[row_slice],
                            encoded.to_arrow(),
                        ]
                        yield pa.record_batch(
                            columns, ["doc_id", "start", "n_tokens", "ids"]
                        )


def _read_spans(
    file: pa.NativeFile, token_dtype: np.dtype, offsets: np.ndarray, sizes: np.ndarray
) -> EncodedTexts:
    """Read the given token ranges, coalescing adjacent ranges into a single read."""
    first_indices = np.flatnonzero(
        np.append(True, offsets[1:] != (offsets + sizes)[:-1])
    )
    spans = zip(
        offsets[first_indices], np.add.reduceat(sizes, first_indices), strict=True
    )
    return EncodedTexts(
        np.concatenate([_read_array(file, token_dtype, *span) for span in spans]),
        sizes_to_bounds(sizes),
    )


def _write_shards(
    docs: DataFrame, uri: str, tokenizer_json: str, end_id: int, token_dtype: str
) -> DataFrame:
    """Write one shard per partition of sorted documents and return each document's location."""

    def write_partition(batches: Batches) -> Batches:
        for (partition_id,), partition_batches in runs(batches, ["partition"]):
            name = f"shards/{partition_id:06d}-{uuid.uuid4().hex[:12]}.ids"
            n_written = 0
            with create_file(f"{uri}/{name}") as file:
                for batch in partition_batches:
                    for row_slice, texts in iter_text_chunks(batch["text"]):
                        token_ids, bounds = encoder_for(tokenizer_json).encode(
                            texts, end_id
                        )
                        file.write(token_ids.astype(token_dtype))
                        columns = [
                            batch["doc_id"][row_slice],
                            [name] * len(texts),
                            n_written + bounds[:-1],
                            np.diff(bounds),
                        ]
                        yield pa.record_batch(
                            columns, ["doc_id", "file", "offset", "n_tokens"]
                        )
                        n_written += len(token_ids)

    return map_batches(
        docs.withColumn("partition", F.spark_partition_id()),
        write_partition,
        _DOCUMENTS,
    )


def _write_index(
    documents: DataFrame, uri: str, shards: list[tuple[str, int]]
) -> list[tuple[str | None, int]]:
    n_documents = documents.count()
    shard_names = pa.array([name for name, _ in shards], pa.string())
    n_parts = max(
        math.ceil(
            n_documents
            / np.clip(n_documents / shuffle_partitions(documents), *PART_SIZES)
        ),
        1,
    )

    def write_partition(batches: Batches) -> Batches:
        for (part,), part_batches in runs(batches, ["part"]):
            rows = pa.concat_batches(list(part_batches))
            keys = column_to_numpy(rows, "doc_id")
            pilots = perfect_hash.find_pilots(keys)
            entries = np.empty(len(keys), ENTRY)
            slots = perfect_hash.slot_of(
                keys, pilots[perfect_hash.bucket_of(keys, len(keys))], len(keys)
            )
            entries["fingerprint"][slots] = perfect_hash.splitmix64(
                keys, FINGERPRINT_SEED
            )
            entries["shard"][slots] = pc.index_in(rows["file"], shard_names).to_numpy()
            entries["n_tokens"][slots] = column_to_numpy(rows, "n_tokens")
            entries["offset"][slots] = column_to_numpy(rows, "offset")
            name = f"index/{part:06d}-{uuid.uuid4().hex[:12]}.mph"
            with create_file(f"{uri}/{name}") as file:
                file.write(pilots.tobytes() + entries.tobytes())
            yield pa.record_batch(
                {"part": [part], "file": [name], "n_keys": [len(keys)]}
            )

    parts_df = map_batches(
        _partition_by_index_part(documents, n_parts),
        write_partition,
        "part long, file string, n_keys long",
    )
    parts = {part: (name, n_keys) for part, name, n_keys in parts_df.collect()}
    return [parts.get(part, (None, 0)) for part in range(n_parts)]


def _estimate_shard_count(docs: DataFrame) -> int:
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_partitions(docs), math.ceil(n_bytes / SHARD_TEXT_BYTES))


def write_token_store(
    docs: DataFrame,
    end_id: int,
    path: str | None = None,
    tokenizer_path: str | None = None,
    n_shards: int | None = None,
) -> TokenStore:
    """Tokenize each full text, append `end_id`, and write a new store to `path` (a temporary directory by default).

    Null or empty text is stored as just `end_id`. Rows with a null ID are dropped, and the rest are deduplicated with
    `deduplicate_by_id`. Extra columns are ignored regardless of name, and empty input produces an empty store.

    Texts are range-partitioned by `doc_id` into `n_shards` shards in a single shuffle. The default is one shard per
    shuffle partition, or more for large inputs. The path must be accessible to both Spark and Arrow.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    path = path or create_scratch_folder(spark, "token-store")
    filesystem = FileSystem(spark, path)
    uri = filesystem.uri_of(path)
    token_dtype = (
        "<u2" if max(Encoder(tokenizer_json).n_ids - 1, end_id) < 1 << 16 else "<u4"
    )

    docs = deduplicate_by_id(select_id_and_text(docs))
    partitioned_df = docs.repartitionByRange(
        n_shards or _estimate_shard_count(docs), "doc_id"
    )
    locations_df = _write_shards(
        partitioned_df.sortWithinPartitions("doc_id"),
        uri,
        tokenizer_json,
        end_id,
        token_dtype,
    )
    locations_df.write.parquet(f"{path}/documents")
    documents = spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")
    shard_stats = (
        documents.groupBy("file")
        .agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
        .collect()
    )
    shards = [
        (row["file"], row["size"])
        for row in sorted(shard_stats, key=lambda row: row["first"])
    ]

    store = TokenStore(uri, token_dtype, shards, _write_index(documents, uri, shards))
    filesystem.publish(f"{path}/manifest.json", json.dumps(asdict(store), indent=1))
    return store
