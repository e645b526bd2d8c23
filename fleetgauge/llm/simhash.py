"""Near-duplicate detection using SimHash (Charikar, 2002) and exact radius search with vantage-point trees.

A tree built from a sample partitions the distinct fingerprints into shards. Each fingerprint is indexed in one home
shard and probes other shards whose boundary is within the search radius. Each shard builds a local tree and queries
it with its own fingerprints and the incoming probes. The sample affects only shard balance, not the result.
"""

import math
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    deterministic_uniform,
)
from fleetgauge.llm.linking import DuplicateGroups, SpanningForest, components
from fleetgauge.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    shuffle_partitions,
    column_to_numpy,
    probe_shards,
)
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.vantage_tree import VantageTree, distance
from fleetgauge.session import checkpoint_iteration

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Target one shard per shuffle partition, with the number of fingerprints per shard clamped to this range.
# Larger shards are cheaper because each additional split adds cross-shard probes.
SHARD_SIZES = (4096, 2_000_000)

# Sample size for the sharding tree: fingerprints per shard, and the overall cap.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 2_000_000

LEAF_SIZE = 32
MAX_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes, including repeats.

    The text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than `shingle_words` words forms a
    single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text as a signed 64-bit integer."""

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            np.fromiter(
                (fingerprint(text, shingle_words) for text in texts), np.uint64
            ).view(np.int64)
        )

    return docs.select(
        "doc_id", apply_text_udf(compute_fingerprints, "long").alias("fingerprint")
    )


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return column_to_numpy(batch, "fingerprint").view(np.uint64)


def _build_sharding_tree(points: DataFrame, shard_size: int | None) -> VantageTree:
    n_points = max(points.count(), 1)
    shard_size = shard_size or np.clip(
        n_points / shuffle_partitions(points), *SHARD_SIZES
    )
    sample_fraction = min(SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE / n_points, 1.0)
    sample = (
        points.where(
            deterministic_uniform("fingerprint", "vantage points") < sample_fraction
        )
        .select("fingerprint")
        .toArrow()
    )
    return VantageTree(
        np.sort(sample[0].to_numpy()).view(np.uint64),
        math.ceil(sample_fraction * shard_size),
    )


def link_similar_fingerprints(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (`low` < `high`) connecting exactly the `node`s whose distinct `fingerprint`s match transitively.

    Finds every pair within Hamming distance `max_distance`. Each task emits only a spanning star forest of its pairs.
    """
    sharding_tree = _build_sharding_tree(points, shard_size)

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            home_shards = sharding_tree.leaf_of(_unsigned_fingerprints(batch))
            for point_idx, shard_ids in sharding_tree.leaves_near(
                _unsigned_fingerprints(batch), max_distance
            ):
                # Both points of a matching pair are within range of the other's shard, so probe in one direction only.
                routed_batch = batch.take(point_idx).append_column(
                    "shard", pa.array(shard_ids)
                )
                yield routed_batch.append_column(
                    "visitor", pa.array(shard_ids != home_shards[point_idx])
                ).filter(shard_ids >= home_shards[point_idx])

    def search_shard(build_batch: pa.RecordBatch, probe_batches: Batches) -> Batches:
        build_fingerprints = _unsigned_fingerprints(build_batch)
        build_nodes = column_to_numpy(build_batch, "node")
        tree = VantageTree(build_fingerprints, LEAF_SIZE)
        leaf_members = np.array([np.resize(leaf, LEAF_SIZE) for leaf in tree.leaves])
        leaf_fingerprints = build_fingerprints[leaf_members]
        for batch in chain([build_batch], probe_batches):
            queries = _unsigned_fingerprints(batch)
            query_nodes = column_to_numpy(batch, "node")
            forest = SpanningForest()
            for query_idx, leaf in tree.leaves_near(queries, max_distance):
                distances = distance(leaf_fingerprints[leaf], queries[query_idx, None])
                match_rows, match_cols = np.divmod(
                    np.flatnonzero((distances <= max_distance) & (distances > 0)),
                    LEAF_SIZE,
                )
                forest.add(
                    query_nodes[query_idx[match_rows]],
                    build_nodes[leaf_members[leaf[match_rows], match_cols]],
                )
            yield pa.record_batch(list(forest.reduce()), ["low", "high"])

    schema = "node long, fingerprint long, shard long, visitor boolean"
    routed_df = map_batches(
        points.select("node", "fingerprint"), route_to_shards, schema
    )
    return probe_shards(routed_df, ["shard"], search_shard, "low long, high long")


def simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per document: `doc_id`, `fingerprint`, `component_id` (the component's minimum ID) and `kept`
    (true for the document with that ID). Null, empty and blank texts have fingerprint 0 and are matched normally.
    Rows with a null ID are dropped, and the rest are deduplicated with `deduplicate_by_id`. Texts are read once and
    not shuffled. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    fingerprints_df = checkpoint_iteration(
        fingerprints(deduplicate_by_id(select_id_and_text(docs)), shingle_words)
    )
    duplicate_groups = DuplicateGroups(fingerprints_df, "doc_id", "fingerprint")
    clustered_df = duplicate_groups.with_results(
        components(
            link_similar_fingerprints(
                duplicate_groups.distinct, max_distance, shard_size
            )
        )
    )
    component_id = F.coalesce("component", "node")
    is_canonical = F.col("doc_id") == component_id
    return clustered_df.select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )
