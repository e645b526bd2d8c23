"""Detect near-duplicate embeddings by prefiltering with binary codes and verifying with exact cosine similarity.

The distinct vectors of one label form a search *space*. Real embeddings share a large common component, so the search
uses *residuals*: each unit vector minus the mean of its space. This preserves pairwise distances.

A large space is partitioned into cells around random directions from the mean, and large cells are split into tiles, so
no task holds more than one tile. Each vector is indexed in one tile, and its residual's code probes every tile of the
cells that could contain a neighbour. The full vector is only sent to tiles where the `binary_codes` confidence bound
leaves a candidate, and only candidates are verified. Tasks emit counts and star-shaped spanning trees, never all pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import binary_codes
from fleetgauge.llm.corpus import deduplicate_by_id
from fleetgauge.llm.linking import DuplicateGroups, SpanningForest, components
from fleetgauge.llm.tasks import (
    Batches,
    map_batches,
    runs,
    to_lists,
    to_matrix,
    column_to_numpy,
    probe_shards,
)
from fleetgauge.llm.texts import Texts, sizes_to_bounds
from fleetgauge.primitives.joins import salted_join, union_by_name
from fleetgauge.session import checkpoint_iteration

# Assigning a vector costs one dot product per cell. Beyond this cap, cells grow larger and split into more tiles.
MAX_CELLS = 16_384

# Approximate number of pairs that a task compares in one matrix multiplication.
MAX_PAIRS_PER_BLOCK = 1 << 20

# Above this fraction of candidate pairs in a block, a dense matrix multiplication is cheaper than gathering them.
DENSE_SHARE = 1 / 64

_TILE_KEY = ["space", "cell", "tile"]
_CODE_COLUMNS = ["node", "code", "factor", "radius"]
_MATCH_SCHEMA = pa.schema(dict.fromkeys(["low", "high", "node", "n_near"], pa.int64()))


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    A pair exactly at the `threshold` (above 0) is missed only if its estimate is off by `code_sigmas` standard
    deviations, or if its difference vector crosses a cell boundary by `cell_sigmas` standard deviations. The default
    miss rate is about 2 in 10,000, and far lower for closer pairs. Pairs below the threshold are never linked.

    All cells meet near the mean, so the probe margin shrinks with the residual norm, down to `least_cell_sigmas`. At a
    mean cosine of 0.7, this halves the pairs to estimate and misses 1 in 100 of those exactly at the threshold.
    """

    threshold: float = 0.93
    code_sigmas: float = 6.0
    cell_sigmas: float = 4.0
    tile_size: int = 2048
    least_cell_sigmas: float = 3.0


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _digest() -> Column:
    """Return a SHA-256 digest of the row's label and exact embedding values, for use as a join key."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(F.col("label").cast("string"), "embedding")), 256)
    )


def _units(batch: pa.RecordBatch) -> np.ndarray:
    return binary_codes.normalize_rows(to_matrix(batch["embedding"]))


def _split_into_blocks(batch: pa.RecordBatch, pairs_per_row: int) -> Batches:
    block_size = max(MAX_PAIRS_PER_BLOCK // pairs_per_row, 1)
    return (
        batch[start : start + block_size] for start in range(0, len(batch), block_size)
    )


def _residuals(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit direction and the norm of each residual. Zero residuals get an arbitrary direction."""
    residuals = _units(batch) - to_matrix(batch["mean"])
    radii = np.linalg.norm(residuals, axis=1)
    residuals[radii == 0, 0] = 1
    return binary_codes.rotate(binary_codes.normalize_rows(residuals)), radii.astype(
        np.float32
    )


@lru_cache(maxsize=2)
def _random_directions(n_dimensions: int) -> np.ndarray:
    samples = np.random.default_rng(binary_codes.SEED + 1).standard_normal(
        (MAX_CELLS, n_dimensions), np.float32
    )
    return samples / np.linalg.norm(samples, axis=1, keepdims=True)


def _assign_cells(
    rotated: np.ndarray, n_cells: int, config: SearchConfig
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each rotated residual's assigned cell (its nearest direction) and the cells to probe.

    For two vectors in different cells, their score gaps to each other's cell sum to the dot product of their difference
    and the difference of two random directions. That sum is small for close vectors, and one gap is at most half of it.
    """
    n_dimensions = rotated.shape[1]
    scores = rotated @ _random_directions(n_dimensions)[:n_cells].T
    radii = np.linalg.norm(rotated, axis=1, keepdims=True)
    n_sigmas = np.clip(
        config.cell_sigmas * radii, config.least_cell_sigmas, config.cell_sigmas
    )
    margin = n_sigmas * np.sqrt((1 - config.threshold) / n_dimensions) + 1e-5
    probe_mask = scores >= scores.max(axis=1, keepdims=True) - margin
    return scores.argmax(axis=1), to_lists(
        np.nonzero(probe_mask)[1], sizes_to_bounds(probe_mask.sum(axis=1))
    )


def _build_search_spaces(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the `space` id (minimum node id), `n_cells` and `mean` of the unit vectors per label and dimensionality."""
    space_key = ["label", "n_dimensions"]
    n_cells = F.least(F.ceil(F.count("*") / config.tile_size), F.lit(MAX_CELLS))
    spaces = checkpoint_iteration(
        vectors.groupBy(*space_key).agg(
            F.min("node").alias("space"), n_cells.alias("n_cells")
        )
    )

    def sum_unit_vectors(batches: Batches) -> Batches:
        for (space,), group in runs(batches, ["space"]):
            n_vectors, totals = map(
                sum,
                zip(
                    *((len(batch), _units(batch).sum(axis=0)) for batch in group),
                    strict=True,
                ),
            )
            yield pa.record_batch(
                {"space": [space], "n_vectors": [n_vectors], "totals": [totals]}
            )

    members = (
        salted_join(vectors, spaces, space_key)
        .select("space", "embedding")
        .sortWithinPartitions("space")
    )
    partial_sums = map_batches(
        members, sum_unit_vectors, "space long, n_vectors long, totals array<double>"
    )
    by_axis = partial_sums.select(
        "*", F.posexplode("totals").alias("axis", "total")
    ).groupBy("space", "axis")
    means = by_axis.agg(
        (F.sum("total") / F.sum("n_vectors")).cast("float").alias("value")
    ).groupBy("space")
    mean = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
        "mean"
    )
    return checkpoint_iteration(spaces.join(means.agg(mean), "space"))


def _encode_vectors(distinct_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Add each vector's `space`, residual `code`, `factor` and `radius`, assigned cell (`home`) and `cells` to probe."""
    vectors = distinct_vectors.withColumn("n_dimensions", F.size("embedding"))
    joined = salted_join(
        vectors, _build_search_spaces(vectors, config), ["label", "n_dimensions"]
    )
    by_space = joined.select(
        "space", "n_cells", "node", "n_copies", "embedding", "mean"
    ).sortWithinPartitions("space")

    def encode(batches: Batches) -> Batches:
        for (_, n_cells), group in runs(batches, ["space", "n_cells"]):
            for block in (
                block for batch in group for block in _split_into_blocks(batch, n_cells)
            ):
                rotated, radii = _residuals(block)
                codes, factors = binary_codes.encode(rotated)
                assigned_cells, probe_cells = _assign_cells(
                    rotated * radii[:, None], n_cells, config
                )
                new_columns = [
                    list(map(bytes, codes)),
                    factors,
                    radii,
                    assigned_cells,
                    probe_cells,
                ]
                yield pa.record_batch(
                    [*block.columns, *new_columns],
                    [*block.schema.names, *_CODE_COLUMNS[1:], "home", "cells"],
                )

    new_columns_ddl = (
        "code binary, factor float, radius float, home long, cells array<long>"
    )
    return map_batches(
        by_space, encode, f"{by_space.schema.toDDL()}, {new_columns_ddl}"
    )


class _Tile:
    """An in-memory index of one tile's vectors, probed by query vectors."""

    def __init__(self, indexed: pa.RecordBatch, config: SearchConfig):
        self._residents, self._search = indexed, config
        self._nodes = column_to_numpy(indexed, "node")
        self._units = _units(indexed)
        self._rotated, self._radii = _residuals(indexed)

    def _candidates(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the pairs of queries (rows) and indexed vectors (columns) that pass the confidence bound.

        The required cosine between two residuals follows from the threshold and their radii by the law of cosines.
        """
        codes = np.frombuffer(Texts.of(queries["code"]).data, np.uint8).reshape(
            len(queries), -1
        )
        factors = column_to_numpy(queries, "factor")
        radii = column_to_numpy(queries, "radius")[:, None]
        config = self._search
        # The constants allow for float32 rounding error and avoid dividing by a zero radius.
        numerator = radii**2 + self._radii**2 - 2 * (1 - config.threshold) - 1e-5
        min_cosine = numerator / (2 * radii * self._radii + 1e-12)
        cutoff = binary_codes.cosine_estimate_cutoff(
            factors[:, None],
            self._units.shape[1],
            np.clip(min_cosine, -1, 1),
            config.code_sigmas,
        )
        # The bound is only monotonically increasing for non-negative cosines.
        is_candidate = (min_cosine <= 0) | (
            binary_codes.estimate_cosines(codes, factors, self._rotated) >= cutoff
        )
        return is_candidate & (column_to_numpy(queries, "node")[:, None] != self._nodes)

    def _confirmed(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and tile row indices of candidate pairs whose exact cosine meets the threshold."""
        candidates = self._candidates(block)
        unit_vectors = _units(block)
        query_idx, match_idx = np.nonzero(candidates)
        if len(query_idx) > DENSE_SHARE * candidates.size:
            cosines = (unit_vectors @ self._units.T)[candidates]
        else:
            cosines = np.einsum(
                "ij,ij->i", unit_vectors[query_idx], self._units[match_idx]
            )
        is_match = cosines >= self._search.threshold
        return query_idx[is_match], match_idx[is_match]

    def screen(self, queries: Batches) -> Batches:
        """Yield the tile key and node of each query whose code has at least one candidate in this tile."""
        for batch in queries:
            has_candidate = [
                self._candidates(block).any(axis=1)
                for block in _split_into_blocks(batch, len(self._nodes))
            ]
            yield batch.select([*_TILE_KEY, "node"]).filter(
                np.concatenate(has_candidate)
            )

    def _links(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and tile row indices of verified matches. Each link is emitted once across all tiles."""
        cells, offset = self._residents["cells"], 0
        probe_keys = (
            pc.list_parent_indices(cells).to_numpy() * MAX_CELLS
            + cells.flatten().to_numpy()
        )
        for block in _split_into_blocks(batch, len(self._nodes)):
            query_idx, match_idx = self._confirmed(block)
            # If two vectors probe each other's cells, emit the link only when the query has the smaller node id.
            is_mutual = np.isin(
                match_idx * MAX_CELLS + column_to_numpy(block, "home")[query_idx],
                probe_keys,
            )
            should_emit = ~is_mutual | (
                column_to_numpy(block, "node")[query_idx] < self._nodes[match_idx]
            )
            yield offset + query_idx[should_emit], match_idx[should_emit]
            offset += len(block)

    def confirm(self, queries: Batches) -> Batches:
        """Yield two kinds of rows: spanning forest edges (`low`, `high`) and neighbour counts (`node`, `n_near`)."""
        for batch in queries:
            nodes = np.concatenate([self._nodes, column_to_numpy(batch, "node")])
            n_copies = np.concatenate(
                [
                    column_to_numpy(self._residents, "n_copies"),
                    column_to_numpy(batch, "n_copies"),
                ]
            )
            forest = SpanningForest()
            n_near = np.zeros(len(nodes), np.int64)
            for query_idx, match_idx in self._links(batch):
                query_idx += len(self._nodes)
                forest.add(nodes[query_idx], nodes[match_idx])
                np.add.at(n_near, query_idx, n_copies[match_idx])
                np.add.at(n_near, match_idx, n_copies[query_idx])
            linked, (low, high) = np.flatnonzero(n_near), forest.reduce()
            yield pa.record_batch(
                [low, high, *[pa.nulls(len(low), pa.int64())] * 2], _MATCH_SCHEMA
            )
            yield pa.record_batch(
                [
                    *[pa.nulls(len(linked), pa.int64())] * 2,
                    nodes[linked],
                    n_near[linked],
                ],
                _MATCH_SCHEMA,
            )


def _find_neighbors(distinct_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each linked `node` with its neighbour count (`n_near`) and `component` (null for the component's root)."""
    encoded = checkpoint_iteration(_encode_vectors(distinct_vectors, config))
    assigned = encoded.withColumn("cell", F.col("home"))
    tiles = checkpoint_iteration(
        assigned.groupBy("space", "cell").agg(
            F.ceil(F.count("*") / config.tile_size).alias("n_tiles")
        )
    )
    indexed = salted_join(assigned, tiles, ["space", "cell"]).withColumn(
        "tile", F.pmod(F.xxhash64("node"), "n_tiles")
    )

    def probe_tiles(
        queries: DataFrame, probe_fn: Callable[[_Tile, Batches], Batches], schema: str
    ) -> DataFrame:
        tagged = union_by_name(
            [
                indexed.withColumn("visitor", F.lit(False)),
                queries.withColumn("visitor", F.lit(True)),
            ]
        )
        return probe_shards(
            tagged,
            _TILE_KEY,
            lambda shard, batches: probe_fn(_Tile(shard, config), batches),
            schema,
        )

    codes = salted_join(
        encoded.select("space", F.explode("cells").alias("cell"), *_CODE_COLUMNS),
        tiles,
        ["space", "cell"],
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    candidates = probe_tiles(
        codes.withColumn("tile", tile_ids),
        _Tile.screen,
        "space long, cell long, tile long, node long",
    )
    vectors = candidates.join(encoded, ["space", "node"])
    matches = checkpoint_iteration(
        probe_tiles(
            vectors, _Tile.confirm, "low long, high long, node long, n_near long"
        )
    )
    neighbor_counts = (
        matches.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("n_near").alias("n_near"))
    )
    return neighbor_counts.join(
        components(matches.where(F.col("low").isNotNull())), "node", "left"
    )


def embedding_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`, `label`) of equal label and dimensionality whose cosine meets the threshold.

    Returns one row per vector: `vec_id`, `n_links` (the number of directly linked vectors, including exact duplicates),
    `component_id` (the minimum id in its connected component) and `kept` (whether `vec_id` equals `component_id`).
    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Rows with a null id are dropped, and the rest are deduplicated by id (`deduplicate_by_id`). Other columns
    are ignored regardless of their names, and empty input produces empty output.
    """
    projected = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label"
    )
    vectors = deduplicate_by_id(projected, "vec_id", "embedding")
    can_link = F.col("label").isNotNull() & _is_valid_vector(F.col("embedding"))
    groups = DuplicateGroups(
        vectors.where(can_link).withColumn("digest", _digest()),
        "vec_id",
        "digest",
        ["label", "embedding"],
    )
    linked = groups.with_results(
        _find_neighbors(groups.distinct.drop("digest"), config)
    ).select(
        "vec_id",
        (F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    unlinkable = vectors.where(~can_link).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(unlinkable).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )
