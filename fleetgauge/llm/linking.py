"""Cluster near-duplicate pairs into groups, handling arbitrarily large clusters and sets of exact duplicates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.primitives.graphs import connected_components
from fleetgauge.session import checkpoint_iteration

# Number of salt buckets used when joining results back to rows that share a value.
COPY_LANES = 1024

# Minimum number of new edges a task buffers before compacting them into star graphs.
LINKS_AT_ONCE = 1 << 16


class DuplicateGroups:
    """Groups rows by value so that only one representative per group needs to be compared.

    `distinct` has one row per `value`, with the minimum id as `node`, the row count as `n_copies`, and the
    `payload_cols` that the value identifies. Payload columns are shuffled only once and omitted from `with_results`.
    """

    def __init__(
        self, rows: DataFrame, key: str, value: str, payload_cols: Sequence[str] = ()
    ):
        salted = rows.withColumn("lane", _salt(key))
        aggs = [
            F.min(key).alias("node"),
            F.count("*").alias("n_copies"),
            F.collect_set("lane").alias("lanes"),
        ]
        groups = checkpoint_iteration(
            salted.groupBy(value).agg(
                *aggs, *(F.first(name).alias(name) for name in payload_cols)
            )
        )
        self._rows = salted.drop(*payload_cols)
        self._groups = groups.drop(*payload_cols)
        self._value = value
        self.distinct = groups.drop("lanes")

    def with_results(self, results: DataFrame) -> DataFrame:
        """Return every row with its `node`, `n_copies` and the node's columns from `results` (null if unmatched)."""
        salted_results = (
            self._groups.join(results, "node", "left")
            .withColumn("lane", F.explode("lanes"))
            .drop("lanes")
        )
        return self._rows.join(salted_results, [self._value, "lane"]).drop("lane")


def _salt(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(COPY_LANES)).cast("short")


def spanning_stars(
    source: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest of stars, connecting each component's minimum node to its other nodes."""
    nodes, endpoints = np.unique(np.concatenate([source, other]), return_inverse=True)
    root, (source, other) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (unmerged := source != other).any():
        source, other = source[unmerged], other[unmerged]
        np.minimum.at(root, np.maximum(source, other), np.minimum(source, other))
        while (root != root[root]).any():
            root = root[root]
        source, other = root[source], root[other]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[root[leaves]], nodes[leaves]


class SpanningForest:
    """Buffers edges and compacts them into spanning stars, so a dense component needs only one edge per node."""

    def __init__(self):
        self._stars = np.zeros((2, 0), np.int64)
        self._new = []
        self._n_new = 0

    def add(self, source: np.ndarray, other: np.ndarray) -> None:
        if len(source):
            self._new.append((source, other))
            self._n_new += len(source)
        # Compaction rescans all existing edges, so wait for as many new ones to keep the total cost linear.
        if self._n_new > max(self._stars.shape[1], LINKS_AT_ONCE):
            self.reduce()

    def reduce(self) -> np.ndarray:
        """Compact all edges into stars and return them as two rows: lower endpoints and higher endpoints."""
        self._stars = np.array(
            spanning_stars(*np.concatenate([self._stars, *self._new], axis=1))
        )
        self._new, self._n_new = [], 0
        return self._stars


def components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`low` < `high`) to its connected component's minimum node, omitting self-mappings."""
    return connected_components(
        checkpoint_iteration(edges.select("low", "high").distinct()), []
    )
