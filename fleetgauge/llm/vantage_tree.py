"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator

import numpy as np

# Maximum number of (query, node) pairs processed in one batch during a search.
VISITS_AT_ONCE = 8192


def distance(fingerprints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ other)


class VantageTree:
    """Recursively partitions distinct unsigned fingerprints by whether they lie within a radius of a vantage point.

    `leaves` holds the indices of each leaf's points. The leaves partition the entire fingerprint space, so a tree
    built from a sample can shard the full corpus.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        rng = np.random.default_rng(0)
        self.leaves: list[np.ndarray] = []
        # An internal node stores its vantage point, radius and inner child index. The outer child has the next index.
        # A leaf stores the bitwise complement of its leaf index instead of a child index.
        nodes, members = [], [np.arange(len(points))]
        while len(nodes) < len(members):
            indices, members[len(nodes)] = members[len(nodes)], None
            if len(indices) <= leaf_size:
                nodes.append((0, 0, ~len(self.leaves)))
                self.leaves.append(indices)
                continue
            vantage = points[indices[rng.integers(len(indices))]]
            distances = distance(points[indices], vantage)
            n_within = np.cumsum(np.bincount(distances))[:-1]
            radius = np.abs(2 * n_within - len(indices)).argmin()
            nodes.append((vantage, radius, len(members)))
            members += [indices[distances <= radius], indices[distances > radius]]
        vantages, radii, inner = zip(*nodes, strict=True)
        self._vantage = np.array(vantages, np.uint64)
        self._radius = np.array(radii)
        self._inner = np.array(inner)

    def leaves_near(
        self, queries: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaf indices) for leaves that may hold a point within `reach` of a query.

        By the triangle inequality, such a point's distance from a vantage point differs from the query's by at most
        `reach`. A branch is pruned only if this bound rules it out, so no match is missed. Dense clusters allow little
        pruning, so the search is depth-first and holds about one batch per level, however many leaves a query reaches.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query, node = stack.pop()
            if len(query) > VISITS_AT_ONCE:
                stack += zip(
                    np.array_split(query, 2), np.array_split(node, 2), strict=True
                )
                continue
            inner = self._inner[node]
            is_leaf = inner < 0
            if is_leaf.any():
                yield query[is_leaf], ~inner[is_leaf]
            if not is_leaf.all():
                margin = (
                    distance(queries[query], self._vantage[node]) - self._radius[node]
                )
                visit_inner = ~is_leaf & (margin <= reach)
                visit_outer = ~is_leaf & (margin > -reach)
                stack.append(
                    (
                        np.append(query[visit_inner], query[visit_outer]),
                        np.append(inner[visit_inner], inner[visit_outer] + 1),
                    )
                )

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each fingerprint belongs to."""
        leaf_indices = np.empty(len(queries), np.int64)
        for query, leaf in self.leaves_near(queries, 0):
            leaf_indices[query] = leaf
        return leaf_indices
