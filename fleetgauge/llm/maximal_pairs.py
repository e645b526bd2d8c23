"""Find adjacent or overlapping maximal pairs with a bottom-up traversal of the LCP-interval tree.

Two equal substrings form a *maximal pair* if both their preceding and their following words differ. Suffixes from
different children of an LCP interval are already right-maximal, so it is enough to pair those with different
preceding words (Abouelhoda, Kurtz and Ohlebusch, 2004). Keeping positions sorted and always probing the larger set
with the smaller one finds only the pairs within a bounded distance (Brodal et al., 1999).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np

# (first position, distance to the second position, match length in words)
Pair = tuple[int, int, int]

# List insertion shifts all later elements, so only lists shorter than this accept new positions.
OPEN_POSITIONS = 8192


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor.

    The last symbol must be unique. Suffixes are ranked by prefix doubling (Manber and Myers, 1993), and LCP lengths
    are then derived from the rank arrays, longest prefixes first.
    """
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max(initial=-1) < len(symbols) - 1:
        width = 1 << len(ranks) - 1
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-width] |= ranks[-1][width:]
        ranks.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks.pop())
    lcp = np.zeros(len(symbols), np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (rank[order[:-1] + lcp[1:]] == rank[order[1:] + lcp[1:]]).astype(
            np.int64
        ) << power
    return order, lcp


class _ClassLists:
    """A sorted list of positions, plus one sorted list per preceding word (left-context class)."""

    def __init__(self, position: int, prev_word: int):
        self.positions = [position]
        self.classes = {prev_word: [position]}

    def insert(self, position: int, prev_word: int) -> None:
        insort(self.positions, position)
        insort(self.classes.setdefault(prev_word, []), position)

    def absorb(self, other: Self) -> None:
        """Merge in all positions from `other`. Python's sort merges two sorted runs in linear time."""
        self.positions = sorted(self.positions + other.positions)
        for prev_word, positions in other.classes.items():
            self.classes[prev_word] = sorted(
                self.classes.get(prev_word, []) + positions
            )

    def others_between(self, first: int, last: int, prev_word: int) -> Iterator[int]:
        """Yield positions in [first, last] not preceded by `prev_word`, skipping excluded runs by binary search."""
        positions = self.positions
        excluded = self.classes.get(prev_word, [])
        i, j, j_end = (
            bisect_left(positions, first),
            bisect_left(excluded, first),
            bisect_right(excluded, last),
        )
        for _ in range(bisect_right(positions, last) - i - (j_end - j)):
            n_skipped = bisect_left(
                range(j_end - j),
                True,
                key=lambda step: positions[i + step] != excluded[j + step],
            )
            yield positions[i + n_skipped]
            i, j = i + n_skipped + 1, j + n_skipped


class _Interval:
    """The suffix positions under an LCP-interval tree node, stored in tiers of `_ClassLists`.

    Only the last tier accepts inserts. When it is full, equal-sized tiers are merged using the logarithmic method
    (Bentley and Saxe, 1980), which keeps both the tier count and the number of moves per position small.
    """

    def __init__(self, position: int, prev_word: int):
        self.tiers = [_ClassLists(position, prev_word)]
        self.size = 1

    def members(self) -> list[tuple[int, int]]:
        """Return all (position, preceding word) pairs."""
        return [
            (position, word)
            for tier in self.tiers
            for word, group in tier.classes.items()
            for position in group
        ]

    def add(self, position: int, prev_word: int) -> None:
        tiers = self.tiers
        self.size += 1
        if len(tiers[-1].positions) < OPEN_POSITIONS:
            tiers[-1].insert(position, prev_word)
            return
        while len(tiers) > 1 and len(tiers[-2].positions) == len(tiers[-1].positions):
            full_tier = tiers.pop()
            tiers[-1].absorb(full_tier)
        tiers.append(_ClassLists(position, prev_word))


def _merge(
    interval: _Interval, other: _Interval, depth: int, pairs: list[Pair]
) -> _Interval:
    """Merge two intervals with an LCP of exactly `depth`, adding adjacent or overlapping maximal pairs to `pairs`."""
    smaller, larger = (
        (interval, other) if interval.size < other.size else (other, interval)
    )
    members = smaller.members()
    for tier in larger.tiers:
        for position, prev_word in members:
            for match_position in tier.others_between(
                position - depth, position + depth, prev_word
            ):
                pairs.append(
                    (
                        min(position, match_position),
                        abs(position - match_position),
                        depth,
                    )
                )
    for position, prev_word in members:
        larger.add(position, prev_word)
    return larger


def close_maximal_pairs(suffixes: Iterable[tuple[int, int, int]]) -> list[Pair]:
    """Return every maximal pair whose distance is at most its match length.

    `suffixes` must be in suffix array order, each given as (position, preceding word, LCP length with the next
    suffix). The LCP length is 0 for the last suffix.
    """
    pairs, ancestors = [], []
    for position, prev_word, lcp in suffixes:
        interval = _Interval(position, prev_word)
        while ancestors and ancestors[-1][0] >= lcp:
            depth, left_siblings = ancestors.pop()
            interval = _merge(left_siblings, interval, depth, pairs)
        if lcp:
            ancestors.append((lcp, interval))
    return pairs
