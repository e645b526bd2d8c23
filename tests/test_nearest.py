"""Tests for nearest-timestamp matching against a brute-force comparison of all pairs."""

import random

from fleetgauge.primitives.nearest import find_nearest_matches
from tests.compare import get_physical_plan, collect_tuples
from tests.fleet import at, create_df


def test_finds_nearest_matches_across_blocks_without_a_join(spark):
    def create_events_df(rows):
        return create_df(
            spark,
            "key int, id long, ts timestamp_ntz",
            [(0, row_id, at(seconds=ts)) for row_id, ts in rows],
        )

    rng = random.Random(3)
    left, right = (
        [(rng.randrange(300), rng.randrange(1500)) for _ in range(400)]
        for _ in range(2)
    )
    expected = {}
    for left_id in {row_id for row_id, _ in left}:
        pairs = [
            (abs(ts - right_ts), right_id)
            for row_id, ts in left
            if row_id == left_id
            for right_id, right_ts in right
        ]
        if (min_distance := min(pairs)[0]) <= 5:
            nearest = {
                right_id for distance, right_id in pairs if distance == min_distance
            }
            expected[left_id] = nearest.pop() if len(nearest) == 1 else None
    matches = find_nearest_matches(
        create_events_df(left), create_events_df(right), ["key"], 5
    )
    assert "Join" not in get_physical_plan(matches)
    assert dict(collect_tuples(matches)) == expected
