"""Tests for the binned range join against a brute-force comparison of every ID with every range."""

import random

from fleetgauge.primitives.ranges import (
    join_ranges_to_bins,
    filter_ranges_containing_ids,
)
from tests.compare import assert_rows
from tests.fleet import create_df

RANGES = "key string, first_id long, last_id long"
IDS = "key string, id long"


def test_returns_exactly_the_ranges_containing_an_id(spark):
    rng = random.Random(0)
    min_long = -(2**63)
    max_long = 2**63 - 1
    centres = [min_long + 500, -16, 0, 4096, 2**32, max_long - 500]
    ids = [
        (rng.choice("ab"), rng.choice(centres) + rng.randint(-500, 500))
        for _ in range(150)
    ]
    starts = [
        (rng.choice("abc"), rng.choice(centres) + rng.randint(-500, 300))
        for _ in range(900)
    ]
    ranges = {
        (key, first, first + rng.choice([0, 1, 15, 16, 17, 200]))
        for key, first in starts
    }
    ranges |= {
        (key, *bounds)
        for key in "ac"
        for bounds in [(min_long, max_long), (5000, 2**31), (5000, 2**32)]
    }
    ranges |= {
        (key, value + offset, value + offset)
        for key, value in ids[:20]
        for offset in (0, -1)
    }
    expected = [
        row
        for row in ranges
        if any(key == row[0] and row[1] <= value <= row[2] for key, value in ids)
    ]
    assert 100 < len(expected) < len(ranges) - 100
    assert_rows(
        filter_ranges_containing_ids(
            create_df(spark, RANGES, list(ranges)),
            create_df(spark, IDS, ids),
            ["key"],
            "id",
        ),
        expected,
    )


def test_joined_row_count_does_not_grow_with_days_or_queries(spark):
    def count_joined_rows(n_days: int, n_queries: int) -> int:
        days = spark.range(n_days).selectExpr(
            "'c' AS key", "id * 100000 AS first_id", "first_id + 99999 AS last_id"
        )
        queries = spark.range(200_000, 200_000 + n_queries).selectExpr(
            "'c' AS key", "id"
        )
        return join_ranges_to_bins(days, queries, ["key"], "id").count()

    assert (
        count_joined_rows(365, 1)
        == count_joined_rows(365, 50_000)
        == count_joined_rows(2000, 50_000)
        <= 4
    )


def test_empty_ranges_or_ids_return_no_rows(spark):
    for ranges, ids in (([], [("a", 1)]), ([("a", 0, 9)], [])):
        assert filter_ranges_containing_ids(
            create_df(spark, RANGES, ranges), create_df(spark, IDS, ids), ["key"], "id"
        ).isEmpty()
