"""Tests for the primitives against brute-force Python implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.primitives import forests, graphs, intervals, joins, ordering
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.fleet import at, create_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, configure, how):
    configure(NO_BROADCAST_CONF)
    df = create_df(
        spark,
        "key int, n int",
        [(key, n) for n in range(60) for key in (1, 1, n, None)],
    )
    lookup = create_df(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, None), (None, "c"), (99, "d")],
    )
    assert_rows(
        joins.salted_join(df, lookup, ["key"], how), df.join(lookup, ["key"], how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, configure):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure(NO_BROADCAST_CONF | no_coalesce_conf)
    df = spark.range(9000).withColumn("key", F.lit(1))
    joined = joins.salted_join(df, create_df(spark, "key int", [(1,)]), ["key"])
    assert (
        max(
            size
            for _, size in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2500
    )


def test_key_filter_broadcasts_only_small_key_sets(spark, configure, monkeypatch):
    configure(NO_BROADCAST_CONF)
    df, keys = spark.range(10), spark.range(2, 8, 2)
    under_limit = joins.KeyFilter(keys.union(keys))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    over_limit = joins.KeyFilter(keys)
    assert "Broadcast" in get_physical_plan(
        under_limit.keep(df)
    ) and "Broadcast" not in get_physical_plan(over_limit.keep(df))
    for filtered in (under_limit.keep(df), over_limit.keep(df)):
        assert_rows(filtered, keys)


def test_row_numbers_and_adjacent_timestamps_span_day_boundaries(spark):
    rng = Random(1)
    rows = [
        (key, at(hours=hour), rng.random() < 0.1)
        for key in "ab"
        for hour in rng.sample(range(400), 60)
    ]
    df = create_df(spark, "key string, ts timestamp_ntz, flag boolean", rows)
    df = ordering.with_row_number_by_time(df, ["key"], "ts", "n")
    df = ordering.with_latest_time(df, ["key"], "ts", "latest", F.col("flag"))
    df = ordering.with_next_time(df, ["key"], "ts", "next", F.col("flag"))

    def build_expected_row(key, ts, flag):
        flagged = [
            row_ts for row_key, row_ts, row_flag in rows if row_key == key and row_flag
        ]
        row_number = sum(row_key == key and row_ts < ts for row_key, row_ts, _ in rows)
        latest = max((row_ts for row_ts in flagged if row_ts <= ts), default=None)
        return (
            key,
            ts,
            flag,
            row_number,
            latest,
            min((row_ts for row_ts in flagged if row_ts > ts), default=None),
        )

    assert_rows(df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_ranks_correctly_when_most_scores_tie(spark, configure, k):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("hot" if n % 5 else "cold", n, n % 7 if n % 3 == 0 else 1) for n in range(300)
    ]
    df = create_df(spark, "key string, n int, score int", rows)
    expected = [
        (*row, rank)
        for key in ("hot", "cold")
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == key), key=lambda r: (-r[2], r[1]))[:k],
            start=1,
        )
    ]
    assert_rows(
        ordering.get_top_k_per_group(df, ["key"], [F.desc("score"), F.asc("n")], k),
        expected,
    )


def test_merge_runs_handles_day_boundaries_and_nested_intervals(spark):
    spans = [
        (0, 50, None),
        (10, 11, None),
        (30, 31, None),
        (51, 52, None),
        (53, 53, "x"),
        (54, 60, "x"),
        (62, 62, "x"),
    ]
    rows = [
        (1, at(hours=first), at(hours=last), at(hours=last + 1), kind, 1)
        for first, last, kind in spans
    ]
    schema = "key int, first_ts timestamp_ntz, last_ts timestamp_ntz, reach_ts timestamp_ntz, kind string, n int"
    runs = ordering.merge_runs(
        create_df(spark, schema, rows), ["key"], same=["kind"], measures={"n": F.sum}
    )
    assert_rows(
        runs.select("run_no", "kind", "first_ts", "last_ts", "n"),
        [
            (1, None, at(hours=0), at(hours=52), 4),
            (2, "x", at(hours=53), at(hours=60), 2),
            (3, "x", at(hours=62), at(hours=62), 1),
        ],
    )


@pytest.fixture
def ranges_and_events(spark):
    """Generate ranges from microseconds to months long, with events on and adjacent to their boundaries."""
    rng = Random(2)
    boundaries = sorted(
        {
            at(seconds=round(rng.uniform(0, 10**power), 3))
            for power in range(1, 8)
            for _ in range(8)
        }
    )
    ranges = rng.sample(list(combinations(boundaries, 2)), 150)
    timestamps = [
        ts + timedelta(microseconds=offset)
        for ts in boundaries
        for offset in (-1, 0, 0, 1)
    ]
    timestamps += [
        at(seconds=rng.randrange(10**power)) for power in range(2, 8) for _ in range(60)
    ]
    events = [(ts, rng.randint(-1000, 1000)) for ts in timestamps]
    snapped = intervals.snap_to_marks(
        create_df(
            spark,
            "cluster_name string, ts timestamp_ntz, amount int",
            [("c", *event) for event in events],
        ),
        "ts",
        create_df(
            spark,
            "cluster_name string, mark_ts timestamp_ntz",
            [("c", ts) for ts in boundaries * 2],
        ),
    )
    subtotals = snapped.groupBy("cluster_name", "mark_ts").agg(
        F.sum("amount").alias("amount")
    )
    ranges_df = create_df(
        spark,
        "cluster_name string, a timestamp_ntz, b timestamp_ntz",
        [("c", *bounds) for bounds in ranges],
    )
    return (
        ranges_df,
        subtotals,
        [
            (a, b, sum(amount for ts, amount in events if a < ts <= b))
            for a, b in ranges
        ],
    )


def test_range_sums_match_brute_force(ranges_and_events):
    ranges_df, subtotals, expected = ranges_and_events
    totals = intervals.compute_range_sums(
        ranges_df, {"inside": F.col("a")}, F.col("b"), subtotals, ["cluster_name"]
    )
    assert_rows(totals.select("a", "b", "inside.amount"), expected)


def test_segment_tree_covers_each_range_exactly_once(ranges_and_events):
    ranges_df, subtotals, expected = ranges_and_events
    joined = intervals.join_segment_tree(
        ranges_df, F.col("a"), F.col("b"), intervals.with_segment_tree_nodes(subtotals)
    )
    assert_rows(joined.groupBy("a", "b").sum("amount").fillna(0), expected)


def get_ancestors(parents, node):
    """Return a node's ancestors and whether the path ends at a root rather than in a cycle."""
    ancestors = []
    while parents[node] in parents:
        node = parents[node]
        if node in ancestors:
            return ancestors, False
        ancestors.append(node)
    return ancestors, True


def generate_malformed_forests():
    rng = Random(3)
    cases = {
        "chain": {n: n - 1 for n in range(300)},
        "star": dict.fromkeys(range(1, 600), 0) | {0: None},
    }
    cases["full block"] = {n: n + 1 for n in range(256)}
    cases["under a cycle"] = {
        1: 2,
        2: 1,
        1000: 2,
        2000: 1000,
        5: 5,
        3000: 4000,
        4000: 3000,
    }
    for i in range(20):
        nodes = rng.sample(range(-20, 20), 25)
        cases[f"random {i}"] = {
            node: rng.choice([node - 1, rng.randint(-22, 22)]) for node in nodes
        }
    return cases


@pytest.mark.parametrize("block_bits", [2, forests.BLOCK_BITS])
def test_find_roots_handles_deep_wide_and_cyclic_forests(spark, block_bits):
    rows, expected = [], []
    for name, parents in generate_malformed_forests().items():
        for node, parent in parents.items():
            rows += [(name, node, parent, node % 3)] * 2
            ancestors, has_root = get_ancestors(parents, node)
            if has_root:
                weight = sum(ancestor % 3 for ancestor in ancestors)
                is_leaf = node not in parents.values()
                expected.append(
                    (
                        name,
                        node,
                        [node, *ancestors][-1],
                        len(ancestors),
                        weight,
                        is_leaf,
                    )
                )
    nodes = create_df(
        spark, "forest string, node bigint, parent bigint, weight int", rows
    )
    assert_rows(forests.find_roots(nodes, ["forest"], block_bits), expected)


def test_labels_propagate_to_each_ancestor_once(spark):
    parents = {n: n + 1 for n in range(9)} | {20: 21, 21: 22, 22: 21}
    edges = create_df(
        spark, "key int, node int, parent int", [(1, *edge) for edge in parents.items()]
    )
    labels = create_df(
        spark,
        "key int, node int, label string",
        [(1, 0, "a"), (1, 7, "a"), (1, 20, "b"), (2, 0, "c")],
    )
    expected = [
        *((1, n, "a") for n in range(10)),
        *((1, n, "b") for n in (20, 21, 22)),
        (2, 0, "c"),
    ]
    assert_rows(forests.propagate_to_ancestors(labels, edges, ["key"]), expected)


@pytest.mark.parametrize("tile_size", [3, graphs.TILE_SIZE])
def test_count_cooccurrences_handles_large_and_repeated_baskets(spark, tile_size):
    rng = Random(4)
    baskets = [rng.sample(range(40), size) for size in (1, 2, 2, 5, 9, 30, 40)] * 3
    rows = [(1, basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = create_df(spark, "key int, basket int, item int", rows)
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = graphs.count_cooccurrences(
        basket_items, ["key"], "basket", "item", tile_size
    )
    assert_rows(actual, [(1, *pair, n) for pair, n in expected.items()])


@pytest.mark.parametrize("min_shared", [1, 3])
def test_pruning_largest_baskets_preserves_frequent_pairs(spark, min_shared):
    rng = Random(6)
    baskets = [
        rng.sample(range(30), size)
        for size in (30, 25, 20, 20, 12, 9, 9, *[2, 3, 4] * 8)
    ]
    rows = [(1, basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = create_df(spark, "key int, basket int, item int", rows)
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = graphs.find_frequent_pairs(
        basket_items, ["key"], "basket", "item", min_shared, tile_size=4
    )
    assert_rows(
        actual, [(1, *pair, n) for pair, n in expected.items() if n >= min_shared]
    )


def test_basket_with_all_items_is_not_expanded_into_pairs(spark):
    full_basket = spark.range(200_000).select(
        F.lit(1).alias("key"), F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets = create_df(
        spark,
        "key int, basket int, item bigint",
        [(1, basket, n) for basket in (1, 2) for n in (7, 8)],
    )
    assert_rows(
        graphs.find_frequent_pairs(
            full_basket.union(small_baskets), ["key"], "basket", "item", 3
        ),
        [(1, 7, 8, 3)],
    )


def test_high_degree_node_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    edges = create_df(
        spark,
        "low int, high int",
        [(0, 1), *((1, neighbor) for neighbor in range(2, 2000))],
    )
    partition_sizes = (
        graphs._large_star(edges, []).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 1200
    assert_rows(
        graphs.connected_components(edges, []), [(node, 0) for node in range(1, 2000)]
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    chain = Random(5).sample(range(100), 100)
    topologies = {
        "chain": list(zip(chain, chain[1:], strict=False)),
        "hub": [(500, n) for n in range(450, 550) if n != 500],
        "ring": [(1, 2), (2, 3), (3, 1)],
    }
    edges = [
        (name, *sorted(edge)) for name, graph in topologies.items() for edge in graph
    ]
    components = {
        name: sorted({node for edge in graph for node in edge})
        for name, graph in topologies.items()
    }
    expected = [
        (name, node, nodes[0])
        for name, nodes in components.items()
        for node in nodes[1:]
    ]
    assert_rows(
        graphs.connected_components(
            create_df(spark, "key string, low int, high int", edges), ["key"]
        ),
        expected,
    )
