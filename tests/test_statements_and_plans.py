"""Tests for matching statements to queries and detecting regressions among queries with the same plan."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans import profiles, profiles_sql
from fleetgauge.primitives.forests import compute_tree_digests
from fleetgauge.primitives.nearest import find_nearest_matches
from tests.compare import assert_matches_sql, assert_rows, collect_tuples
from tests.fleet import UNFINISHED_END_TIME, at, create_df


def test_only_mutual_unambiguous_matches_are_linked(spark, fleet):
    statements = [
        (0, None),
        (20, None),
        (40, "Ann"),
        (42, "ann "),
        (60, None),
        (61, "bo"),
        (80, None),
    ]
    for pid, (second, user) in enumerate(statements, 1):
        fleet.add(
            "recent_queries",
            pid=pid,
            starttime=at(seconds=second),
            user_name=user,
            query_text=f"text {pid}",
        )
    for query_id, (second, user) in enumerate(
        [(5, 1), (19, None), (21, None), (40, 1), (62, None), (85.000001, 1)], 1
    ):
        fleet.add(
            "queue_state",
            query_id=query_id,
            wlm_start_time=at(seconds=second),
            copies=2,
        )
        fleet.add("query_steps", query_id=query_id, userid=user)
    fleet.poll(0, 1).add("catalog_objects", kind="user", oid=1, object_name="ann")
    fleet.add("recent_queries", pid=1, starttime=at(0), snapshot_ts=at(1)).add(
        "scans", row_count=7, copies=2
    )
    log_df = profiles.statement_query_log(spark, fleet.deliver())
    assert_rows(
        log_df.select("query_text", "verdict", "query_id", "rows_scanned"),
        [
            ("text 1", "linked", 1, 7),
            ("text 2", "ambiguous", None, None),
            ("text 3", "unmatched", None, None),
            ("text 4", "linked", 4, 0),
            ("text 5", "ambiguous", None, None),
            ("text 6", "linked", 5, 0),
            ("text 7", "unmatched", None, None),
        ],
    )


def test_linking_closely_spaced_statements_matches_brute_force_sql(spark, fleet):
    rng = random.Random(5)
    for oid, name in enumerate(["ann", "bo ", "NULL"]):
        fleet.add("catalog_objects", kind="user", oid=oid, object_name=name)
    for query_id in range(300):
        second = rng.randrange(1200)
        for minute in rng.sample(range(4), 2):
            user = rng.choice([None, "ann", " bo", "NULL", "cy"])
            poll = {"snapshot_ts": at(minute)}
            fleet.add(
                "recent_queries",
                **poll,
                pid=query_id,
                starttime=at(seconds=second),
                user_name=user,
            )
            fleet.add(
                "queue_state",
                **poll,
                query_id=query_id,
                wlm_start_time=at(seconds=second + rng.randint(-7, 7)),
            )
            fleet.add("query_steps", **poll, query_id=query_id, userid=rng.randrange(4))
    log_df = profiles.statement_query_log(
        spark, fleet.poll(0, 1, 2).poll(3, ok=False).deliver()
    )
    assert (
        min(count for _, count in collect_tuples(log_df.groupBy("verdict").count()))
        > 20
    )
    assert_matches_sql(log_df, fleet.source, profiles_sql.STATEMENT_QUERY_LOG)


def test_nearest_match_handles_burst_without_cross_join(spark):
    def create_burst_df(offset_us):
        ts_expr = f"TIMESTAMP_NTZ '2024-03-31 12:00:00' + (id * 10 + {offset_us}) * INTERVAL 1 MICROSECOND AS ts"
        return spark.range(200_000).selectExpr("'one' AS key", "id", ts_expr)

    assert (
        find_nearest_matches(create_burst_df(0), create_burst_df(3), ["key"], 5)
        .where("id = partner")
        .count()
        == 200_000
    )


def test_digests_match_if_and_only_if_trees_are_equal(spark):
    def canonicalize(node, children, labels):
        return labels[node], *(
            canonicalize(child, children, labels) for child in sorted(children[node])
        )

    rng, rows, trees = random.Random(2), [], {}
    for tree_id in range(400):
        nodes = rng.sample(
            range(-400, 400) if tree_id % 2 else range(1, 9), rng.randint(1, 5)
        )
        labels, children = {
            node: rng.choice(["a", "a", ")"]) for node in nodes
        }, defaultdict(list)
        for index, node in enumerate(nodes):
            children[parent := rng.choice(nodes[:index] or [999])].append(node)
            rows.append((tree_id, node, parent, labels[node]))
        trees[tree_id] = canonicalize(nodes[0], children, labels)
    two_roots = [(1, 0), (2, 0)]
    missing_parent = [(1, 0), (3, 2)]
    cycle = [(1, 0), (2, 700), (700, 2)]
    for tree_id, edges in enumerate([two_roots, missing_parent, cycle, [(1, 1)]], 1000):
        rows += [(tree_id, *edge, "a") for edge in edges]
    rows += [(2000, 1, 0, "a"), (2000, 2, 1, None)]
    digests = dict(
        collect_tuples(
            compute_tree_digests(
                create_df(
                    spark, "tree int, node long, parent long, label string", rows
                ),
                ["tree"],
            )
        )
    )
    assert digests.keys() == trees.keys()
    assert (
        len({(digests[tree_id], trees[tree_id]) for tree_id in trees})
        == len({*digests.values()})
        == len({*trees.values()})
    )


def test_computes_digests_for_very_wide_and_very_deep_trees(spark):
    trees_df = spark.range(1500).selectExpr(
        "id", "explode(array('wide', 'deep')) AS shape"
    )
    nodes_df = trees_df.withColumn("step", F.explode(F.lit([1, 40]))).selectExpr(
        "shape",
        "step",
        "id * step AS node",
        "(if(shape = 'wide', least(id, 1), id) - 1) * step AS parent",
        "'a' label",
    )
    digests = collect_tuples(
        compute_tree_digests(nodes_df, ["shape", "step"]), "shape", "digest"
    )
    assert (
        len(digests) == 4
        and len(set(digests)) == len({digest for _, digest in digests}) == 2
    )


def test_plan_regression_is_detected_regardless_of_cost_estimates_and_node_ids(
    spark, fleet
):
    runs = [(-9, 1, 10), (-8, 2, None), (-1, 6, 30), (-1, 9, 30), (0, 600, 90)]
    for query_id, (day, duration_seconds, n_rows) in enumerate(runs, 3):
        fleet.add(
            "plan_nodes",
            query_id=query_id,
            nodeid=query_id,
            plannode=f"Sort (cost={query_id})",
            copies=2,
        )
        fleet.add(
            "plan_nodes",
            query_id=query_id,
            nodeid=2,
            parentid=query_id,
            plannode="Seq Scan on t",
        )
        scan_times = {
            "starttime": at(days=day),
            "endtime": at(days=day, seconds=duration_seconds),
        }
        fleet.add("scans", query_id=query_id, **scan_times, row_count=n_rows, copies=2)
        fleet.add(
            "scans", query_id=query_id, endtime=UNFINISHED_END_TIME, row_count=1000
        )
    fleet.add("plan_nodes", query_id=1, plannode="Sort").add("scans", query_id=1)
    assert_rows(
        profiles.plan_regressions(spark, fleet.deliver()),
        [("c", 3, 2, 3, 1.5, 9.0, 5.0, 30.0, 6.0)],
    )


@pytest.mark.parametrize("name", ["statement_query_log", "plan_regressions"])
def test_job_matches_reference_sql_on_sample_data(spark, sample_data, name):
    source = sample_data("sf0.01")
    assert_matches_sql(
        getattr(profiles, name)(spark, source),
        source,
        getattr(profiles_sql, name.upper()),
    )
