"""Test that hashing small trees in a single row yields the same equivalence classes as traversing them."""

import random

from fleetgauge.primitives.forests import compute_tree_digests
from tests.compare import get_physical_plan, collect_tuples
from tests.fleet import create_df


def test_small_tree_digests_avoid_joins_and_match_traversal_equivalence_classes(spark):
    rng, rows = random.Random(4), []
    for tree_id in range(300):
        nodes = rng.sample(range(1, 200), rng.randint(1, 6))
        for index, node in enumerate(nodes):
            parent_candidates = (
                [*nodes, 0] if tree_id % 5 == 0 else nodes[:index] or [0]
            )
            rows.append(
                (
                    tree_id,
                    node,
                    rng.choice(parent_candidates),
                    rng.choice(["a"] * 20 + ["", "1:1:a", None]),
                )
            )
    nodes_df = create_df(spark, "tree int, node long, parent long, label string", rows)
    assert "Join" not in get_physical_plan(compute_tree_digests(nodes_df, ["tree"]))
    single_row_digests, traversal_digests = (
        dict(collect_tuples(compute_tree_digests(nodes_df, ["tree"], max_nodes)))
        for max_nodes in (6, 1)
    )
    assert (
        single_row_digests.keys() == traversal_digests.keys()
        and 150 < len(traversal_digests) < 300
    )
    digest_pairs = {
        (single_row_digests[tree_id], traversal_digests[tree_id])
        for tree_id in traversal_digests
    }
    assert (
        len(digest_pairs)
        == len({*single_row_digests.values()})
        == len({*traversal_digests.values()})
    )
