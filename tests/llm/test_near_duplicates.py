"""Tests for SimHash and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetgauge.llm import binary_codes, embedding_dedup, linking, vantage_tree
from fleetgauge.llm.embedding_dedup import SearchConfig, embedding_duplicates
from fleetgauge.llm.linking import SpanningForest, spanning_stars
from fleetgauge.llm.simhash import (
    link_similar_fingerprints,
    fingerprint,
    simhash_duplicates,
)
from fleetgauge.llm.vantage_tree import VantageTree, distance
from tests.compare import assert_rows, collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    generate_prose,
    with_invalid_rows,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate one dense cluster of fingerprints plus random walks that flip one to three bits per step."""
    rng = random.Random(0)
    points = {(1 << i) ^ (1 << j) for i, j in combinations(range(25), 2)}
    for _ in range(150):
        point = rng.getrandbits(64)
        for _ in range(8):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return np.array(sorted(points), np.uint64)


def test_spanning_stars_preserve_connected_components():
    src, dst = np.random.default_rng(0).integers(-200, 200, (2, 250))
    expected = brute_force_components(
        list(range(-200, 200)), list(zip(src, dst, strict=True))
    )
    assert sorted(zip(*spanning_stars(src, dst), strict=True)) == sorted(
        (root, node) for node, root in expected.items() if node != root
    )


def test_incrementally_added_links_are_reduced_in_linear_work(monkeypatch):
    input_sizes = []
    links = np.random.default_rng(0).integers(100_000, size=(2, 20_000))
    monkeypatch.setattr(linking, "LINKS_AT_ONCE", 10)
    monkeypatch.setattr(
        linking,
        "spanning_stars",
        lambda *endpoints: input_sizes.append(len(endpoints[0]))
        or spanning_stars(*endpoints),
    )
    forest = SpanningForest()
    for src, dst in np.array_split(links, 1000, axis=1):
        forest.add(src, dst)
    assert (
        np.array_equal(forest.reduce(), spanning_stars(*links))
        and sum(input_sizes) < 3 * links.shape[1]
    )
    assert SpanningForest().reduce().shape == (2, 0)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", "a b " * 40_000, generate_prose(1)],
    ids=lambda text: repr(text)[:12],
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint((text or "").encode()) == reference_simhash(text)


def test_vantage_tree_prunes_most_leaves_without_missing_neighbours():
    points = generate_clustered_fingerprints()
    tree = VantageTree(points, leaf_size=4)
    leaf_visits = set(zip(*np.hstack(list(tree.leaves_near(points, 2))), strict=True))
    leaf_ids = tree.leaf_of(points)
    assert all(
        point_idx in tree.leaves[leaf_id] for point_idx, leaf_id in enumerate(leaf_ids)
    )
    assert {
        (i, leaf_ids[j]) for i, j in np.argwhere(distance(points[:, None], points) <= 2)
    } <= leaf_visits
    assert len(leaf_visits) < 0.15 * len(points) * len(tree.leaves)


def test_batched_search_of_dense_cluster_matches_unbatched_search(monkeypatch):
    points = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(16), 3)],
        np.uint64,
    )
    tree = VantageTree(points, leaf_size=4)
    visits_by_limit = {}
    for limit in (100, math.inf):
        monkeypatch.setattr(vantage_tree, "VISITS_AT_ONCE", limit)
        batches = list(tree.leaves_near(points, 2))
        assert max(len(query_indices) for query_indices, _ in batches) <= limit
        visits_by_limit[limit] = sorted(np.hstack(batches).T.tolist())
    assert visits_by_limit[100] == visits_by_limit[math.inf] and len(
        visits_by_limit[100]
    ) > 20 * len(points)


def test_sharded_linking_preserves_connected_components(spark):
    points = generate_clustered_fingerprints()
    nodes = list(range(len(points)))
    fingerprints_df = create_df(
        spark,
        "node long, fingerprint long",
        list(zip(nodes, points.view(np.int64).tolist(), strict=True)),
    )
    links = collect_tuples(
        link_similar_fingerprints(fingerprints_df, max_distance=2, shard_size=100)
    )
    all_pairs = np.argwhere(distance(points[:, None], points) <= 2).tolist()
    assert (
        brute_force_components(nodes, links) == brute_force_components(nodes, all_pairs)
        and len(links) < len(all_pairs) / 5
    )


def test_simhash_duplicate_groups_match_brute_force(spark):
    edited_texts = [
        f"{generate_prose(seed % 5, 400)} edit {seed}" for seed in range(40)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edited_texts,
                *[generate_prose(9)] * 30,
                generate_prose(9).upper(),
                generate_prose(10),
            ],
            start=-4,
        )
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    links = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in links)
    actual = collect_tuples(
        simhash_duplicates(documents(spark, with_invalid_rows(rows)), shard_size=8)
    )
    assert_rows(
        [(doc_id, signed_hash % 2**64, *rest) for doc_id, signed_hash, *rest in actual],
        [
            (doc_id, fingerprints[doc_id], root, doc_id == root)
            for doc_id, root in brute_force_components(
                list(fingerprints), links
            ).items()
        ],
    )


def test_cosine_estimate_is_unbiased_and_satisfies_tail_bound():
    pair = binary_codes.normalize_rows(
        np.array([[1.0] + [0.0] * 31, [0.6, 0.8] + [0.0] * 30])
    )
    estimates, n_false_negatives = [], 0
    for seed in range(500):
        rotated = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.encode(rotated[:1])
        estimates.append(
            binary_codes.estimate_cosines(codes, factors, rotated[1:]).item()
        )
        n_false_negatives += (
            estimates[-1]
            < binary_codes.cosine_estimate_cutoff(factors, 32, 0.6, n_sigmas=2).item()
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)
    assert 0 < n_false_negatives / 500 < math.exp(-2)


def test_embedding_links_match_brute_force_across_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(101, 20)), [100] + [4] * 100, axis=0)
    vectors = (centres + rng.normal(0, 0.25, centres.shape)).tolist()
    valid_rows = [
        (vector, "rare" if i % 7 == 0 else "hot") for i, vector in enumerate(vectors)
    ]
    valid_rows += [(vectors[1], "hot")] * 50 + [
        ([3.0], "hot"),
        ([0.5], "hot"),
        ([-1.0], "hot"),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 20,
        [None, *vectors[1][1:]],
        [math.nan] * 20,
        [math.inf] * 20,
    ]
    rows = [
        *valid_rows,
        *[(vector, "hot") for vector in invalid_vectors * 2],
        (vectors[1], None),
        (vectors[1], None),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(rows)]

    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) for vector, _ in valid_rows
    ]
    links = [
        (i, j)
        for i, j in combinations(range(len(valid_rows)), 2)
        if valid_rows[i][1] == valid_rows[j][1]
        and len(unit_vectors[i]) == len(unit_vectors[j])
        if unit_vectors[i] @ unit_vectors[j] >= 0.93
    ]
    degrees = np.bincount(np.ravel(links), minlength=len(rows))
    roots = brute_force_components(list(range(len(rows))), links)
    embeddings_df = create_df(
        spark, EMBEDDINGS_SCHEMA, [*rows, rows[0], (None, vectors[1], "hot")]
    ).coalesce(2)
    embeddings_df = embeddings_df.withColumns(
        {
            name: F.lit(0)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in embeddings_df.columns
        }
    )
    actual_df = embedding_duplicates(embeddings_df, SearchConfig(tile_size=32))
    assert_rows(
        actual_df,
        [(node, degrees[node], roots[node], node == roots[node]) for node in roots],
    )


def test_search_is_selective_with_high_recall_on_anisotropic_embeddings(spark):
    rng = np.random.default_rng(1)
    residuals = binary_codes.normalize_rows(rng.normal(size=(8000, 64)))
    residuals[::8] = binary_codes.normalize_rows(residuals[1::8] + 0.7 * residuals[::8])
    unit_vectors = binary_codes.normalize_rows(
        math.sqrt(0.7) * np.eye(64)[0] + math.sqrt(0.3) * residuals
    )
    embeddings_df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            (vec_id, vector, "one")
            for vec_id, vector in enumerate(unit_vectors.tolist())
        ],
    )
    config, n_cells = SearchConfig(tile_size=16), 500

    distinct_df = embeddings_df.select(
        F.col("vec_id").alias("node"), "embedding", "label", F.lit(1).alias("n_copies")
    )
    assigned_cells, probed_cells = zip(
        *collect_tuples(
            embedding_dedup._encode_vectors(distinct_df, config), "home", "cells"
        ),
        strict=True,
    )
    n_candidate_pairs = np.bincount(assigned_cells, minlength=n_cells) @ np.bincount(
        np.concatenate(probed_cells), minlength=n_cells
    )
    assert n_candidate_pairs < 0.1 * len(unit_vectors) ** 2

    expected_degrees = np.concatenate(
        [
            (block @ unit_vectors.T >= 0.93).sum(axis=1) - 1
            for block in np.split(unit_vectors, 8)
        ]
    )
    actual_degrees = np.array(
        sorted(
            collect_tuples(
                embedding_duplicates(embeddings_df, config), "vec_id", "n_links"
            )
        )
    )[:, 1]
    assert (
        expected_degrees.sum() > 1500
        and np.all(actual_degrees <= expected_degrees)
        and actual_degrees.sum() >= 0.99 * expected_degrees.sum()
    )


def test_normalize_rows_avoids_overflow_and_underflow():
    assert binary_codes.normalize_rows(
        np.array([[3e300, 4e300], [3e-300, 4e-300]])
    ).ravel() == pytest.approx([0.6, 0.8] * 2)


def test_empty_input_returns_no_duplicate_groups(spark):
    assert simhash_duplicates(documents(spark, [])).isEmpty()
    assert embedding_duplicates(create_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
