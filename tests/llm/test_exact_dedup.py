"""Tests for exact deduplication against a brute-force reference, including hash collisions and bucket overflow."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from fleetgauge.llm import exact_dedup
from fleetgauge.llm.exact_dedup import Directory, DuplicateIndex, exact_duplicates
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_invalid_rows,
)

VARIANTS = ["a b", "ab", "a\tb", " a b ", "A b", "a\u00a0b", "𝒳𝒳 ", "𝒳\n𝒳"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS[-1] + "!",
    *VARIANTS,
    *[generate_prose(0, 20)] * 150,
    *(generate_prose(seed, 20) for seed in range(300)),
]
ROWS = [(doc_id - 3, text) for doc_id, text in enumerate(TEXTS)]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    doubled = Directory(np.array([1, 1])).split(np.array([True, False]))
    assert doubled.depth == 2 and doubled.buckets.tolist() == [0, 1, 2, 2]
    assert doubled.totals(np.arange(8)).tolist() == [1, 5, 22]
    same_size = doubled.split(np.array([False, False, True]))
    assert same_size.depth == 2 and same_size.buckets.tolist() == [0, 1, 2, 3]


def test_bucket_splits_and_overflow_preserve_duplicate_groups(
    spark, output, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "LOOKAHEAD_BITS", 4)
    groups = exact_duplicates(
        documents(spark, with_invalid_rows(ROWS)), output, bucket_bytes=6000
    )
    assert_rows(groups, brute_force_dedup(ROWS))

    index = DuplicateIndex(spark, output)
    page_stats = index.entries.groupBy("page").agg(
        F.sum(F.octet_length("content")), F.count("content"), F.count("*")
    )
    assert all(
        (n_bytes <= 6000 or n_texts == 1) and n_rows < 75
        for _, n_bytes, n_texts, n_rows in collect_tuples(page_stats)
    )
    assert_rows(
        index.find("a  b"), [(doc_id,) for doc_id, text in ROWS if text in VARIANTS[:4]]
    )
    assert index.find("never seen").isEmpty()


def test_heavily_duplicated_text_is_stored_once_per_owner_partition(spark, output):
    rows = [(doc_id, generate_prose(0, 20)) for doc_id in range(3000)]
    assert_rows(
        exact_duplicates(documents(spark, rows), output, bucket_bytes=1000),
        brute_force_dedup(rows),
    )
    entries = DuplicateIndex(spark, output).entries
    assert entries.select("page").distinct().count() > 300
    owner_counts = collect_tuples(
        entries.groupBy("owner").agg(F.count("content"), F.count("*"))
    )
    assert len(owner_counts) == 3 and all(
        n_stored == 1 and n_rows < 1200 for _, n_stored, n_rows in owner_counts
    )


def test_large_corpus_uses_more_owner_partitions_than_shuffle_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "OWNER_BYTES", 10_000)
    rows = [(doc_id, f"{doc_id % 400:036d}") for doc_id in range(700)]
    assert_rows(
        exact_duplicates(documents(spark, rows), output, bucket_bytes=2000),
        brute_force_dedup(rows),
    )
    assert DuplicateIndex(spark, output).entries.select("owner").distinct().count() == 7


def test_hash_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_key", lambda content: F.shiftleft(F.xxhash64(content), 62)
    )
    assert_rows(
        exact_duplicates(documents(spark, ROWS), bucket_bytes=6000),
        brute_force_dedup(ROWS),
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
