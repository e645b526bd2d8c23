"""Tests for BM25 search against a brute-force reference over all items and documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.filesystem import FileSystem
from fleetgauge.llm import jobs, jobs_sql
from fleetgauge.llm.lexical_search import RankingConfig, search
from fleetgauge.llm.postings import SHARD_DOCUMENTS, TermFilter, build_postings
from fleetgauge.llm.search_index import SearchIndex
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_prose,
    with_invalid_rows,
)

TEXTS = [
    *(generate_prose(seed, 5 + seed) for seed in range(150)),
    *EDGE_CASE_TEXTS,
    *["tied twins"] * 14,
    "ÉCOLE",
    "école_2 x",
]
DOCS = [(7 * i - 20, text) for i, text in enumerate(TEXTS)]
ITEMS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "nowhere",
            "TWINS twins",
            "École",
            *(generate_prose(seed, 12) for seed in range(140, 160)),
        ]
    )
)


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    docs: list[tuple], items: list[tuple], ranking: RankingConfig
) -> list[tuple]:
    term_freqs_by_doc = {
        doc_id: Counter(tokenize_terms(text))
        for doc_id, text in docs
        if tokenize_terms(text)
    }
    n_docs = len(term_freqs_by_doc)
    n_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def score_term(term_freqs: Counter, term: bytes) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * term_freqs.total() * n_docs // n_terms
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (1000 * term_freqs[term] + ranking.k1_tenths * length_norm)
        )

    rows = []
    for item_id, text in items:
        query_terms = set(tokenize_terms(text))
        scores = {
            doc_id: sum(
                score_term(term_freqs, term) for term in query_terms & set(term_freqs)
            )
            for doc_id, term_freqs in term_freqs_by_doc.items()
        }
        top_k = sorted((-score, doc_id) for doc_id, score in scores.items() if score)[
            : ranking.n_best
        ]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return rows


def create_items_df(spark, rows):
    return (
        documents(spark, rows)
        .withColumnRenamed("doc_id", "item_id")
        .withColumn("doc_id", F.lit(0))
    )


@pytest.mark.parametrize(
    ("ranking", "n_stages", "bundle_size", "broadcast_limit"),
    [
        (RankingConfig(), 3, 256, "10m"),
        (RankingConfig(3, 12, 100), 4, 4, "-1"),
        (RankingConfig(500, 0, 0), 1, 256, "10m"),
    ],
)
def test_ranking_is_independent_of_stage_count_and_bundle_size(
    spark, configure, ranking, n_stages, bundle_size, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    docs = documents(spark, with_invalid_rows(DOCS))
    items = create_items_df(spark, with_invalid_rows(ITEMS))
    results_df = search(docs, items, ranking, n_stages, bundle_size)
    assert (
        len(re.findall(r"\) FlatMapCoGroupsInArrow", get_physical_plan(results_df)))
        == n_stages
    )
    assert_rows(results_df, brute_force_search(DOCS, ITEMS, ranking))


@pytest.mark.parametrize(
    ("docs", "items"), [([], ITEMS), (DOCS, []), ([(1, None), (2, "...")], ITEMS)]
)
def test_search_returns_no_results_without_terms(spark, docs, items):
    results_df = search(documents(spark, docs), create_items_df(spark, items))
    assert results_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ] and not collect_tuples(results_df)


def test_term_in_every_document_is_sharded_into_bounded_posting_lists(spark):
    n_docs = 2 * SHARD_DOCUMENTS + 5
    text = F.concat(
        F.lit("everywhere unasked "),
        F.when(F.col("id") % 3 == 0, "third").otherwise(""),
    )
    docs = spark.range(n_docs, numPartitions=1).select(
        (n_docs - F.col("id")).alias("doc_id"), text.alias("text")
    )
    index = build_postings(
        docs, TermFilter.of(create_df(spark, "term binary", [(b"everywhere",)]))
    )
    terms, sizes = zip(*collect_tuples(index.lists, "term", "n_documents"), strict=True)
    assert (
        set(terms) == {b"everywhere"}
        and sum(sizes) == index.n_documents == n_docs
        and max(sizes) <= SHARD_DOCUMENTS
    )
    items = [(1, "everywhere third")]
    assert_rows(
        search(docs, create_items_df(spark, items)),
        brute_force_search(collect_tuples(docs), items, RankingConfig()),
    )


def test_incremental_index_with_overlapping_batches_matches_full_corpus_ranking(
    spark, output, monkeypatch
):
    def interrupt_publish(filesystem, path, text):
        raise InterruptedError

    items = create_items_df(spark, ITEMS)
    assert not collect_tuples(SearchIndex(spark, output).search(items))
    SearchIndex(spark, output).add(documents(spark, DOCS[:90]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "publish", interrupt_publish)
        SearchIndex(spark, output).add(documents(spark, [(5000, "twins")]))
    index = SearchIndex(spark, output)
    for batch in ([], [(DOCS[0][0], "twins")], with_invalid_rows(DOCS[60:])):
        index.add(documents(spark, batch))
    assert_rows(index.doc_ids(), [(doc_id,) for doc_id, _ in DOCS])
    assert_rows(
        SearchIndex(spark, output).search(items),
        brute_force_search(DOCS, ITEMS, RankingConfig()),
    )


@pytest.mark.parametrize("job", [jobs.lexical_search, jobs.indexed_search])
def test_job_matches_reference_sql(spark, sample_data, job):
    corpus_dir = sample_data("sf0.01")
    assert_rows(
        job(spark, corpus_dir), run_corpus_sql(corpus_dir, jobs_sql.BEST_MATCHES)
    )
