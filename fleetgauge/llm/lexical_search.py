"""Exact ranked search using pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Terms are partitioned across pipeline stages, rarest first. Queries (items) are processed in batches (bundles). Each
stage cogroups a bundle with the stage's posting lists and adds their score contributions to each query's sparse
document accumulators. Rare terms match few documents, which keeps shuffles small. Common terms match nearly all
documents, so they are assigned to the last stage, which emits only the top-k documents per query.

Each cogroup covers one bundle and one index shard, so its size is bounded even for very common terms. Accumulators are
never pruned and scores are integers, so results are independent of staging, batching and sharding.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm.corpus import select_id_and_text, deduplicate_by_id, sanitized_text
from fleetgauge.llm.postings import (
    COUNT_TYPE,
    ID_TYPE,
    NUMBER_TYPE,
    Postings,
    TermFilter,
    build_postings,
    distinct_terms,
)
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.session import create_empty_df, checkpoint_iteration

# Approximate ratio between the document frequencies of terms in consecutive stages.
RARITY_STEP = 8.0

_GROUP_KEY = ["shard", "bundle"]
_ITEM_FIELDS = dict.fromkeys([*_GROUP_KEY, "item_id"], pa.int64())
_ACCUMULATOR_SCHEMA = pa.schema(
    {**_ITEM_FIELDS, "documents": pa.binary(), "scores": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["item_id", "doc_id", "score"], pa.int64()))


@dataclass(frozen=True)
class RankingConfig:
    """Parameters for integer BM25, with k1 in tenths and b in percent.

    Let N be the number of documents with at least one term and L their total term count. A term with document
    frequency df has IDF weight floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has length norm
    m = 100 - b + b n N // L. A term with frequency tf contributes its weight times 10^9 tf // (1000 tf + k1 m).
    """

    n_best: int = 10
    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.n_best < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "A ranking needs n_best of at least 1, k1 of at least 0 and b from 0 to 100 percent"
            )


@dataclass(frozen=True)
class _StageScorer:
    """Scores one query bundle against one index shard within a pipeline stage."""

    ranking: RankingConfig
    n_documents: int
    n_occurrences: int

    def _damping(self, lengths: np.ndarray) -> np.ndarray:
        """Compute k1 * m per document. Python integers avoid overflow for long texts in a large corpus."""
        b, (distinct, inverse) = self.ranking.b_percent, np.unique(
            lengths, return_inverse=True
        )
        scaled_lengths = [
            b * length * self.n_documents // max(self.n_occurrences, 1)
            for length in distinct.tolist()
        ]
        return (self.ranking.k1_tenths * (100 - b + np.array(scaled_lengths)))[inverse]

    def _accumulate(
        self, accumulators: pa.Table, postings: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's id and shard scores, adding this stage's contributions to the incoming partial scores."""
        norms = self._damping(_shard_column(postings, "counts", COUNT_TYPE))
        scores_by_query = defaultdict(list)
        for row in accumulators.to_pylist():
            incoming = np.frombuffer(row["documents"], NUMBER_TYPE), np.frombuffer(
                row["scores"], np.int64
            )
            scores_by_query[row["item_id"]].append(incoming)
        for row in postings.filter(postings["weight"].is_valid()).to_pylist():
            doc_indices = np.frombuffer(row["documents"], NUMBER_TYPE)
            term_freqs = np.frombuffer(row["counts"], COUNT_TYPE).astype(np.int64)
            contributions = row["weight"] * (
                1_000_000_000 * term_freqs // (1000 * term_freqs + norms[doc_indices])
            )
            for query_id in row["items"]:
                scores_by_query[query_id].append((doc_indices, contributions))
        for query_id, partial_scores in scores_by_query.items():
            scores = np.zeros(len(norms), np.int64)
            for doc_indices, contributions in partial_scores:
                scores[doc_indices] += contributions
            yield query_id, scores

    def pass_on(
        self, group_key: tuple, accumulators: pa.Table, postings: pa.Table
    ) -> pa.Table:
        """Return each query's nonzero accumulators as input for the next stage."""
        key = {
            name: value.as_py()
            for name, value in zip(_GROUP_KEY, group_key, strict=True)
        }
        rows = []
        for query_id, scores in self._accumulate(accumulators, postings):
            nonzero = np.flatnonzero(scores).astype(NUMBER_TYPE)
            rows.append(
                {
                    **key,
                    "item_id": query_id,
                    "documents": nonzero.tobytes(),
                    "scores": scores[nonzero].tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, _ACCUMULATOR_SCHEMA)

    def select(self, accumulators: pa.Table, postings: pa.Table) -> pa.Table:
        """Return the shard's top-k documents for each query."""
        doc_ids = _shard_column(postings, "documents", ID_TYPE)
        k = self.ranking.n_best
        results = [np.zeros((3, 0), int)]
        for query_id, scores in self._accumulate(accumulators, postings):
            threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
            candidates = np.flatnonzero(scores >= max(threshold, 1))
            top_k = candidates[
                np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]
            ]
            results.append(
                [np.full(len(top_k), query_id), doc_ids[top_k], scores[top_k]]
            )
        return pa.table(list(np.concatenate(results, axis=1)), _RESULT_SCHEMA)


def _shard_column(postings: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    """Decode a packed column from the shard's single metadata row."""
    return np.frombuffer(
        postings[name].filter(postings["weight"].is_null())[0].as_py(), dtype
    )


def _assign_terms_to_stages(
    query_terms: DataFrame, index: Postings, n_bundles: int, n_stages: int
) -> DataFrame:
    """Return the query ids (`items`), IDF `weight` and `stage` for each `bundle` and positively weighted `term`."""
    by_bundle_term = query_terms.groupBy(
        F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).alias("bundle"), "term"
    )
    doc_freq = F.sum("n_documents")
    idf = F.floor(1000 * F.ln(F.lit(2.0 * index.n_documents + 2) / (2 * doc_freq + 1)))
    stage = F.greatest(
        n_stages - 1 - F.floor(F.log(RARITY_STEP, index.n_documents / doc_freq)),
        F.lit(0),
    )
    terms = (
        index.lists.groupBy("term")
        .agg(idf.alias("weight"), stage.alias("stage"))
        .where(F.col("weight") > 0)
    )
    return checkpoint_iteration(
        by_bundle_term.agg(F.collect_list("item_id").alias("items")).join(terms, "term")
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    n_stages: int = 3,
    bundle_size: int = 256,
) -> DataFrame:
    """Rank all documents (`doc_id`, `text`) for each query (`item_id`, `text`) using the full text of both.

    Returns each query's top-k documents with a positive score, as `item_id`, `rank` (1-based), `doc_id` and `score`.
    Ties are broken by ascending id. Repeated query terms count once. Null or empty texts have no terms and never match,
    and the result is empty if either input is empty. In both inputs, rows with a null id are dropped, the rest are
    deduplicated by id (`deduplicate_by_id`), and other columns are ignored regardless of name.
    """

    def build_index(terms: DataFrame) -> Postings:
        return build_postings(
            deduplicate_by_id(select_id_and_text(docs)), TermFilter.of(terms)
        )

    return rank_documents(build_index, queries, ranking, n_stages, bundle_size)


def rank_documents(
    get_index: Callable[[DataFrame], Postings],
    queries: DataFrame,
    ranking: RankingConfig,
    n_stages: int,
    bundle_size: int,
) -> DataFrame:
    """Run the queries through the pipeline. `get_index` must return an index covering every `term` in its input."""
    if n_stages < 1 or bundle_size < 1:
        raise ValueError(
            "A search needs at least one stage, and bundles of at least one item"
        )
    queries = deduplicate_by_id(
        queries.select(F.col("item_id").cast("long"), sanitized_text().alias("text")),
        "item_id",
    )
    query_terms = checkpoint_iteration(
        queries.select("item_id", F.explode(distinct_terms()).alias("term"))
    )
    n_bundles = max(math.ceil(queries.count() / bundle_size), 1)
    index = get_index(query_terms)
    term_stages = _assign_terms_to_stages(query_terms, index, n_bundles, n_stages)
    shards = index.shards.withColumn(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_bundles - 1)))
    )

    def cogroup_with_postings(bundles: DataFrame, stage: int) -> PandasCogroupedOps:
        postings = salted_join(
            index.lists,
            term_stages.where(F.col("stage") == stage),
            ["term"],
            ways=LIGHT_SALT_WAYS,
        )
        stage_input = union_by_name([postings, shards]).select(
            *_GROUP_KEY, "weight", "items", "documents", "counts"
        )
        return bundles.groupBy(*_GROUP_KEY).cogroup(stage_input.groupBy(*_GROUP_KEY))

    scorer = _StageScorer(ranking, index.n_documents, index.n_occurrences)
    bundles = create_empty_df(
        queries.sparkSession, from_arrow_schema(_ACCUMULATOR_SCHEMA)
    )
    for stage in range(n_stages - 1):
        bundles = cogroup_with_postings(bundles, stage).applyInArrow(
            lambda key, acc, postings: scorer.pass_on(key, acc, postings),
            from_arrow_schema(_ACCUMULATOR_SCHEMA),
        )
    shard_top_k = cogroup_with_postings(bundles, n_stages - 1).applyInArrow(
        lambda acc, postings: scorer.select(acc, postings),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    # Spark applies the rank limit in each task before the shuffle, so a query never collects every shard's top-k.
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return shard_top_k.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= ranking.n_best
    )
