"""Persistent, incremental inverted index for searching new benchmarks without rescanning the corpus.

Posting lists store raw counts; term weights and average document length are computed at query time. Adding documents
therefore only appends shards, and rankings are identical to those of a single index built over all documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from fleetgauge.llm.lexical_search import RankingConfig, rank_documents
from fleetgauge.llm.postings import INDEX_SCHEMA, Postings, TermFilter, build_index_rows
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join
from fleetgauge.session import checkpoint_iteration
from fleetgauge.store import Store


class SearchIndex:
    """Directory-backed inverted index over all terms. Starts empty and supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path)
        self._rows = self._store.create_table(
            "postings", StructType.fromDDL(INDEX_SCHEMA)
        )
        self._ids = self._store.create_table(
            "documents", StructType.fromDDL("doc_id long")
        )

    def doc_ids(self) -> DataFrame:
        """Return the `doc_id` of every indexed document."""
        return self._ids.read()

    def add(self, docs: DataFrame) -> None:
        """Atomically add the full text of `docs` (`doc_id`, `text`) to the index.

        Already indexed IDs keep their original text, so retries are idempotent. Null text is treated as empty. Rows
        with a null ID are dropped, the rest are deduplicated with `deduplicate_by_id`, and extra columns are ignored.
        """
        new_docs = deduplicate_by_id(select_id_and_text(docs))
        if not self._ids.is_new:
            new_docs = exclude_documents(
                new_docs,
                checkpoint_iteration(
                    new_docs.select("doc_id").join(
                        self.doc_ids(), "doc_id", "left_semi"
                    )
                ),
            )
        with self._store.transaction():
            metadata = self._store.version.notes
            appended_df = self._rows.append_and_read(
                build_index_rows(
                    new_docs, TermFilter.of_all_terms(), metadata.get("next_shard", 0)
                )
            )
            if (
                last_shard := appended_df.agg(
                    F.max(F.col("shard") % (1 << 32))
                ).first()[0]
            ) is not None:
                metadata["next_shard"] = last_shard + 1
                self._ids.append(new_docs)

    def search(
        self,
        queries: DataFrame,
        ranking: RankingConfig = RankingConfig(),
        n_stages: int = 3,
        bundle_size: int = 256,
    ) -> DataFrame:
        """Rank all indexed documents as `lexical_search.search` does, shuffling only the query terms' posting lists."""
        return rank_documents(self._of_terms, queries, ranking, n_stages, bundle_size)

    def _of_terms(self, terms: DataFrame) -> Postings:
        postings = Postings.of(self._rows.read())
        query_terms = checkpoint_iteration(terms.select("term").distinct())
        return postings._replace(
            lists=checkpoint_iteration(
                salted_join(
                    postings.lists, query_terms, ["term"], "left_semi", LIGHT_SALT_WAYS
                )
            )
        )
