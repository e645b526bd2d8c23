"""Jobs that run each corpus operator with its production settings on the full tables in a folder.

The folder contains the Parquet tables `documents`, `labels`, `embeddings`, `pages` and `benchmark`. When an operator
outputs token ids or files, the job returns a digest of them so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import read_table
from fleetgauge.llm.domains import DomainModel, fit_domain_model
from fleetgauge.llm.embedding_dedup import embedding_duplicates
from fleetgauge.llm.exact_dedup import exact_duplicates
from fleetgauge.llm.learning import Fold
from fleetgauge.llm.lexical_search import search
from fleetgauge.llm.mixing import Mix, mixing_rates
from fleetgauge.llm.packing import split_into_pieces, pack_pieces
from fleetgauge.llm.periodic_runs import periodic_runs
from fleetgauge.llm.quality import QualityModel, fit_quality_model, score_quality
from fleetgauge.llm.search_index import SearchIndex
from fleetgauge.llm.simhash import simhash_duplicates
from fleetgauge.llm.token_counts import PieceAutomaton, count_tokens
from fleetgauge.llm.token_store import write_token_store
from fleetgauge.llm.tokenizing import make_token_counter
from fleetgauge.llm.toxicity import (
    DeduplicatedCorpus,
    estimate_prior,
    fit_toxicity_model,
    score_toxicity,
)
from fleetgauge.llm.url_filter import SiteRule, classify_urls, learn_url_rules
from fleetgauge.llm.warc import parse_records, record_bytes, write_warc_files
from fleetgauge.llm.web_archive import archive_pages, index_captures
from fleetgauge.session import create_scratch_folder

# Labels in these folds are excluded from training and reserved for evaluating the classifiers.
QUALITY_HELD_OUT = Fold(remainder=0, n_folds=5)
TOXICITY_HELD_OUT = Fold(remainder=2, n_folds=4)

# Documents scoring at or above this threshold are classified as positive (high quality or toxic).
SCORE_THRESHOLD = 0.3

STORE_END_ID = 2

LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def _training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Fold
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .where(~held_out.holds())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predictions(scores: DataFrame, held_out: Fold) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def ids_checksum() -> Column:
    """Return the unsigned CRC-32 of each row's token ids."""
    return F.crc32("ids").alias("ids_crc32")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on `docs` using the folder's labels, excluding the held-out fold."""
    return fit_quality_model(
        docs, _training_labels(spark, folder, "quality", QUALITY_HELD_OUT)
    )


def domain_model(docs: DataFrame, label_col: str = "lang") -> DomainModel:
    """Train a domain classifier on the labels in `label_col`, which must be predictable from the text."""
    return fit_domain_model(
        docs, docs.select("doc_id", F.col(label_col).alias("label"))
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    pieces = split_into_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", ids_checksum())
    )


def exact_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and write the index to `output`."""
    return exact_duplicates(read_table(spark, folder, "documents"), output)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(
        read_table(spark, folder, "documents"), PieceAutomaton.from_tokenizer()
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality."""
    docs = read_table(spark, folder, "documents")
    return _predictions(
        score_quality(docs, quality_model(spark, docs, folder)), QUALITY_HELD_OUT
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 2."""
    groups = simhash_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))


def domain_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-document sampling rates that match the target language mix while preserving the total token count."""
    docs = read_table(spark, folder, "documents")
    rates = mixing_rates(
        docs,
        domain_model(docs),
        Mix(LANGUAGE_WEIGHTS, count_tokens=make_token_counter()),
    )
    membership = F.array_max("posterior").alias("membership")
    return rates.select("doc_id", "n_tokens", "domain", membership, "rate", "n_copies")


def token_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents' token ids to a store in `output`, then read each document back through the index."""
    store = write_token_store(
        read_table(spark, folder, "documents"), STORE_END_ID, output
    )
    return store.fetch(store.doc_ids(spark)).select(
        "doc_id", "start", "n_tokens", ids_checksum()
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. Pages in `labels` count as reviewed, and are marked blocked if low quality or toxic."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_blocked = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")
    reviews = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), is_blocked
    )
    learned_rules = learn_url_rules(pages.join(reviews, "page_id"))
    return (
        classify_urls(pages, SITE_RULES, learned_rules)
        .drop("url")
        .withColumn("pattern", F.array_join("pattern", " "))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity. Negative labels are used only to estimate the toxic class prior."""
    docs = read_table(spark, folder, "documents")
    labels = _training_labels(spark, folder, "toxic", TOXICITY_HELD_OUT)
    corpus = DeduplicatedCorpus(docs)
    model = fit_toxicity_model(
        corpus, labels.where(F.col("label") == 1), estimate_prior(corpus.labels(labels))
    )
    return _predictions(score_toxicity(docs, model), TOXICITY_HELD_OUT)


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item to check the corpus for benchmark contamination."""
    return search(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def indexed_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add the documents to the index in `output`, then search the full index for each benchmark item's top 10."""
    index = SearchIndex(spark, output or create_scratch_folder(spark, "search-index"))
    index.add(read_table(spark, folder, "documents"))
    return index.search(read_table(spark, folder, "benchmark"))


def web_archive(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Archive all pages in `output`, then restore and list their records. Write WARC files to `export` if given."""
    restored = archive_pages(read_table(spark, folder, "pages"), output).records()
    if export:
        write_warc_files(restored, export)
    return index_captures(parse_records(restored, record_bytes())).drop(
        "url", "record_id"
    )


def collapse_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Find periodic runs of at least 12 words in each document, and return the text with each run cut to one period."""
    return periodic_runs(read_table(spark, folder, "documents"))
