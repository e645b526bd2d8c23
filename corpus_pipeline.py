"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves the input schema, including any extra columns. Null text is treated as an empty string, and empty input
produces empty output. The quality stage scores each row independently. From the second stage on, rows with a null ID
are dropped and rows with the same ID count as one document.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import jobs
from fleetgauge.llm.corpus import keep_documents, read_table
from fleetgauge.llm.exact_dedup import exact_duplicates
from fleetgauge.llm.mixing import Mix, mix_documents
from fleetgauge.llm.packing import split_into_pieces, pack_pieces
from fleetgauge.llm.simhash import simhash_duplicates
from fleetgauge.llm.tokenizing import make_token_counter
from fleetgauge.session import checkpoint_iteration

# Upsampling would reintroduce duplicates, so reach the target weights by downsampling as little as possible.
TRAINING_MIX = Mix(jobs.LANGUAGE_WEIGHTS, size=None, max_rate=1.0)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if there are no training labels."""
    return docs.where(
        jobs.quality_model(spark, docs, sf_dir).score() >= jobs.SCORE_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the longest and breaking ties by lowest ID."""
    return keep_documents(docs, exact_duplicates(docs).where("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of SimHash near-duplicates."""
    return keep_documents(
        docs, simhash_duplicates(docs, shingle_words=3, max_distance=2).where("kept")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains that exceed their target token share. Domains are inferred from the text, never from tags."""
    return mix_documents(
        docs,
        jobs.domain_model(docs),
        replace(TRAINING_MIX, count_tokens=make_token_counter()),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and return each with its token `ids` and position in a 2048-token sequence."""
    return pack_pieces(split_into_pieces(docs).select("*", jobs.ids_checksum()))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_iteration(stage(spark, docs, sf_dir))
    return docs
