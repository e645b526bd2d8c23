"""Helpers shared by all corpus operators for reading, deduplicating and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.session import checkpoint_iteration

# Caps the size of the broadcast used to prefilter ids. Fewer buckets shuffle more rows but don't affect results.
ID_BUCKETS = 1 << 22


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def deterministic_uniform(key: Column | str, salt: str) -> Column:
    """Hash the key and salt to a uniform value in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _split_by_id_bucket(
    df: DataFrame, ids: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows definitely not in `ids` and rows sharing a hash bucket with one."""
    name = unique_column_name(df, "bucket")
    bucket = F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS))
    buckets = F.broadcast(
        checkpoint_iteration(ids.select(bucket.alias(name)).distinct())
    )
    return tuple(
        df.join(buckets, bucket == F.col(name), how)
        for how in ("left_anti", "left_semi")
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row whose content sorts last.

    Duplicates are first detected on the id column alone, so content is only shuffled for possible duplicates. Each
    task emits one row per id, no matter how many duplicates it has.
    """
    non_null = df.where(F.col(key).isNotNull())
    duplicate_ids = (
        non_null.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    if duplicate_ids.isEmpty():
        return non_null
    unique, candidates = _split_by_id_bucket(non_null, duplicate_ids, key)
    rank = unique_column_name(df, "rank")
    window = Window.partitionBy(key).orderBy(
        F.desc(content_col), F.to_json(F.struct("*"))
    )
    return unique.union(
        candidates.withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) == 1)
        .drop(rank)
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in `excluded_ids`. Few texts are shuffled if few ids are excluded."""
    unmatched, candidates = _split_by_id_bucket(docs, excluded_ids, "doc_id")
    return unmatched.unionByName(
        candidates.join(excluded_ids.select("doc_id"), "doc_id", "left_anti")
    )


def keep_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is in `selected_ids`, deduplicated by id and with all columns preserved."""
    ids = selected_ids.select(
        F.col("doc_id").alias(name := unique_column_name(docs, "chosen_id"))
    )
    return deduplicate_by_id(docs).join(
        ids, F.col("doc_id") == F.col(name), "left_semi"
    )
