"""A content-addressed archive of WARC records with deduplicated payloads.

An archive is a directory containing:

- `payloads/`: payloads keyed by `address`, their SHA-256 digest. Payloads with the same address are compared byte by
  byte on write, and digests are verified on read. The table is bucketed by address, and the bucket count scales with
  the data size.
- `heads/`: each record's exact `head` and `tail`, and the address and size of its payload.
- `manifest.json`: the bucket count, the skewed addresses (`crowded`), and the optional *base*. It is written last as
  the commit marker, so an archive without it is treated as nonexistent.

The base is the archive of an earlier crawl. Payloads already stored anywhere in the base chain are not written again.

Joining the two tables restores the records byte for byte. The bucketed join shuffles only the heads, so payloads are
shuffled just once, on write. The few payloads with too many records for one task use a salted join instead.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import FileSystem
from fleetgauge.llm import warc
from fleetgauge.llm.corpus import deduplicate_by_id
from fleetgauge.llm.tasks import shuffle_partitions
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join, union_by_name
from fleetgauge.session import checkpoint_iteration, create_scratch_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC extension field that links a record to its source page row.
PAGE_FIELD = "Page-ID"

# Default capture time: pages have no capture timestamp, and jobs never read the system clock.
UNKNOWN_TIME = datetime(1970, 1, 1)

# An address is skewed if its record count exceeds both this threshold and the average per bucket.
CROWDED_RECORDS = 1000

# Target payload bytes per bucket, since each bucket is restored by a single task.
BUCKET_BYTES = 256 << 20


def _address(payload: Column | str = "payload") -> Column:
    return F.sha2(payload, 256)


def _value_or_raise(is_valid: Column, value: Column, message: str) -> Column:
    return F.when(is_valid, value).otherwise(
        F.raise_error(F.concat(F.lit(f"{message}: "), "address"))
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing through its catalog. The table is external, so dropping it leaves the files in place.
    """
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class WebArchive:
    """An archive directory and its manifest metadata."""

    spark: SparkSession
    path: str
    n_buckets: int
    crowded: list[str]
    base: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark,
            path,
            **json.loads(FileSystem(spark, path).read_text(f"{path}/manifest.json")),
        )

    def heads(self) -> DataFrame:
        """Return all records without their payloads. Use `warc.field` to extract header fields."""
        return self.spark.read.schema(
            "head binary, tail binary, address string"
        ).parquet(f"{self.path}/heads")

    def _payload_tables(self) -> list[DataFrame]:
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} (address string, payload binary) USING parquet "
                f"CLUSTERED BY (address) INTO {self.n_buckets} BUCKETS LOCATION :folder",
                {
                    "folder": FileSystem(self.spark, self.path).qualified(
                        f"{self.path}/payloads"
                    )
                },
            )
            table = self.spark.table(name)
        return (
            [table, *self.open(self.spark, self.base)._payload_tables()]
            if self.base
            else [table]
        )

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` and its `address`, including those in base archives.

        Filtering on an address prunes each table scan to one bucket.
        """
        return union_by_name(self._payload_tables())

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add the `payload` for each row's `address`, or null if there is no match.

        Each payload table is joined separately to preserve its bucketing.
        """
        joined = rows.withColumn("payload", F.lit(None).cast("binary"))
        for table in self._payload_tables():
            joined = joined.join(
                table.withColumnRenamed("payload", "stored").hint("merge"),
                "address",
                "left",
            )
            joined = joined.withColumn("payload", F.coalesce("payload", "stored")).drop(
                "stored"
            )
        return joined

    def records(self, where: Column | None = None) -> DataFrame:
        """Restore records as `head`, `payload` and `tail`, optionally filtering their heads with `where`.

        The job fails if a payload is missing or its digest doesn't match its address.
        """
        heads = self.heads() if where is None else self.heads().where(where)
        return self._with_payloads(heads).select("head", "payload", "tail")

    def pages(self, where: Column | None = None) -> DataFrame:
        """Replay captures as `page_id`, `url`, `date` and `payload`, optionally filtering their heads with `where`.

        A revisit gets the payload of the response it references in this archive or a base, or null if there is none.
        References are resolved by joining heads only, which avoids shuffling payloads. Records not written by
        `archive_pages` have no page id.
        """
        heads = self.heads() if where is None else self.heads().where(where)
        page_id = warc.field(PAGE_FIELD).try_cast("long")
        record_type = warc.field("WARC-Type")
        page_cols = {
            "page_id": page_id,
            "url": warc.field("WARC-Target-URI"),
            "date": warc.field("WARC-Date"),
        }
        parsed = heads.withColumns(page_cols)
        revisits = parsed.where(record_type == "revisit").select(
            *page_cols, warc.field("WARC-Refers-To").alias("target")
        )
        targets = checkpoint_iteration(
            self._responses().groupBy("target").agg(F.max("address").alias("address"))
        )
        resolved = salted_join(revisits, targets, ["target"], "left", LIGHT_SALT_WAYS)
        pages = checkpoint_iteration(
            union_by_name([parsed.where(record_type == "response"), resolved]).select(
                *page_cols, "address"
            )
        )
        matched = pages.dropna(subset="address")
        replayed = replace(
            self,
            crowded=_find_skewed_addresses(matched, matched.count(), self.n_buckets),
        )._with_payloads(matched)
        return union_by_name([replayed, pages.where(F.col("address").isNull())]).select(
            *page_cols, "payload"
        )

    def _responses(self) -> DataFrame:
        """Return the record id (`target`) and `address` of each response in this archive and its bases."""
        responses = self.heads().where(warc.field("WARC-Type") == "response")
        targets = responses.select(
            warc.field("WARC-Record-ID").alias("target"), "address"
        )
        return (
            targets.union(self.open(self.spark, self.base)._responses())
            if self.base
            else targets
        )

    def _with_payloads(self, heads: DataFrame) -> DataFrame:
        is_skewed = F.col("address").isin(self.crowded)
        joined = self.look_up(heads.where(~is_skewed))
        if self.crowded:
            skewed_payloads = checkpoint_iteration(self.payloads().where(is_skewed))
            joined = joined.unionByName(
                salted_join(
                    heads.where(is_skewed), skewed_payloads, ["address"], "left"
                )
            )
        payload = _value_or_raise(
            _address() == F.col("address"),
            F.col("payload"),
            "A payload is missing or damaged",
        )
        return joined.withColumn("payload", payload)


def _find_skewed_addresses(heads: DataFrame, n_heads: int, n_buckets: int) -> list[str]:
    """Return the addresses whose record count exceeds the skew threshold.

    Each exceeds the average count per bucket, so fewer than `n_buckets` addresses are collected.
    """
    skewed = (
        heads.groupBy("address")
        .count()
        .where(F.col("count") > max(n_heads / n_buckets, CROWDED_RECORDS))
    )
    return sorted(row["address"] for row in skewed.collect())


def _new_payloads(payloads: DataFrame, base: WebArchive | None) -> DataFrame:
    """Return the distinct payloads not already in `base`, with their addresses. A hash collision fails the job."""
    collision_message = "Different payloads have the same digest"
    # collect_set compares full values and deduplicates map-side, before the shuffle.
    variants = payloads.groupBy(_address().alias("address")).agg(
        F.collect_set("payload").alias("variants")
    )
    unique_payload = _value_or_raise(
        F.size("variants") == 1, F.col("variants")[0], collision_message
    )
    if base:
        is_new = F.col("payload").isNull()
        variants = base.look_up(variants).where(
            _value_or_raise(
                is_new | (F.col("payload") == unique_payload), is_new, collision_message
            )
        )
    return variants.select("address", unique_payload.alias("payload"))


def _estimate_num_buckets(spark: SparkSession, n_bytes: int, least: int) -> int:
    """Estimate the bucket count for `n_bytes` of payload, subject to Spark's bucket limit.

    The payloads are hash-partitioned by address into `least` partitions. Using a multiple of `least` ensures that each
    bucket is written by a single task.
    """
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return least * max(
        min(math.ceil(n_bytes / (least * BUCKET_BYTES)), max_buckets // least), 1
    )


def _store(
    heads: DataFrame, payloads: DataFrame, path: str | None, base: WebArchive | None
) -> WebArchive:
    spark = heads.sparkSession
    heads = heads.select("head", "tail", "address", "size")
    path = path or create_scratch_folder(spark, "web-archive")
    fs = FileSystem(spark, path)
    heads.write.parquet(f"{path}/heads", compression="zstd")
    stored_heads = spark.read.schema(heads.schema).parquet(f"{path}/heads")
    n_records, n_bytes = stored_heads.agg(F.count("*"), F.sum("size")).first()
    n_buckets = _estimate_num_buckets(
        spark, n_bytes or 0, base.n_buckets if base else shuffle_partitions(heads)
    )
    writer = _new_payloads(payloads, base).write.bucketBy(n_buckets, "address")
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=fs.qualified(f"{path}/payloads"), compression="zstd"
        )

    manifest = {
        "n_buckets": n_buckets,
        "crowded": _find_skewed_addresses(stored_heads, n_records, n_buckets),
    }
    if base:
        manifest["base"] = FileSystem(spark, base.path).qualified(base.path)
    fs.publish(f"{path}/manifest.json", json.dumps(manifest, indent=1))
    return WebArchive(spark, path, **manifest)


def archive_records(
    records: DataFrame, path: str | None = None, base: WebArchive | None = None
) -> WebArchive:
    """Write WARC records (`head`, `payload`, `tail`) to a new archive, which is temporary unless `path` is given.

    All rows are kept, including duplicates. Null parts are treated as empty, and other columns are ignored.
    """
    parts = records.select(
        *(
            F.coalesce(name, F.lit(b"")).alias(name)
            for name in ("head", "payload", "tail")
        )
    )
    return _store(
        parts.withColumns({"address": _address(), "size": F.octet_length("payload")}),
        parts,
        path,
        base,
    )


def _derive_record_id(*name: Column | str) -> Column:
    """Build a name-based UUID (version 8), so that record ids are deterministic across task retries."""
    digest = F.sha2(F.concat_ws(" ", *name), 256)
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_warc_headers(captures: DataFrame, date: str) -> DataFrame:
    """Build each capture's WARC head: a `revisit` record if it has an `original`, otherwise a `response`."""
    is_revisit = F.col("original").isNotNull()
    payload_size = F.when(is_revisit, 0).otherwise(F.col("size"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = warc.header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + payload_size,
    }
    return captures.select(
        F.concat(warc.header_block(warc.VERSION, warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        F.lit(2 * warc.LINE_END.encode()).alias("tail"),
        F.when(is_revisit, _address(F.lit(b"")))
        .otherwise(F.col("address"))
        .alias("address"),
        payload_size.alias("size"),
    )


def archive_pages(
    pages: DataFrame,
    path: str | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    base: WebArchive | None = None,
) -> WebArchive:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new archive, temporary unless `path` is given.

    The payload is the full `html` encoded as UTF-8, or empty if `html` is null. Among pages with identical payloads of
    at least `min_revisit_bytes`, the one with the highest id becomes a response and the rest become revisits of it.
    All other pages are responses.

    `captured_at` is in UTC. A null or empty URL becomes `about:blank`. Rows with a null id are dropped, the rest are
    deduplicated by id (`deduplicate_by_id`), and other columns are ignored. Empty input produces an empty archive.
    """
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.col("url").cast("string")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), url, payload), "page_id", "payload"
    )
    captures = checkpoint_iteration(
        pages.select(
            "page_id",
            F.when(url != "", warc.as_uri(url)).otherwise("about:blank").alias("uri"),
            F.octet_length("payload").alias("size"),
            warc.sha1_base32("payload").alias("sha1"),
            _address().alias("address"),
        )
    ).withColumn(
        "record_id", _derive_record_id(F.lit(date), "page_id", "uri", "address")
    )
    originals = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.count("*").alias("n_pages"),
            F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
        )
        .where(F.col("n_pages") > 1)
    )
    joined = salted_join(
        captures, checkpoint_iteration(originals), ["address"], "left", LIGHT_SALT_WAYS
    )
    original = F.when(F.col("original.page_id") != F.col("page_id"), F.col("original"))
    heads = _build_warc_headers(joined.withColumn("original", original), date)
    empty_revisit_payload = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit(b"")
    )
    return _store(
        heads, pages.select("payload").union(empty_revisit_payload), path, base
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index the response and revisit records, with the size and SHA-1 digest of each one's resolved payload.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a revisit's original page), `url`
    and `record_id`. Size and digest are computed from the payload bytes. For a revisit they come from the referenced
    response, and are null if it is not in `records`. Records not written by `archive_pages` have no page id.
    """
    parsed = records.select(
        warc.field(PAGE_FIELD).try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32("payload").alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.field("WARC-Refers-To").alias("target"),
        warc.field("WARC-Target-URI").alias("url"),
        warc.field("WARC-Record-ID").alias("record_id"),
    )
    parsed, payload_cols = checkpoint_iteration(parsed), [
        "payload_bytes",
        "payload_digest",
    ]
    responses, revisits = (
        parsed.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    targets = responses.select(
        F.col("record_id").alias("target"),
        F.struct("page_id", *payload_cols).alias("original"),
    )
    revisited = targets.join(
        revisits.select("target").distinct(), "target", "left_semi"
    )
    originals = checkpoint_iteration(
        revisited.groupBy("target").agg(F.max("original").alias("original"))
    )
    resolved = salted_join(
        revisits, originals, ["target"], "left", LIGHT_SALT_WAYS
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            **{name: F.col(f"original.{name}") for name in payload_cols},
        }
    )
    captures = resolved.unionByName(responses, allowMissingColumns=True)
    return captures.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", "record_id"
    )
