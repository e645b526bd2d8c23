"""Round-trip tests for the web archive and WARC files. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import jobs, jobs_sql, warc, web_archive
from fleetgauge.llm.warc_index import fetch_records, locate_records
from fleetgauge.llm.web_archive import (
    WebArchive,
    archive_pages,
    archive_records,
    index_captures,
)
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, run_corpus_sql

CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
HTML = [
    *EDGE_CASE_TEXTS,
    "<p>same</p>",
    WARC_LIKE_PAYLOAD,
    "<p>same</p>",
    "<p>Same</p>",
    "é" * 3_000_000,
    "<p>same</p>",
]
URLS = [
    None,
    "",
    "http://example.com/a b\r\nWARC-Type: forged",
    "https://example.org/東京",
]
PAGES = [(3 * i - 4, URLS[i % len(URLS)], html) for i, html in enumerate(HTML)]


def record(header: str, block: bytes, tail: bytes = b"\r\n\r\n") -> bytes:
    return header.format(len(block)).encode("latin-1") + block + tail


RESPONSE_TEMPLATE = "WARC/1.0\r\nwarc-type:response\r\nX: é\r\n\tfolded\r\nContent-Type: application/http\r\nContent-Length: {}\r\n\r\n"
THIRD_PARTY_RECORDS = [
    record(
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nCONTENT-LENGTH:  {} \r\n\r\n",
        b"software: none\r\n",
    ),
    record(RESPONSE_TEMPLATE, b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n\x00\xff\r\n\r\n"),
    record(RESPONSE_TEMPLATE, b"HTTP/1.1 404 Not Found\nServer: b\n\n\x00\xff\r\n\r\n"),
    record(RESPONSE_TEMPLATE, b"HTTP/1.1 200 cut short"),
    *[record("WARC/1.1\nWARC-Type: resource\nContent-Length: {}\n\n", b"", b"\n\n\n")]
    * 2,
]


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "address", "payload", "head", "size"], F.lit("mine")
    )
    return (
        create_df(spark, "page_id long, url string, html string", rows)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )


def expected_captures(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    latest_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    captures = []
    for page_id, payload in payloads.items():
        is_revisit = (
            len(payload) >= min_revisit_bytes
            and latest_id_by_payload[payload] != page_id
        )
        type_and_ref = (
            ("revisit", latest_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        captures.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return captures


@pytest.mark.parametrize("min_revisit_bytes", [0, 11, 12])
def test_pages_round_trip_through_warc_files_as_responses_and_revisits(
    spark, tmp_path, min_revisit_bytes
):
    edge_case_rows = [
        *PAGES,
        PAGES[-1],
        (PAGES[-2][0], None, None),
        (None, "http://example.com/", "no id"),
    ]
    archive = archive_pages(
        pages(spark, edge_case_rows), f"{tmp_path}/the archive", min_revisit_bytes
    )
    payloads = {(html or "").encode() for html in HTML}
    assert dict(collect_tuples(archive.payloads())) == {
        hashlib.sha256(payload).hexdigest(): payload for payload in payloads
    }

    filenames = warc.write_warc_files(
        WebArchive.open(spark, archive.path).records(), f"{tmp_path}/the files", 600
    )
    (tmp_path / "the files" / "stray.warc.gz").write_bytes(
        (tmp_path / "the files" / filenames[0]).read_bytes()
    )
    captures = index_captures(
        warc.read_warc_files(spark, f"{tmp_path}/the files")
    ).toArrow()
    assert_rows(
        collect_tuples(captures, *CAPTURE_COLUMNS),
        expected_captures(PAGES, min_revisit_bytes),
    )
    escaped_url = "http://example.com/a%20b%0D%0AWARC-Type:%20forged"
    assert set(captures["url"].to_pylist()) == {"about:blank", escaped_url, URLS[-1]}
    assert (
        len(set(captures["record_id"].to_pylist())) == len(PAGES)
        and len(filenames) > archive.n_buckets
    )


def test_third_party_records_are_restored_byte_for_byte(spark, tmp_path, output):
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (crawl_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    archive = archive_records(warc.read_warc_files(spark, str(crawl_dir)), output)
    assert_rows(
        archive.records().select(warc.record_bytes()),
        [(raw,) for raw in 2 * THIRD_PARTY_RECORDS],
    )
    distinct_payloads = [
        b"",
        b"\x00\xff\r\n\r\n",
        b"software: none\r\n",
        b"HTTP/1.1 200 cut short",
    ]
    assert_rows(archive.payloads().select("payload"), zip(distinct_payloads))
    assert archive.records(warc.field("WARC-Type") == "response").count() == 6


def test_fetches_records_by_offset_from_plain_and_gzip_files(spark, tmp_path):
    records = [
        record(
            RESPONSE_TEMPLATE,
            b"HTTP/1.1 200 OK\r\n\r\n" + random.Random(1).randbytes(400_000),
        ),
        *THIRD_PARTY_RECORDS,
    ]
    members = list(map(gzip.compress, records))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "one member.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    index_df = spark.createDataFrame(locate_records(spark, str(tmp_path)).toArrow())
    edge_case_df = (
        index_df.union(index_df)
        .union(index_df.withColumn("offset", F.lit(None)))
        .withColumn("payload", F.lit("mine"))
    )
    assert_rows(
        fetch_records(edge_case_df).select(warc.record_bytes()), zip(3 * records)
    )
    assert not collect_tuples(fetch_records(index_df.limit(0)))

    # Reads start at the record's gzip member, so a corrupt earlier member is only detected when it is fetched.
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join([members[0][:20].ljust(len(members[0])), *members[1:]])
    )
    warcinfo_df = index_df.where(warc.field("WARC-Type") == "warcinfo")
    assert_rows(
        fetch_records(warcinfo_df).select(warc.record_bytes()),
        zip(3 * THIRD_PARTY_RECORDS[:1]),
    )
    with pytest.raises(Exception, match="members.warc.gz: "):
        fetch_records(index_df).collect()


def test_revisits_are_replayed_with_the_referenced_response_payload(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CROWDED_RECORDS", 10)
    rows = [*PAGES, *((1000 + i, None, "popular") for i in range(40))]
    archive = archive_pages(pages(spark, rows))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_rows(archive.pages().select("page_id", "payload"), expected)
    revisit_df = archive.records(warc.field(web_archive.PAGE_FIELD) == "1000")
    for base, payload in ((archive, b"popular"), (None, None)):
        replayed_df = archive_records(revisit_df, base=base).pages(
            warc.field("WARC-Type") == "revisit"
        )
        assert_rows(
            replayed_df, [(1000, "about:blank", "1970-01-01T00:00:00Z", payload)]
        )


def test_skewed_payload_uses_salted_join_and_others_use_bucketed_join(
    spark, configure, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (b"head %d" % i, b"own %d" % i if i % 2 else b"crowded", None)
        for i in range(3000)
    ]
    archive = archive_records(
        create_df(spark, "head binary, payload binary, tail binary", rows), output
    )
    assert archive.crowded == [hashlib.sha256(b"crowded").hexdigest()]
    restored_df = archive.records()
    assert "Bucketed: true" in get_physical_plan(
        restored_df
    ) and "_salt" in get_physical_plan(restored_df)
    assert_rows(restored_df, [(head, payload, b"") for head, payload, _ in rows])


def test_incremental_crawl_stores_only_new_payloads(spark, tmp_path):
    archive = None
    for crawl in range(3):
        rows = [
            (page_id, None, f"version {min(page_id, crawl)}") for page_id in range(5)
        ]
        archive = archive_pages(pages(spark, rows), f"{tmp_path}/{crawl}", base=archive)
    assert collect_tuples(
        spark.read.parquet(f"{archive.path}/payloads"), "payload"
    ) == [(b"version 2",)]
    restored_df = WebArchive.open(spark, archive.path).records()
    assert get_physical_plan(restored_df).count("hashpartitioning") == 1
    assert_rows(
        index_captures(restored_df).select(*CAPTURE_COLUMNS), expected_captures(rows)
    )


def test_bucket_count_scales_with_data_size_with_at_most_one_file_per_bucket(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(web_archive, "BUCKET_BYTES", 10_000)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.bucketing.maxBuckets": "20",
        }
    )
    archive = None
    for n_records, n_buckets in ((10, 3), (80, 9), (500, 18)):
        rows = [(b"head %d" % i, b"%01000d" % i, b"") for i in range(n_records)]
        archive = archive_records(
            create_df(spark, "head binary, payload binary, tail binary", rows),
            base=archive,
        )
        new_payloads_df = spark.read.parquet(f"{archive.path}/payloads")
        assert (
            archive.n_buckets == n_buckets
            and len(new_payloads_df.inputFiles()) <= n_buckets
        )
        assert_rows(archive.records(), rows)
    assert new_payloads_df.count() == 420


def test_rejects_payload_digest_collisions(spark, monkeypatch, output):
    monkeypatch.setattr(
        web_archive,
        "_address",
        lambda payload="payload": F.octet_length(payload).cast("string"),
    )
    with pytest.raises(Exception, match="Different payloads have the same digest"):
        archive_pages(pages(spark, [(1, None, "one"), (2, None, "two")]), output)
    assert not Path(output, "manifest.json").exists()
    with pytest.raises(Exception, match="Different payloads have the same digest"):
        archive_pages(
            pages(spark, [(2, None, "two")]),
            base=archive_pages(pages(spark, [(1, None, "one")])),
        )


def test_detects_corrupt_payload(spark, output):
    archive = archive_pages(pages(spark, [(1, None, "sound")]), output)
    for file in Path(output, "payloads").glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.set_column(
                1, "payload", pc.replace_substring(table["payload"], "o", "0")
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="A payload is missing or damaged"):
        archive.records().collect()


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        THIRD_PARTY_RECORDS[1][:30],
        THIRD_PARTY_RECORDS[1][:-9],
        b"WARC/1.1\r\n\r\n",
    ],
)
def test_rejects_malformed_records(damaged):
    with pytest.raises(warc.MalformedWarc):
        list(
            warc.split_records(
                io.BufferedReader(io.BytesIO(THIRD_PARTY_RECORDS[0] + damaged))
            )
        )


def test_records_have_required_warc_fields(spark):
    revisit, response = sorted(
        collect_tuples(
            archive_pages(pages(spark, [(1, "u:1", "x"), (2, "u:2", "x")])).records()
        )
    )[::-1]
    for (head, payload, tail), warc_type in (
        (revisit, b"revisit"),
        (response, b"response"),
    ):
        header, block = (head + payload).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and tail == b"\r\n\r\n"
            and block.startswith(b"HTTP/1.1 200 OK\r\n")
        )
        assert (fields[b"WARC-Type"], int(fields[b"Content-Length"])) == (
            warc_type,
            len(block),
        )
        assert re.fullmatch(
            rb"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields[b"WARC-Record-ID"]
        )
        assert fields[b"WARC-Date"] == b"1970-01-01T00:00:00Z" and (
            b"WARC-Profile" in fields
        ) == (warc_type == b"revisit")
    assert (revisit[1], response[1]) == (b"", b"x")


def test_empty_input_produces_empty_archive(spark, output):
    records_df = archive_pages(pages(spark, [])).records()
    assert not warc.write_warc_files(records_df, output)
    assert not collect_tuples(index_captures(records_df)) and not collect_tuples(
        warc.read_warc_files(spark, output)
    )


def test_job_matches_reference_sql(spark, tmp_path, sample_data):
    pages_df = spark.read.parquet(f"{sample_data('sf0.01')}/pages.parquet")
    pages_df.union(
        pages_df.withColumn("page_id", -1 - F.col("page_id")).limit(9)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        jobs.web_archive(spark, str(tmp_path)),
        run_corpus_sql(str(tmp_path), jobs_sql.PAGE_CAPTURES),
    )
