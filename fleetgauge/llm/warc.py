"""Read and write WARC (ISO 28500) records as DataFrame rows.

Each record is split into three byte strings that concatenate to its exact bytes. `head` is the WARC header plus the
HTTP header if the block is an HTTP message. `payload` is the rest of the block, as transmitted. `tail` is the line
breaks that terminate the record.
"""

import gzip
import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import FileSystem
from fleetgauge.llm.shared_files import create_file, open_file
from fleetgauge.llm.tasks import Batches, map_batches, runs
from fleetgauge.llm.texts import CHUNK_BYTES, iter_text_chunks

VERSION = "WARC/1.1"
LINE_END = "\r\n"

# The standard recommends 1 GB files. The writer rolls over to a new file at the first record past this size.
FILE_BYTES = 10**9

# Manifest of a directory's committed files, one per line. The leading underscore makes Spark's readers skip it.
FILE_LIST = "_warc.paths"

PARTS = pa.schema(dict.fromkeys(["head", "payload", "tail"], pa.binary()))
PARTS_DDL = "head binary, payload binary, tail binary"

GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:\s*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_BLOCK = re.compile(
    rb"^content-type:\s*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


class MalformedWarc(ValueError):
    """Raised when the input cannot be parsed as complete WARC records."""


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including its terminating blank line. Fields with null values are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(2 * LINE_END)
    )


def as_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    unsafe_codes = [*range(0x21), 0x7F]
    encoded = reduce(
        lambda acc, code: F.replace(acc, F.lit(chr(code)), F.lit(f"%{code:02X}")),
        unsafe_codes,
        url,
    )
    return F.when(url.rlike(r"[\x00-\x20\x7F]"), encoded).otherwise(url)


def field(name: str) -> Column:
    """Extract the first value of a WARC header field from `head`, or null if absent. `name` is case-insensitive."""
    header = F.substring_index(
        F.make_valid_utf8(F.col("head").cast("string")), 2 * LINE_END, 1
    )
    return F.nullif(
        F.trim(F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)),
        F.lit(""),
    )


def sha1_base32(data: Column | str) -> Column:
    """Compute the SHA-1 digest in uppercase Base32, the format used by WARC digest fields."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.concat(*groups)

    digits = F.transform(F.array(F.sha1(data)), hex_to_base32hex)[0]
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def record_bytes() -> Column:
    """Concatenate a row's parts into the full record, treating null parts as empty."""
    return F.concat(*(F.coalesce(name, F.lit(b"")) for name in PARTS.names))


def _read_header(stream: io.BufferedIOBase) -> bytes:
    lines = [stream.readline(len(VERSION) + 16)]
    if not lines[0].startswith(b"WARC/"):
        raise MalformedWarc(f"Expected the start of a record, but found {lines[0]!r}")
    while lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise MalformedWarc("A record ends within its header")
    return b"".join(lines)


def split_records(stream: io.BufferedReader) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the head, payload and tail of each record in a stream, holding only one record in memory at a time."""
    while stream.peek(1):
        header = _read_header(stream)
        length_match = _CONTENT_LENGTH.search(header)
        if not length_match:
            raise MalformedWarc("A record has no Content-Length")
        block = stream.read(int(length_match[1]))
        tail = bytearray()
        while stream.peek(1)[:1] in (b"\r", b"\n"):
            tail += stream.read(1)
        if not tail:
            raise MalformedWarc("A record doesn't end where its Content-Length says")
        http_separator = _HTTP_BLOCK.search(header) and _BLANK_LINE.search(block)
        n_header_bytes = http_separator.end() if http_separator else 0
        yield header + block[:n_header_bytes], block[n_header_bytes:], bytes(tail)


def to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows containing WARC record parts into Arrow batches of bounded size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(part) for part in row if isinstance(part, bytes))
        if n_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def _iter_binary_values(batches: Batches, column: str) -> Iterator[bytes]:
    return (
        value
        for batch in batches
        for _, chunk in iter_text_chunks(batch[column])
        for value in chunk
    )


def parse_records(df: DataFrame, column: Column | str = "record") -> DataFrame:
    """Parse the records in a binary column into `head`, `payload` and `tail`. Null or empty values yield no rows."""

    def parse_batches(batches: Batches) -> Batches:
        streams = (
            io.BufferedReader(io.BytesIO(value))
            for value in _iter_binary_values(batches, "record")
        )
        return to_record_batches(
            (record for stream in streams for record in split_records(stream)), PARTS
        )

    return map_batches(
        df.select(F.coalesce(column, F.lit(b"")).alias("record")),
        parse_batches,
        PARTS_DDL,
    )


def list_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` of each `.warc` and `.warc.gz` file in a directory, using its manifest if present."""
    fs = FileSystem(spark, path)
    if fs.exists(f"{path}/{FILE_LIST}"):
        paths = [
            f"{path}/{name}"
            for name in fs.read_text(f"{path}/{FILE_LIST}").splitlines()
        ]
    else:
        paths = [path]
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.{warc,warc.gz}")
        .load(paths)
    )
    return files.select("_metadata.file_path")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files, tagging each record with its `file` and index (`number`).

    Each file is streamed through a single task, so it need not fit in memory. A corrupt file fails the job with an
    error naming it. If the directory has a manifest, as written by `write_warc_files`, only the listed files are read.
    """

    def read_file(uri: str) -> Iterator[tuple]:
        with open_file(uri) as file:
            stream = io.BufferedReader(file, CHUNK_BYTES)
            if stream.peek(2).startswith(GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            try:
                for record_index, parts in enumerate(
                    split_records(io.BufferedReader(stream))
                ):
                    yield *parts, uri, record_index
            except (MalformedWarc, EOFError, gzip.BadGzipFile) as error:
                raise MalformedWarc(f"{uri}: {error}") from error

    def read_batches(batches: Batches) -> Batches:
        records = (
            record
            for batch in batches
            for uri in batch["file_path"].to_pylist()
            for record in read_file(uri)
        )
        return to_record_batches(
            records, pa.schema([*PARTS, ("file", pa.string()), ("number", pa.int64())])
        )

    return map_batches(
        list_warc_files(spark, path),
        read_batches,
        f"{PARTS_DDL}, file string, number long",
    )


def write_warc_files(
    records: DataFrame, path: str, file_bytes: int = FILE_BYTES, level: int = 6
) -> list[str]:
    """Write records to `.warc.gz` files in a new directory, one gzip member per record, and return the file names.

    Record order is preserved within a partition. Each task attempt writes to unique file names. The manifest is
    written last and lists only the files from attempts that Spark accepted.
    """
    fs = FileSystem(records.sparkSession, path)
    if fs.exists(f"{path}/{FILE_LIST}"):
        raise FileExistsError(f"{path} already holds WARC files")
    uri = fs.uri_of(path)

    def write_batches(batches: Batches) -> Batches:
        for (partition,), group in runs(batches, ["partition"]):
            members = (
                gzip.compress(record, level, mtime=0)
                for record in _iter_binary_values(group, "record")
            )
            for file_index, first_member in enumerate(members):
                name = (
                    f"{partition:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.warc.gz"
                )
                with create_file(f"{uri}/{name}") as file:
                    file.write(first_member)
                    while file.tell() < file_bytes and (member := next(members, None)):
                        file.write(member)
                yield pa.record_batch({"name": [name]})

    serialized = records.select(
        record_bytes().alias("record"), F.spark_partition_id().alias("partition")
    )
    names = sorted(
        name
        for (name,) in map_batches(serialized, write_batches, "name string").collect()
    )
    fs.publish(f"{path}/{FILE_LIST}", "".join(f"{name}\n" for name in names))
    return names
