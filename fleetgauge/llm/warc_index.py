"""Random access to WARC records through an index of byte offsets.

Crawl files are large, and most jobs need only a few records, such as one site, content type or bad page.
`locate_records` scans the files once to build the index. Filter it on `head`, then pass it to `fetch_records` to read
only the matching records.
"""

import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm import warc
from fleetgauge.llm.shared_files import open_file
from fleetgauge.llm.tasks import Batches, map_batches, shuffle_partitions

# Files are divided into splits of this size, each of which can be fetched by a different task.
SPLIT_BYTES = 32 << 20

_READ_BYTES = 128 << 10
_LOCATION_COLUMNS = ["file", "offset", "number"]
_LOCATION_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "number": pa.int64(),
    }
)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the stream's position. Reading to EOF leaves the stream at the next member."""

    def __init__(self, stream: io.BufferedReader):
        self._stream = stream
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data, inflater = b"", self._inflater
        while not data and not inflater.eof:
            if not (compressed := self._stream.peek(1)):
                raise warc.MalformedWarc("A gzip member is cut short")
            data = inflater.decompress(compressed, len(buffer))
            self._stream.read(
                len(compressed) - len(inflater.unused_data or inflater.unconsumed_tail)
            )
        buffer[: len(data)] = data
        return len(data)


@contextmanager
def _open_warc(uri: str) -> Iterator[io.BufferedReader]:
    with open_file(uri) as file:
        try:
            yield io.BufferedReader(file, _READ_BYTES)
        except (warc.MalformedWarc, zlib.error) as error:
            raise warc.MalformedWarc(f"{uri}: {error}") from error


def _read_records_at_position(
    stream: io.BufferedReader,
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield all records in the gzip member at the stream's position, or a single record if uncompressed."""
    if stream.peek(1).startswith(warc.GZIP_MAGIC[:1]):
        yield from warc.split_records(io.BufferedReader(_GzipMemberReader(stream)))
    elif stream.peek(1):
        yield next(warc.split_records(stream))


def _locate(uri: str) -> Iterator[tuple[bytes, str, int, int]]:
    with _open_warc(uri) as stream:
        while stream.peek(1):
            offset = stream.tell()
            for record_index, (head, _, _) in enumerate(
                _read_records_at_position(stream)
            ):
                yield head, uri, offset, record_index


def _fetch(uri: str, locations: Iterable[dict]) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield the records at the given locations in a file. Locations must be distinct and in ascending order."""
    with _open_warc(uri) as stream:
        for offset, group in groupby(locations, itemgetter("offset")):
            stream.seek(offset)
            records = enumerate(_read_records_at_position(stream))
            for target_index in map(itemgetter("number"), group):
                if not (
                    matched := next(
                        (record for index, record in records if index == target_index),
                        None,
                    )
                ):
                    raise warc.MalformedWarc(
                        f"There is no record {target_index} at offset {offset}"
                    )
                yield matched


def locate_records(spark: SparkSession, path: str) -> DataFrame:
    """Index a directory's WARC files, returning each record's `head`, `file`, `offset` and `number`.

    `offset` is the byte offset of the record's gzip member, or of the record itself in an uncompressed file. `number`
    is the record's index within its member, so it is 0 with one member per record, as the standard recommends. A file
    that is corrupt or splits a record across members fails the job with an error naming it.
    """

    def index_batches(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for uri in batch["file_path"].to_pylist()
            for row in _locate(uri)
        )
        return warc.to_record_batches(rows, _LOCATION_SCHEMA)

    return map_batches(
        warc.list_warc_files(spark, path),
        index_batches,
        from_arrow_schema(_LOCATION_SCHEMA).toDDL(),
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the `head`, `payload` and `tail` of the record at each distinct location (`file`, `offset`, `number`).

    Rows with a null in any location column are dropped, and other columns are ignored. Only locations are shuffled.
    """

    def fetch_batches(batches: Batches) -> Batches:
        by_file = groupby(
            (location for batch in batches for location in batch.to_pylist()),
            itemgetter("file"),
        )
        return warc.to_record_batches(
            (record for uri, group in by_file for record in _fetch(uri, group)),
            warc.PARTS,
        )

    locations = index.select(*_LOCATION_COLUMNS).dropna().distinct()
    partitioned = locations.repartition(
        shuffle_partitions(locations), "file", F.floor(F.col("offset") / SPLIT_BYTES)
    )
    return map_batches(
        partitioned.sortWithinPartitions(*_LOCATION_COLUMNS),
        fetch_batches,
        warc.PARTS_DDL,
    )
