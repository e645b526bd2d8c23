"""A sharded inverted index, built within each partition to avoid shuffling text.

A shard is a contiguous range of one task's documents, indexed from 0. It stores one packed posting list per term,
containing local document indices and term frequencies. This bounds list size even for terms found in every document.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    runs,
    to_lists,
    column_to_numpy,
)
from fleetgauge.llm.texts import (
    CHUNK_TEXTS,
    Texts,
    Words,
    sizes_to_bounds,
    iter_text_chunks,
    bounds_to_segment_ids,
)
from fleetgauge.session import checkpoint_iteration

# Terms are delimited by any non-alphanumeric ASCII character.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Maximum documents per shard, and the posting count at which a shard is flushed early.
SHARD_DOCUMENTS = 4 * CHUNK_TEXTS
SHARD_POSTINGS = 4 << 20

NUMBER_TYPE = np.dtype("<u2")
COUNT_TYPE = np.dtype("<u4")
ID_TYPE = np.dtype("<i8")

TERM_FILTER_BITS = 1 << 22

INDEX_SCHEMA = "shard long, term binary, n_documents long, n_occurrences long, documents binary, counts binary"


def _tokenize(texts: Texts) -> Words:
    return Texts(texts.data.lower(), texts.bounds).words(SEPARATORS)


def distinct_terms() -> Column:
    """Return the distinct terms in `text`: sequences of letters, digits and non-ASCII characters, A-Z lowercased."""

    def extract_terms(texts: Texts) -> pa.ListArray:
        words = _tokenize(texts)
        doc_term_pairs = np.unique(
            bounds_to_segment_ids(words.bounds) << 32 | words.numbers
        )
        bounds = np.searchsorted(doc_term_pairs >> 32, np.arange(len(texts) + 1))
        return to_lists(
            words.distinct.take(doc_term_pairs & 0xFFFFFFFF).cast(pa.binary()), bounds
        )

    return apply_text_udf(extract_terms, "array<binary>")


@dataclass(frozen=True)
class TermFilter:
    """A fixed-size, single-hash Bloom filter of the terms to index. More terms only raise the false positive rate."""

    bits: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> Self:
        bucket = F.crc32("term") % TERM_FILTER_BITS
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bucket % 64).cast("int")
        )
        bitset_words = (
            terms.groupBy(F.shiftright(bucket, 6)).agg(F.bit_or(bit_mask)).toArrow()
        )
        bits = np.zeros(TERM_FILTER_BITS // 64, np.int64)
        bits[bitset_words[0].to_numpy()] = bitset_words[1].to_numpy()
        return cls(bits)

    @classmethod
    def of_all_terms(cls) -> Self:
        return cls(np.full(TERM_FILTER_BITS // 64, -1, np.int64))

    def passes(self, terms: pa.Array) -> np.ndarray:
        buckets = (
            np.fromiter(map(zlib.crc32, Texts.of(terms)), np.int64, len(terms))
            % TERM_FILTER_BITS
        )
        return (self.bits[buckets >> 6] >> (buckets & 63) & 1).astype(bool)


class _Chunk(NamedTuple):
    """A chunk's document IDs, lengths and postings: `terms[term[i]]` occurs `count[i]` times in `document[i]`."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    term: np.ndarray
    document: np.ndarray
    count: np.ndarray


def _count_terms(doc_ids: np.ndarray, texts: Texts, term_filter: TermFilter) -> _Chunk:
    words = _tokenize(texts)
    passes_filter = term_filter.passes(words.distinct)
    positions = np.flatnonzero(passes_filter[words.numbers])
    term_ids = (np.cumsum(passes_filter) - 1)[words.numbers[positions]]
    pairs, counts = np.unique(
        term_ids << 32 | bounds_to_segment_ids(words.bounds)[positions],
        return_counts=True,
    )
    postings = (
        (pairs >> 32).astype(np.int32),
        pairs.astype(NUMBER_TYPE),
        counts.astype(COUNT_TYPE),
    )
    return _Chunk(
        doc_ids, np.diff(words.bounds), words.distinct.filter(passes_filter), *postings
    )


def _group_into_shards(chunks: Iterable[_Chunk]) -> Iterator[list[_Chunk]]:
    shard, n_documents, n_postings = [], 0, 0
    for chunk in chunks:
        if (
            n_documents + len(chunk.ids) > SHARD_DOCUMENTS
            or n_postings >= SHARD_POSTINGS
        ):
            yield shard
            shard, n_documents, n_postings = [], 0, 0
        shard.append(chunk._replace(document=chunk.document + n_documents))
        n_documents = n_documents + len(chunk.ids)
        n_postings = n_postings + len(chunk.term)
    if shard:
        yield shard


def _rows(
    shard: int,
    terms: pa.Array,
    documents: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    def pack(values: np.ndarray) -> pa.Array:
        return (
            Texts(values.tobytes(), bounds * values.itemsize)
            .to_arrow()
            .cast(pa.binary())
        )

    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard),
            "term": terms.cast(pa.binary()),
            "n_documents": np.diff(sizes_to_bounds(counts > 0)[bounds]),
            "n_occurrences": np.diff(sizes_to_bounds(counts)[bounds]),
            "documents": pack(documents),
            "counts": pack(counts),
        }
    )


def _build_inverted_index(shard: int, chunks: list[_Chunk]) -> Batches:
    """Yield a metadata row (null `term`) with the shard's document IDs and lengths, then one row per term."""
    doc_ids, lengths, terms, term_ids, doc_indices, counts = zip(*chunks, strict=True)
    doc_ids = np.concatenate(doc_ids).astype(ID_TYPE)
    lengths = np.concatenate(lengths).astype(COUNT_TYPE)
    yield _rows(shard, pa.nulls(1), doc_ids, lengths, np.array([0, len(doc_ids)]))
    lexicon = pa.concat_arrays(terms).dictionary_encode()
    term_id_maps = np.split(
        lexicon.indices.to_numpy(), sizes_to_bounds(list(map(len, terms)))[1:-1]
    )
    term_ids = np.concatenate(
        [
            id_map[local_ids]
            for id_map, local_ids in zip(term_id_maps, term_ids, strict=True)
        ]
    )
    order = np.argsort(term_ids, kind="stable")
    bounds = sizes_to_bounds(np.bincount(term_ids))
    yield _rows(
        shard,
        lexicon.dictionary,
        np.concatenate(doc_indices)[order],
        np.concatenate(counts)[order],
        bounds,
    )


class Postings(NamedTuple):
    """An inverted index with corpus-wide totals, which are independent of the term filter.

    `lists` contains `shard`, `term`, `n_documents`, and the packed `documents` and `counts`. `shards` contains `shard`,
    the packed document IDs in `documents`, and the document lengths (in terms) in `counts`. The `n_documents` field
    counts documents with at least one term.
    """

    lists: DataFrame
    shards: DataFrame
    n_documents: int
    n_occurrences: int

    @classmethod
    def of(cls, index_rows: DataFrame) -> Self:
        """Create an index from the persisted output of `build_index_rows`."""
        shards = index_rows.where(F.col("term").isNull())
        totals = shards.agg(F.sum("n_documents"), F.sum("n_occurrences")).first()
        posting_lists = index_rows.where(F.col("term").isNotNull()).drop(
            "n_occurrences"
        )
        return cls(
            posting_lists,
            shards.select("shard", "documents", "counts"),
            *(total or 0 for total in totals)
        )


def build_index_rows(
    docs: DataFrame, term_filter: TermFilter, first_shard_number: int = 0
) -> DataFrame:
    """Index the terms that match `term_filter` in a single pass. `doc_id` and `text` must be non-null.

    The low 32 bits of `shard` hold a per-task sequence number starting at `first_shard_number`. Write the rows to
    storage before using them so that shard numbering stays stable if an executor is lost.
    """

    def index_partitions(batches: Batches) -> Batches:
        for (partition_id,), partition_batches in runs(batches, ["partition"]):
            chunks = (
                _count_terms(
                    column_to_numpy(batch, "doc_id")[rows].copy(), texts, term_filter
                )
                for batch in partition_batches
                for rows, texts in iter_text_chunks(batch["text"])
            )
            for shard_number, shard_chunks in enumerate(
                _group_into_shards(chunks), first_shard_number
            ):
                yield from _build_inverted_index(
                    partition_id << 32 | shard_number, shard_chunks
                )

    return map_batches(
        docs.withColumn("partition", F.spark_partition_id()),
        index_partitions,
        INDEX_SCHEMA,
    )


def build_postings(docs: DataFrame, term_filter: TermFilter) -> Postings:
    """Build an index and checkpoint it to the shared directory for the lifetime of the application."""
    return Postings.of(checkpoint_iteration(build_index_rows(docs, term_filter)))
