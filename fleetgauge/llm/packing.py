"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Spark tokenizes the documents, splits them into pieces and builds a histogram of piece lengths. The linear program in
`cutting_stock` needs only this histogram, whose size is the sequence capacity. The resulting plan maps the n-th piece
of each length to a position, so placement only requires ranking the pieces and looking up each rank.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.cutting_stock import Configuration, plan_bins
from fleetgauge.llm.tasks import Batches, map_batches
from fleetgauge.llm.texts import (
    sizes_to_bounds,
    iter_text_chunks,
    bounds_to_segment_ids,
)
from fleetgauge.llm.tokenizing import EncodedTexts, encoder_for, read_tokenizer
from fleetgauge.session import checkpoint_iteration

SEQUENCE_TOKENS = 2048

# Rank pieces of each length in salt buckets ("lanes") of about this many rows to spread common lengths across tasks.
LANE_ROWS = 128
MAX_LANES = 65_536

# A lane is skewed if it exceeds its expected size by this factor, which only happens with duplicate rows.
CROWDING = 8

_SLOTS = (
    "length long, n_lanes long, "
    "slots array<struct<first_rank long, first_sequence long, first_offset long, copies long>>"
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece` (zero-based), `start` (token
    offset in the document), `length`, and `ids` as little-endian 32-bit integers. A null or empty text yields one
    piece containing only `end_id`. All rows are processed, including duplicates and rows with a null ID, because a mix
    may repeat documents intentionally. Other columns are ignored regardless of name, and empty input produces empty
    output.
    """
    tokenizer_definition = read_tokenizer(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                token_ids, bounds = encoder_for(tokenizer_definition).encode(
                    texts, end_id
                )
                doc_lengths = np.diff(bounds)
                piece_bounds = sizes_to_bounds(-(-doc_lengths // capacity))
                doc_idx = bounds_to_segment_ids(piece_bounds)
                piece_idx = np.arange(len(doc_idx))
                end = (
                    doc_lengths[doc_idx]
                    - (piece_bounds[doc_idx + 1] - 1 - piece_idx) * capacity
                )
                start = np.maximum(end - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": (piece_idx - piece_bounds[doc_idx]).astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": EncodedTexts(
                            token_ids, sizes_to_bounds(end - start)
                        ).to_arrow(),
                    }
                )

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build a lookup table with one row per piece length, listing its slots in the planned sequences.

    A slot holds the pieces starting at `first_rank`, with `copies` pieces per sequence. The slot count is bounded by
    the number of solver passes and the capacity, regardless of the number of pieces.
    """
    slots = defaultdict(list)
    n_placed = Counter()
    n_sequences = 0
    for configuration, n_bins in sorted(plan.items()):
        offset = 0
        for length, copies in configuration:
            slots[length].append((n_placed[length], n_sequences, offset, copies))
            n_placed[length] += n_bins * copies
            offset += length * copies
        n_sequences += n_bins
    rows = [
        (length, min(math.ceil(n_placed[length] / LANE_ROWS), MAX_LANES), slots[length])
        for length in slots
    ]
    return spark.createDataFrame(rows, _SLOTS)


def _assign_lanes(
    pieces: DataFrame, lane_counts: DataFrame, n_pieces: int
) -> DataFrame:
    """Add a `lane` salt column based on the row hash. Rows in skewed lanes are redistributed by a hash of `serial`."""
    salted = pieces.join(F.broadcast(lane_counts), "length").withColumn(
        "lane", F.pmod("draw", "n_lanes")
    )
    # Fewer than MAX_LANES lanes can exceed this threshold, which bounds the broadcast size.
    is_skewed = F.col("count") > CROWDING * max(LANE_ROWS, n_pieces / MAX_LANES)
    skewed_lanes = checkpoint_iteration(
        salted.groupBy("length", "lane").count().where(is_skewed)
    )
    new_lane = F.when(is_skewed, F.pmod(F.xxhash64("serial"), "n_lanes")).otherwise(
        F.col("lane")
    )
    return (
        salted.join(F.broadcast(skewed_lanes), ["length", "lane"], "left")
        .withColumn("lane", new_lane)
        .drop("count")
    )


def _ranked_within_length(laned: DataFrame) -> DataFrame:
    """Assign zero-based ranks within each piece length. Ordering by row hash keeps task retries deterministic."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        laned.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    row_num = F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw"))
    return laned.join(offsets, ["length", "lane"]).select(
        "row", "length", (F.col("before") + row_num - 1).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that every sequence is contiguous and fits within `capacity`.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Input columns are preserved, except that
    existing `sequence_id` and `offset` columns are overwritten. Duplicate rows are placed separately. Sequence IDs
    start at 0 and are ordered by bin configuration, so shuffle the sequences before training.
    """
    spark = pieces.sparkSession
    pieces = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.xxhash64("*").alias("draw"),
    )
    pieces = checkpoint_iteration(
        pieces.withColumn("serial", F.monotonically_increasing_id())
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")

    slots = _build_slots(spark, plan_bins(demand))
    ranked = _ranked_within_length(
        _assign_lanes(pieces, slots.select("length", "n_lanes"), int(demand.sum()))
    )
    slot = F.element_at(
        F.filter("slots", lambda slot: slot["first_rank"] <= F.col("rank")), -1
    )
    placed = ranked.join(F.broadcast(slots), "length").withColumn("slot", slot)
    sequence_id = F.expr(
        "slot.first_sequence + (rank - slot.first_rank) div slot.copies"
    )
    offset = F.expr(
        "slot.first_offset + (rank - slot.first_rank) % slot.copies * length"
    )
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `lengths` ordered by offset.

    The lengths are needed to build attention masks. A sequence never has more pieces than tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
