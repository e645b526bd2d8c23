"""Split texts into passages and extract language-independent features for each passage."""

import string
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from fleetgauge.llm.texts import (
    Texts,
    Words,
    sizes_to_bounds,
    byte_table,
    bounds_to_segment_ids,
)

PASSAGE_WORDS = 64

# Byte classes whose frequencies are used as features. Remaining bytes, mostly control characters, form one more class.
BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'`",
    b"()[]{}<>",
    b"-_/\\",
    b"|",
    b"#$%&*+=@^~",
)

# Word length bin edges, in bytes. Each value is the inclusive lower bound of a bin.
WORD_LENGTH_BINS = (2, 3, 4, 5, 7, 10, 14, 21)

WORD_BUCKETS = 64

N_SHAPE_FEATURES = (len(BYTE_KINDS) + 1) + (len(WORD_LENGTH_BINS) + 1) + 4
N_FEATURES = N_SHAPE_FEATURES + WORD_BUCKETS

_KIND_OF_BYTE = byte_table(
    {members: class_id for class_id, members in enumerate(BYTE_KINDS, start=1)}
)


class Bags(NamedTuple):
    """Passage features by document. Document `i` has one or more passages, in `features[bounds[i]:bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        bounds = sizes_to_bounds(
            self.bounds[doc_indices + 1] - self.bounds[doc_indices]
        )
        offsets = (self.bounds[doc_indices] - bounds[:-1])[
            bounds_to_segment_ids(bounds)
        ]
        return Bags(self.features[np.arange(bounds[-1]) + offsets], bounds)


def _shares(bounds: np.ndarray, class_ids: np.ndarray, n_classes: int) -> np.ndarray:
    """Compute the relative frequency of each class within each segment."""
    n_segments = len(bounds) - 1
    sizes = np.diff(bounds)
    bin_ids = np.repeat(np.arange(n_segments) * n_classes, sizes)
    bin_ids += class_ids
    return (
        np.bincount(bin_ids, minlength=n_segments * n_classes).reshape(-1, n_classes)
        / np.maximum(sizes, 1)[:, None]
    )


def _is_repeat(keys: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate keys, excluding each key's first occurrence."""
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _repetition_flags(words: Words, passage_bounds: np.ndarray) -> list[np.ndarray]:
    """Return three word masks: equals the previous word, repeats in its passage, ends a trigram seen in its text."""
    word_ids = words.numbers.astype(np.int64) + 1
    vocab_size = len(words.distinct) + 1
    text_idx = bounds_to_segment_ids(words.bounds)
    positions = np.arange(len(word_ids)) - words.bounds[text_idx]
    lag1_ids, lag2_ids = (np.roll(word_ids, lag) * (positions >= lag) for lag in (1, 2))
    trigrams = (
        (text_idx * vocab_size + lag2_ids) * vocab_size + lag1_ids
    ) * vocab_size + word_ids
    return [
        word_ids == lag1_ids,
        _is_repeat(bounds_to_segment_ids(passage_bounds) * vocab_size + word_ids),
        _is_repeat(trigrams),
    ]


def extract_passage_features(texts: Texts) -> Bags:
    """Split each full text evenly into passages of at most `PASSAGE_WORDS` words and compute their features.

    Features are the relative frequencies of byte classes, word lengths, repetitions and hashed words, plus the passage
    length as a fraction of `PASSAGE_WORDS`, all square-root transformed. A text with no words yields one passage.
    """
    words = texts.words()
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bag_bounds = sizes_to_bounds(n_passages)
    text_idx = bounds_to_segment_ids(bag_bounds)
    passage_idx = np.arange(len(text_idx)) - bag_bounds[text_idx]
    word_bounds = np.append(
        words.bounds[text_idx]
        + passage_idx * n_words[text_idx] // n_passages[text_idx],
        len(words.numbers),
    )
    byte_bounds = np.append(words.starts, 0)[word_bounds]
    byte_bounds[bag_bounds] = texts.bounds

    length_bin = np.searchsorted(
        WORD_LENGTH_BINS, pc.binary_length(words.distinct).to_numpy(), "right"
    )
    bucket = (
        np.fromiter(
            map(zlib.crc32, words.distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        % WORD_BUCKETS
    )
    features = [
        _shares(byte_bounds, texts.classify(_KIND_OF_BYTE), len(BYTE_KINDS) + 1),
        _shares(word_bounds, length_bin[words.numbers], len(WORD_LENGTH_BINS) + 1),
        *(
            _shares(word_bounds, flags, 2)[:, 1]
            for flags in _repetition_flags(words, word_bounds)
        ),
        np.diff(word_bounds) / PASSAGE_WORDS,
        _shares(word_bounds, bucket[words.numbers], WORD_BUCKETS),
    ]
    return Bags(np.sqrt(np.column_stack(features), dtype=np.float32), bag_bounds)
