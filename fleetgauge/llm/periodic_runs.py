"""Detect and collapse periodic repetitions in text.

A *run* is a span of words that repeats at least twice with some minimal period and cannot be extended in either
direction. Shifted by its period, a run matches itself, and that match cannot be extended at either end. Runs therefore
correspond exactly to the maximal pairs whose distance is at most their length, so no extension step is needed. A pair
at a multiple of the period covers the same span, so the minimum distance found for a span is its period.

Every qualifying run has a pair of at least half the minimum run length, so shallower levels of the suffix tree are
never built: a suffix is sorted only if its leading n-gram of that size occurs at least twice in the same text.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.maximal_pairs import close_maximal_pairs, suffix_array
from fleetgauge.llm.tasks import apply_text_udf, to_lists
from fleetgauge.llm.texts import Texts, Words, sizes_to_bounds, bounds_to_segment_ids

MIN_WORDS = 12

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _find_repeated_ngrams(
    words: Words, text_idx: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and IDs of n-grams that may be repeated within their text.

    Hashing filters out most positions. IDs are derived from the words themselves, so hash collisions are harmless.
    """
    n_ngrams = max(len(text_idx) - ngram_size + 1, 0)
    hashes = text_idx[:n_ngrams].astype(np.uint64)
    word_ids = words.numbers.astype(np.uint64)
    for offset in range(ngram_size):
        hashes *= _MULTIPLIER
        hashes += word_ids[offset : offset + n_ngrams]
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        pa.array(hashes),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    positions = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
    positions = positions[text_idx[positions] == text_idx[positions + ngram_size - 1]]
    ngram_ids = text_idx[positions]
    for offset in range(ngram_size):
        ngram_ids = np.unique(
            ngram_ids << 32 | words.numbers[positions + offset], return_inverse=True
        )[1]
    return positions, ngram_ids


def _sorted_suffixes(
    positions: np.ndarray, ngram_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in suffix order and each suffix's longest common prefix (LCP) with the previous, in n-grams."""
    # End each group of consecutive positions with a unique sentinel, replacing the non-repeated n-grams that follow.
    indices = np.arange(len(positions)) + sizes_to_bounds(np.diff(positions) > 1)
    symbols = -1 - np.arange(indices[-1] + 2)
    symbols[indices] = ngram_ids
    order, lcp = (column[-len(indices) :] for column in suffix_array(symbols))
    return positions[np.searchsorted(indices, order)], lcp


def find_runs(
    words: Words, min_words: int = MIN_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, length and period, sorted by start and period. Starts are offsets across all texts."""
    text_idx = bounds_to_segment_ids(words.bounds)
    ngram_size = math.ceil(min_words / 2)
    positions, ngram_ids = _find_repeated_ngrams(words, text_idx, ngram_size)
    if not len(positions):
        return positions, positions, positions
    positions, lcp = _sorted_suffixes(positions, ngram_ids)
    prev_word = np.where(
        positions == words.bounds[text_idx[positions]], -1, words.numbers[positions - 1]
    )
    # A subtree contains no maximal pair if all its suffixes are preceded by the same word.
    subtree = np.cumsum(lcp == 0)
    is_left_diverse = np.isin(
        subtree, subtree[1:][(lcp[1:] > 0) & (prev_word[1:] != prev_word[:-1])]
    )
    next_lcp = np.append(np.where(lcp > 0, lcp + ngram_size - 1, 0)[1:], 0)
    suffixes = zip(
        *(
            column[is_left_diverse].tolist()
            for column in (positions, prev_word, next_lcp)
        ),
        strict=True
    )
    start, period, overlap = (
        np.array(sorted(close_maximal_pairs(suffixes)), np.int64).reshape(-1, 3).T
    )
    length = overlap + period
    run_indices = np.sort(np.unique(start << 32 | length, return_index=True)[1])
    run_indices = run_indices[length[run_indices] >= min_words]
    return start[run_indices], length[run_indices], period[run_indices]


def _analyze_runs(texts: Texts, min_words: int) -> pa.StructArray:
    words = texts.words()
    start, length, period = find_runs(words, min_words)
    bounds = np.searchsorted(start, words.bounds)
    fields = [start - words.bounds[bounds_to_segment_ids(bounds)], length, period]
    runs = to_lists(
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]), bounds
    )

    boundary_counts = (
        np.bincount(pos, minlength=len(words.numbers) + 1)
        for pos in (start + period, start + length)
    )
    retained_positions = np.flatnonzero(
        np.cumsum(np.subtract(*boundary_counts)[:-1]) == 0
    )
    retained_words = words.distinct.cast(pa.string()).take(
        words.numbers[retained_positions]
    )
    collapsed = pc.binary_join(
        to_lists(retained_words, np.searchsorted(retained_positions, words.bounds)), " "
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def runs_in_text(min_words: int = MIN_WORDS) -> Column:
    """Return the `periodic_runs` result for `text` as a struct column, so a table can be cleaned without a join."""
    if min_words < 1:
        raise ValueError("A run needs a least length of 1 or more")
    return apply_text_udf(lambda texts: _analyze_runs(texts, min_words), _RESULT_SCHEMA)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find all runs of at least `min_words` words in each text, regardless of period. Requires no shuffle.

    Returns `doc_id`, `n_words`, `runs` and `collapsed` for each row. Each run has a `start` (zero-based word index),
    `length` and `period`, and runs are sorted by `start`, then `period`. `collapsed` drops the words after the first
    period of each run and joins the rest with spaces.

    Words are split on ASCII whitespace and compared exactly. Null or empty texts have no words or runs. Duplicate rows
    and rows with a null ID are processed normally, other columns are ignored regardless of name, and empty input
    produces empty output. Texts are never split or truncated, so memory use is proportional to text length.
    """
    return docs.select("doc_id", runs_in_text(min_words).alias("found")).select(
        "doc_id", "found.*"
    )


def longest_run(runs: Column | str = "runs") -> Column:
    """Return a text's longest run (the first on a tie), or null if it has none."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
