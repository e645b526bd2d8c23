"""Tests for periodic run detection against a brute-force scan of every period."""

import random
import re
from bisect import insort

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import jobs, maximal_pairs
from fleetgauge.llm.maximal_pairs import close_maximal_pairs, suffix_array
from fleetgauge.llm.periodic_runs import find_runs, longest_run, periodic_runs
from fleetgauge.llm.texts import Texts
from tests.compare import get_physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by comparing the text with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        for start, end in edges.reshape(-1, 2)[
            edges[1::2] - edges[::2] >= max(period, min_words - period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def find_runs_per_text(
    texts: list[list[str]], min_words: int
) -> list[list[tuple[int, int, int]]]:
    words = Texts.of(pa.array(map(" ".join, texts), pa.string())).words()
    runs = list(
        zip(*(column.tolist() for column in find_runs(words, min_words)), strict=True)
    )
    spans = zip(words.bounds[:-1], words.bounds[1:], strict=True)
    return [
        [
            (start - text_start, *rest)
            for start, *rest in runs
            if text_start <= start < text_end
        ]
        for text_start, text_end in spans
    ]


REPEATED_PATTERNS = st.lists(
    st.tuples(st.text("abc", max_size=7), st.integers(1, 6)), max_size=6
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        REPEATED_PATTERNS.map(
            lambda repeats: list("".join(pattern * n for pattern, n in repeats))
        ),
        max_size=4,
    ),
    st.integers(1, 13),
)
def test_runs_match_brute_force(texts, min_words):
    assert find_runs_per_text(texts, min_words) == [
        brute_force_runs(words, min_words) for words in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_close_maximal_pairs_match_brute_force(letters):
    symbols = [*letters, 9]
    suffix_order, lcp = (column.tolist() for column in suffix_array(np.array(symbols)))
    assert suffix_order == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )

    def common_prefix_length(i: int, j: int) -> int:
        return next(
            length
            for length in range(len(symbols))
            if symbols[i + length] != symbols[j + length]
        )

    pairs = [(i, j) for j in range(len(symbols)) for i in range(j)]
    all_maximal_pairs = [
        (i, j - i, common_prefix_length(i, j))
        for i, j in pairs
        if symbols[i - 1] != symbols[j - 1]
    ]
    suffixes = zip(
        suffix_order,
        (symbols[start - 1] for start in suffix_order),
        [*lcp[1:], 0],
        strict=True,
    )
    assert sorted(close_maximal_pairs(suffixes)) == sorted(
        pair for pair in all_maximal_pairs if pair[1] <= pair[2]
    )


@pytest.mark.parametrize("open_positions", [1, 3, maximal_pairs.OPEN_POSITIONS])
def test_runs_match_brute_force_on_highly_repetitive_texts(monkeypatch, open_positions):
    monkeypatch.setattr(maximal_pairs, "OPEN_POSITIONS", open_positions)
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 2500:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        list(fibonacci),
        random.Random(1).choices("ab", k=3000),
        list(("a" * 40 + "b") * 30),
    ]
    assert find_runs_per_text(texts, 12) == [brute_force_runs(words) for words in texts]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr("fleetgauge.llm.periodic_runs._MULTIPLIER", np.uint64(0))
    texts = [random.Random(seed).choices("ab", k=300) for seed in range(3)]
    assert find_runs_per_text(texts, 12) == [brute_force_runs(words) for words in texts]


def test_very_long_runs_are_detected_in_full():
    pattern = [f"w{i}" for i in range(100_000)]
    phrases = [word for i in range(20_000) for word in (f"w{i}", *"abcdef")]
    texts = [["x", *pattern * 3, *pattern[:5]], ["again"] * 200_000, phrases]
    assert find_runs_per_text(texts, 12) == [
        [(1, 300_005, 100_000)],
        [(0, 200_000, 1)],
        [],
    ]


def test_insort_list_size_is_bounded_for_long_single_word_runs(monkeypatch):
    def checked_insort(positions, position):
        assert len(positions) < maximal_pairs.OPEN_POSITIONS
        insort(positions, position)

    monkeypatch.setattr(maximal_pairs, "insort", checked_insort)
    assert find_runs_per_text([["a"] * 30_000 + ["b"] + ["a"] * 30_000], 12) == [
        [(0, 30_000, 1), (30_001, 30_000, 1)]
    ]


def test_returns_runs_and_collapsed_text_for_every_row(spark):
    repetitive_texts = [
        generate_prose(1, 30) + " " + (generate_prose(2, 9) + "\n") * 4 + "end",
        "a " * 12 + "b\t" * 12,
        "Ab ab " * 6,
        "a " * 11,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]),
        (3, "one"),
        (None, repetitive_texts[0]),
    ]
    actual_df = periodic_runs(documents(spark, rows))
    assert "Exchange" not in get_physical_plan(actual_df)
    for (doc_id, text), row in zip(
        rows,
        collect_tuples(actual_df.withColumn("longest", longest_run())),
        strict=True,
    ):
        words = split_words(text)
        runs = brute_force_runs(words)
        run_dicts = [
            dict(zip(("start", "length", "period"), run, strict=True)) for run in runs
        ]
        longest = max(run_dicts, key=lambda run: run["length"], default=None)
        assert row == (doc_id, len(words), run_dicts, collapsed(words, runs), longest)


def test_empty_input_returns_no_rows(spark):
    assert not collect_tuples(periodic_runs(documents(spark, [])))


def test_collapse_loops_job_matches_brute_force_for_every_document(spark, sample_data):
    data_dir = sample_data("sf0.001")
    docs = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = {
        doc_id: collapsed(split_words(text), brute_force_runs(split_words(text)))
        for doc_id, text in docs
    }
    assert (
        dict(
            collect_tuples(jobs.collapse_loops(spark, data_dir), "doc_id", "collapsed")
        )
        == expected
    )
