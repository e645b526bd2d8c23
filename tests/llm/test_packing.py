"""Tests for sequence packing: the linear program on length histograms and end-to-end packing in Spark."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import packing
from fleetgauge.llm.cutting_stock import (
    best_configurations,
    best_fit,
    plan_bins,
    solve_relaxation,
)
from fleetgauge.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.compare import collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def build_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def test_knapsack_finds_highest_value_configuration_for_each_length():
    configurations, max_value = best_configurations(
        np.array([0, 0, 0, 1.0, 1.5, 0, 0, 2.0, 0, 0, 0])
    )
    assert (
        configurations == {((4, 1), (3, 2)): 3.5, ((7, 1), (3, 1)): 3.0}
        and max_value == 3.5
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_linear_program_finds_optimum_for_best_fit_worst_case(scale):
    demand = build_histogram(100, {51: 60, 27: 60, 26: 60, 23: 120}) * scale
    assert best_fit(demand).total() == 110 * scale
    assert solve_relaxation(demand).lower_bound == 90 * scale
    assert plan_bins(demand).total() == pytest.approx(90 * scale, rel=1e-6)


def test_medium_lengths_are_packed_near_optimally():
    demand = np.bincount(
        np.random.default_rng(0).integers(50, 125, 50_000), minlength=257
    )
    assert (
        plan_bins(demand).total()
        < 1.003 * solve_relaxation(demand).lower_bound
        < 0.97 * best_fit(demand).total()
    )


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins by trying every assignment of items to bins."""
    states = {()}
    for length in lengths:
        placements = (
            (loads, bin_idx, load)
            for loads in states
            for bin_idx, load in enumerate((*loads, 0))
        )
        next_states = (
            (*loads[:bin_idx], load + length, *loads[bin_idx + 1 :])
            for loads, bin_idx, load in placements
        )
        states = {
            tuple(sorted(loads)) for loads in next_states if max(loads) <= capacity
        }
    return min(map(len, states))


@given(st.lists(st.integers(1, 20), min_size=1, max_size=11))
@settings(deadline=None, derandomize=True, max_examples=40)
def test_lower_bound_holds_and_plan_is_within_one_bin_of_optimum(lengths):
    demand = build_histogram(20, Counter(lengths))
    optimum = brute_force_min_bins(lengths, 20)
    assert (
        solve_relaxation(demand).lower_bound
        <= optimum
        <= plan_bins(demand).total()
        <= optimum + 1
    )


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 5) | st.integers(1, 10**12)))
@settings(deadline=None, database=None, max_examples=25)
def test_plan_has_exactly_one_slot_per_item(counts):
    slot_counts = Counter()
    for configuration, n_bins in plan_bins(build_histogram(20, counts)).items():
        assert (
            n_bins > 0
            and sum(length * copies for length, copies in configuration) <= 20
        )
        slot_counts.update(
            {length: copies * n_bins for length, copies in configuration}
        )
    assert slot_counts == counts


def test_sequences_contain_every_piece_intact_and_without_gaps(
    spark, encode, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_ROWS", 3)
    boundary_texts = ["a" + " a" * (n_tokens - 1) for n_tokens in (63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_prose(seed, seed % 30) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "a text without an id")]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), capacity=64), capacity=64
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encode(text), 0]
        for piece_idx, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            piece_tokens = token_ids[max(end - 64, 0) : end]
            expected[
                doc_id,
                piece_idx,
                end - len(piece_tokens),
                len(piece_tokens),
                np.array(piece_tokens, "<u4").tobytes(),
            ] += 1
    actual = sorted(collect_tuples(packed_df), key=lambda row: row[5:])
    assert Counter(row[:5] for row in actual) == expected

    sequences = sorted(collect_tuples(assemble_sequences(packed_df)))
    for expected_id, (sequence_id, token_ids, doc_ids, lengths) in enumerate(sequences):
        sequence_rows = [row for row in actual if row[5] == sequence_id]
        assert (
            sequence_id == expected_id
            and token_ids == b"".join(row[4] for row in sequence_rows)
            and len(token_ids) <= 4 * 64
        )
        assert [row[6] for row in sequence_rows] == [
            0,
            *accumulate(lengths[:-1]),
        ] and doc_ids == [row[0] for row in sequence_rows]
    assert (
        len(sequences)
        <= solve_relaxation(np.bincount([row[3] for row in actual])).lower_bound + 2
    )


def test_preserves_input_columns_and_overwrites_conflicting_ones(spark):
    pieces_df = create_df(
        spark,
        "length int, offset string, row string, draw string",
        [(3, "old", "a", None)] * 2,
    )
    assert sorted(collect_tuples(pack_pieces(pieces_df, capacity=6))) == [
        (3, 0, "a", None, 0),
        (3, 3, "a", None, 0),
    ]


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(spark, "length int", [(0,), (None,), (9,), (8,)]), capacity=8
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).isEmpty()


def test_identical_rows_are_spread_across_lanes_and_get_unique_slots(
    spark, monkeypatch
):
    original_rank = packing._ranked_within_length
    lane_sizes = []

    def record_lane_sizes(df):
        lane_sizes.extend(
            size for *_, size in collect_tuples(df.groupBy("length", "lane").count())
        )
        return original_rank(df)

    monkeypatch.setattr(packing, "_ranked_within_length", record_lane_sizes)
    packed_df = pack_pieces(
        create_df(spark, "doc_id long, length long", [(1, 5)] * 4000), capacity=20
    )
    assert sorted(collect_tuples(packed_df, "sequence_id", "offset")) == [
        (n // 4, n % 4 * 5) for n in range(4000)
    ]
    assert max(lane_sizes) < 2 * packing.LANE_ROWS
