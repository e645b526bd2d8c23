"""Tests that domain mixing meets its token targets in expectation, including with mixed-domain documents."""

from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm.domains import fit_domain_model
from fleetgauge.llm.learning import SampleLimit
from fleetgauge.llm.mixing import Mix, apply_rates, fit_mix, mix_documents, mixing_rates
from fleetgauge.llm.tokenizing import make_token_counter
from tests.compare import get_physical_plan, collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_invalid_rows,
)

DIALECTS = {seed: "south" if seed % 5 == 0 else "north" for seed in range(500)}
MIXED_DIALECT_TEXTS = [
    f"{generate_prose(seed, 30)} {generate_prose(seed, 20, 'south')}"
    for seed in range(60)
]
TEXTS = [
    *(
        generate_prose(seed, 40 + seed % 30, dialect)
        for seed, dialect in DIALECTS.items()
    ),
    *EDGE_CASE_TEXTS[:-1],
    *MIXED_DIALECT_TEXTS,
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, with_invalid_rows(list(enumerate(TEXTS))))


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [*list(DIALECTS.items())[:100], (200, None), (None, "nowhere")]
    return fit_domain_model(docs, create_df(spark, "doc_id long, label string", labels))


def columns(rates_df):
    table = rates_df.toArrow().sort_by("doc_id")
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def test_targets_preserve_unweighted_domain_share_and_ignore_unknown_domains():
    mix = Mix({"a": 1, "b": 3, "absent": 9}, size=0.5)
    assert mix.targets(["a", "b", "c"], np.array([70.0, 10.0, 20.0])).tolist() == [
        10,
        30,
        10,
    ]
    with pytest.raises(ValueError, match="negative"):
        Mix({"a": -1})


@pytest.mark.parametrize(
    ("natural", "expected"),
    [
        ([70, 30, 20], [10, 30, 8]),
        ([25, 75, 20], [25, 75, 20]),
        ([7000, 30, 20], [7000, 30, 20]),
        ([70, 1e-9, 0], [70, 1e-9, 0]),
        ([0, 0, 0], [0, 0, 0]),
    ],
)
def test_size_none_uses_largest_size_that_satisfies_weights(natural, expected):
    mix = Mix({"a": 1, "b": 3, "absent": 9}, size=None, max_rate=1.0)
    assert mix.targets(["a", "b", "c"], np.array(natural, float)) == pytest.approx(
        expected
    )


def test_expected_tokens_match_targets_and_copies_match_rates(docs, model, caplog):
    rates_df = mixing_rates(docs, model, Mix({"north": 1, "south": 1}))
    actual = columns(rates_df)
    assert "The mix gives" not in caplog.text
    assert actual["doc_id"].tolist() == list(range(len(TEXTS)))
    assert actual["n_tokens"].tolist() == [
        len((text or "").encode().split()) for text in TEXTS
    ]
    assert actual["domain"][:500].tolist() == list(DIALECTS.values())
    assert np.median(actual["posterior"][-60:].max(axis=1)) < 0.95

    target_tokens = actual["n_tokens"].sum() / 2
    assert (actual["rate"] * actual["n_tokens"]) @ actual["posterior"] == pytest.approx(
        [target_tokens, target_tokens], rel=2e-3
    )
    assert (actual["n_copies"] * actual["n_tokens"]) @ actual[
        "posterior"
    ] == pytest.approx([target_tokens, target_tokens], rel=0.1)
    assert (
        np.all(np.abs(actual["n_copies"] - actual["rate"]) < 1)
        and actual["n_copies"].max() > 1
    )
    mixed_df = apply_rates(docs, rates_df)
    assert mixed_df.columns == docs.columns
    expected = Counter({row: actual["n_copies"][row[0]] for row in enumerate(TEXTS)})
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == expected


def test_weights_apply_to_tokenizer_token_counts(docs, model, encode):
    actual = columns(
        mixing_rates(
            docs,
            model,
            Mix({"north": 1, "south": 1}, count_tokens=make_token_counter()),
        )
    )
    token_counts = np.array([len(encode(text)) for text in TEXTS])
    assert actual["n_tokens"].tolist() == token_counts.tolist()
    assert (actual["rate"] * token_counts) @ actual["posterior"] == pytest.approx(
        [token_counts.sum() / 2] * 2, rel=2e-3
    )


def test_mix_documents_matches_apply_rates(docs, model):
    mix = Mix({"north": 1, "south": 1})
    mixed_df = mix_documents(docs, model, mix)
    joined_df = apply_rates(docs, mixing_rates(docs, model, mix))
    assert mixed_df.columns == docs.columns and Counter(
        collect_tuples(mixed_df)
    ) == Counter(collect_tuples(joined_df))


def test_mixing_avoids_shuffle_and_evaluates_rate_udf_once(spark, model, output):
    documents(spark, list(enumerate(TEXTS))).write.parquet(output)
    plan = get_physical_plan(
        mix_documents(spark.read.parquet(output), model, Mix({"north": 3, "south": 1}))
    )
    assert "Exchange" not in plan and plan.count("of_texts(") == 1


def test_rates_stay_within_bounds_when_targets_are_infeasible(docs, model, caplog):
    rates = columns(
        mixing_rates(docs, model, Mix({"north": 0, "south": 1}, max_rate=1.0))
    )["rate"]
    assert rates[:500].tolist() == [
        float(dialect == "south") for dialect in DIALECTS.values()
    ]
    assert rates.min() == 0 and rates.max() == 1
    assert "The mix gives south" in caplog.text


@pytest.mark.parametrize("max_rate", [4.0, 1.5])
def test_domain_totals_match_dense_bounded_least_squares(docs, model, max_rate):
    actual = columns(
        mixing_rates(docs, model, Mix({"north": 1, "south": 1}, max_rate=max_rate))
    )
    tokens = actual["n_tokens"][:, None] * actual["posterior"]
    natural_totals = tokens.sum(axis=0)
    rates = np.ones(len(tokens))
    for doc_idx in np.tile(np.flatnonzero(actual["n_tokens"]), 50):
        domain_shares = tokens[doc_idx] / natural_totals
        step = (
            (rates @ tokens - natural_totals.mean())
            @ domain_shares
            / (tokens[doc_idx] @ domain_shares)
        )
        rates[doc_idx] = np.clip(rates[doc_idx] - step, 0, max_rate)
    assert actual["rate"] @ tokens == pytest.approx(rates @ tokens, rel=0.01)


def test_scarce_domain_is_fully_retained_and_does_not_limit_size():
    mix = Mix({"a": 2, "b": 1, "c": 1, "d": 0}, size=None, max_rate=1.0)
    natural_totals = np.array([900.0, 100, 5, 9000])
    assert mix.too_scarce("abcd", natural_totals).tolist() == [
        False,
        False,
        True,
        False,
    ]
    assert mix.targets("abcd", natural_totals) == pytest.approx([200, 100, 5, 0])


def test_model_learns_every_labelled_domain_from_small_sample(spark, docs):
    labels = [
        (seed, dialect)
        for seed, dialect in DIALECTS.items()
        if dialect == "north" or seed == 5
    ]
    model = fit_domain_model(
        docs,
        create_df(spark, "doc_id long, label string", labels),
        SampleLimit(documents=20),
    )
    assert model.domains == ["north", "south"]
    assert collect_tuples(
        mixing_rates(docs, model, Mix({})).where("doc_id = 5"), "domain"
    ) == [("south",)]


def test_reports_non_convergence_and_missing_domains(docs, model):
    mix = Mix({"north": 1, "south": 1, "west": 1}, max_steps=1)
    fit = fit_mix(docs, model, mix)
    assert not fit.has_converged and fit.target == pytest.approx(
        [fit.natural.mean()] * 2
    )
    assert {
        "The mix has no documents of west",
        "The mix had not converged after 1 steps",
    } <= set(fit.shortfalls(mix))


def test_rate_is_uniform_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_domain_model(empty_df, empty_df)
    mix = Mix({"north": 1}, size=0.5)
    assert (
        mixing_rates(empty_df, model, mix).isEmpty()
        and mix_documents(empty_df, model, mix).isEmpty()
    )
    rates_df = mixing_rates(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), model, mix
    )
    assert collect_tuples(rates_df, "domain", "rate") == [(None, 0.5)] * len(
        EDGE_CASE_TEXTS
    )
