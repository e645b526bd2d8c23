"""Tests for the quality and toxicity classifiers: gradients, sampling and accuracy on held-out documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import jobs, quality, toxicity
from fleetgauge.llm.learning import SampleLimit, draw_sample
from fleetgauge.llm.passages import extract_passage_features
from fleetgauge.llm.texts import Texts
from tests.compare import collect_tuples
from tests.fleet import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_invalid_rows,
)

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_ROWS = with_invalid_rows(list(enumerate(EDGE_CASE_TEXTS, start=1000)))

# Synthetic insults, and transformations that turn prose into low-quality text.
INSULTS = ["blorf", "Snivvet", "grüblak", "wuzzock"]
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 150,
]


def generate_low_quality_text(seed: int) -> str:
    """Generate a clean passage followed by corrupted text."""
    return f"{generate_prose(seed, 64)} {TEXT_CORRUPTIONS[seed % 3](generate_prose(-seed, 150))}"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_prose(seed, 60)} {', '.join(random.Random(seed).sample(INSULTS, 2))}! {generate_prose(-seed, 60)}"


def generate_rare_words(n_words: int) -> list[str]:
    """Generate words that never occur in the synthetic prose."""
    return [f"z{i:05d}" for i in range(n_words)]


def test_sample_respects_row_and_byte_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, with_invalid_rows([(doc_id, "x" * 100) for doc_id in range(300)])
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (None, 1),
            (1, None),
            *((n, label) for n in range(0, 900, 2) for label in (0, 1)),
        ],
    )
    row_limited, byte_limited = (
        collect_tuples(draw_sample(docs, labels, SampleLimit(20, max_bytes)))
        for max_bytes in (10**6, 750)
    )
    assert len(row_limited) == 20 and all(
        doc_id % 2 == 0 and label == 1 for doc_id, label, _ in row_limited
    )
    assert len(byte_limited) == 7 and set(byte_limited) < set(row_limited)


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(1, 129),
        generate_prose(1, 129),
        "",
    ]
    batched = extract_passage_features(Texts.of(pa.array(texts)))
    per_text_features = [
        extract_passage_features(Texts.of(pa.array([text]))).features for text in texts
    ]
    assert np.array_equal(batched.features, np.concatenate(per_text_features))
    assert np.diff(batched.bounds).tolist() == [1] * 7 + [313, 3, 3, 1]


def test_forward_pass_matches_reference_implementation():
    rng = np.random.default_rng(0)
    texts = [generate_prose(1, 200), generate_low_quality_text(1), ""]
    weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in quality.initial_weights(rng, 0.5).items()
    }

    def reference_score(text):
        weighted_sum = attention_sum = 0
        for features in extract_passage_features(Texts.of(pa.array([text]))).features:
            encoded = np.maximum(
                features @ weights["encoder"] + weights["encoder_bias"], 0
            )
            gated = np.tanh(encoded @ weights["signal"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention = np.exp(gated @ weights["salience"])
            weighted_sum = weighted_sum + attention * encoded
            attention_sum = attention_sum + attention
        return 1 / (
            1
            + np.exp(
                -weighted_sum / attention_sum @ weights["judge"]
                - weights["judge_bias"][0]
            )
        )

    scores = quality.forward(
        weights, extract_passage_features(Texts.of(pa.array(texts)))
    ).scores
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_attention_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 0])
    bags = extract_passage_features(
        Texts.of(pa.array([generate_prose(1, 200), generate_low_quality_text(1), ""]))
    )
    weights = {
        name: rng.normal(0, 0.3, weight.shape)
        for name, weight in quality.initial_weights(rng, 0.5).items()
    }

    def compute_loss(weight_overrides):
        scores = quality.forward(weights | weight_overrides, bags).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in quality.gradients(weights, bags, labels).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * np.sum(gradient * perturbation), rel=1e-3
        )


def test_quality_model_learns_from_document_labels_and_attends_to_corrupted_passages(
    spark,
):
    rows = [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 4 == 0
                else generate_prose(seed, 30 + seed)
            ),
        )
        for seed in range(300)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((seed, int(seed % 4 > 0)) for seed in range(200)), (250, None), (251, 7)],
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    predictions = collect_tuples(
        quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    )
    assert len(predictions) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and sum(attention) == pytest.approx(1)
        for _, score, attention in predictions
    )
    held_out = [row for row in predictions if row[0] in range(200, 300)]
    assert all((score >= 0.3) == (doc_id % 4 > 0) for doc_id, score, _ in held_out)
    assert (
        np.mean(
            [
                attention[0] * len(attention)
                for doc_id, _, attention in held_out
                if doc_id % 4 == 0
            ]
        )
        < 0.5
    )


def test_quality_score_is_one_half_without_labels(spark):
    model = quality.fit_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert set(
        collect_tuples(
            quality.score_quality(documents(spark, EDGE_CASE_ROWS), model), "score"
        )
    ) == {(0.5,)}
    assert quality.score_quality(documents(spark, []), model).isEmpty()


def test_risk_corrects_for_prior_and_is_nonnegative():
    correct = (1.0, 0.25)
    incorrect = (0.0, 0.75)
    overfitted = (1.0, 0.0)
    risks = [
        toxicity.nonnegative_risk(*np.array([means]).T, 0.25)[0]
        for means in (correct, incorrect, overfitted)
    ]
    assert risks == pytest.approx([0, 1, 0])


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_distributed_risk_and_gradient_match_reference_implementation(spark, prior):
    terms = ["blorf", "snivvet", "th"]
    parameters = np.array([-2.0, 0.5, 1.2, 0.9, 0.3])
    rows = [
        (
            generate_toxic_text(seed) if seed % 3 == 0 else generate_prose(seed % 7),
            seed % 6 == 0,
        )
        for seed in range(60)
    ] + [("", False)]

    def reference_risk(intercept, length_weight, *sqrt_weights):
        scores = {True: [], False: []}
        for text, is_confirmed in rows:
            words = re.findall(r"\w+", text.lower())
            term_score = sum(
                sqrt_weight**2 * words.count(term) ** 0.5
                for term, sqrt_weight in zip(terms, sqrt_weights, strict=True)
            )
            logit = (
                intercept + length_weight * np.log10(1 + len(words) / 100) + term_score
            )
            scores[is_confirmed].append(1 / (1 + np.exp(-logit)))
        positive_mean = np.mean(scores[True])
        unlabelled_mean = np.mean(scores[False])
        return prior * (1 - positive_mean) + max(
            unlabelled_mean - prior * positive_mean, 0
        )

    examples = toxicity.term_counts(
        create_df(spark, "text string, confirmed boolean", rows), terms
    ).repartition(3)
    means = toxicity.mean_scores(
        examples, {"length": parameters[:2], "root": parameters[2:]}
    )
    numerical_gradient = [
        (reference_risk(*parameters + step) - reference_risk(*parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert toxicity.nonnegative_risk(*means, prior) == pytest.approx(
        [reference_risk(*parameters), *numerical_gradient], rel=1e-5
    )


def test_toxicity_model_learns_from_few_labelled_positives(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 5 == 0 else generate_prose(seed))
        for seed in range(600)
    ]
    rows.append((600, f"{generate_prose(1, 5000)} “BLORF” wuzzocks"))
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*((seed, int(seed % 5 == 0)) for seed in range(198)), (None, None)],
    )
    prior = toxicity.estimate_prior(labels)
    assert prior == 41 / 200
    predictions = collect_tuples(
        toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, labels.where("label = 1"), prior)
        )
    )
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in predictions
    )
    assert {doc_id for doc_id, score in predictions if score >= 0.3} == set(
        range(0, 601, 5)
    )


def test_exact_and_near_duplicates_of_long_toxic_document_do_not_change_scores(
    spark, tmp_path
):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 5 == 0 else generate_prose(seed))
        for seed in range(600)
    ]
    long_toxic_text = " ".join([generate_toxic_text(600), *generate_rare_words(4000)])

    def compute_scores(n_copies: int) -> dict[int, float]:
        duplicate_ids = range(600, 600 + n_copies)
        corpus_dir = f"{tmp_path}/{n_copies}"
        label_rows = [
            *((seed, int(seed % 5 == 0)) for seed in range(300)),
            *((doc_id, 1) for doc_id in duplicate_ids),
        ]
        duplicate_rows = [
            (
                doc_id,
                f"{long_toxic_text} added{doc_id}" if doc_id % 3 else long_toxic_text,
            )
            for doc_id in duplicate_ids
        ]
        documents(spark, rows + duplicate_rows).write.parquet(
            f"{corpus_dir}/documents.parquet"
        )
        create_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
            f"{corpus_dir}/labels.parquet"
        )
        return dict(
            collect_tuples(jobs.toxicity_scores(spark, corpus_dir), "doc_id", "score")
        )

    baseline_scores = compute_scores(1)
    scores_with_duplicates = compute_scores(300)
    assert scores_with_duplicates == pytest.approx(
        baseline_scores | dict.fromkeys(range(600, 900), baseline_scores[600])
    )
    assert {
        doc_id for doc_id, score in scores_with_duplicates.items() if score >= 0.3
    } == {*range(0, 600, 5), *range(600, 900)}


def test_term_selection_keeps_all_predictive_terms_regardless_of_rank(spark):
    rare_words = generate_rare_words(5000)
    long_toxic_rows = [
        (seed, " ".join([generate_prose(seed), *rare_words])) for seed in range(30)
    ]
    rows = [
        (seed, generate_toxic_text(seed) if seed < 60 else generate_prose(seed))
        for seed in range(30, 600)
    ]
    docs = documents(spark, long_toxic_rows + rows)
    model = toxicity.fit_toxicity_model(docs, docs.where("doc_id < 50"), 0.1)
    assert {*rare_words, *map(str.lower, INSULTS)} <= set(model.terms)
    assert {
        doc_id
        for doc_id, score in collect_tuples(toxicity.score_toxicity(docs, model))
        if score >= 0.3
    } == set(range(60))


def test_term_selection_uses_whole_corpus_as_background(spark):
    rows = [
        (
            seed,
            (
                f"{generate_toxic_text(seed)} hello"
                if seed % 5 == 0
                else generate_prose(seed)
            ),
        )
        for seed in range(300)
    ]
    greeting_rows = [
        (None, f"hello {generate_prose(seed)}") for seed in range(300, 600)
    ]
    duplicate_rows = [(None, "blorf")] * 700
    docs = documents(spark, rows + greeting_rows + duplicate_rows)
    terms = toxicity.fit_toxicity_model(docs, docs.where("doc_id % 10 = 0"), 0.1).terms
    assert "hello" not in terms and set(map(str.lower, INSULTS)) <= set(terms)


def test_texts_without_words_produce_no_terms(spark):
    docs = documents(spark, [(1, ""), (2, None), (3, " ... ")])
    assert toxicity.fit_toxicity_model(docs, docs.where("doc_id = 1"), 0.1).terms == []


def test_duplicate_texts_share_one_label(spark):
    docs = documents(
        spark,
        with_invalid_rows([(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (6, "b")]),
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (1, 0),
            (2, 1),
            (3, 0),
            (4, 0),
            (5, 7),
            (6, 1),
            (6, 1),
            (8, 0),
            (9, 0),
            (None, 1),
        ],
    )
    assert sorted(collect_tuples(toxicity.DeduplicatedCorpus(docs).labels(labels))) == [
        (2, 1),
        (3, 0),
        (6, 1),
        (8, 0),
        (9, 0),
    ]


def test_toxicity_score_is_zero_without_labelled_positives(spark):
    empty_df = documents(spark, [])
    model = toxicity.fit_toxicity_model(empty_df, empty_df, 0.1)
    assert set(
        collect_tuples(
            toxicity.score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "score"
        )
    ) == {(0.0,)}
    assert toxicity.score_toxicity(empty_df, model).isEmpty()
    with pytest.raises(ValueError, match="prior"):
        toxicity.fit_toxicity_model(empty_df, empty_df, 0.0)
