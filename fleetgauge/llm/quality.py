"""Document quality classifier that learns passage weights from document-level labels.

Implements attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018), treating each document as
a bag of passages. A small network encodes each passage, gated attention pools the encodings, and a logistic output
layer scores the result. Texts are never truncated, so a clean header cannot mask a low-quality body.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.learning import (
    SampleLimit,
    Weights,
    minimize_adam,
    draw_sample,
    sigmoid,
)
from fleetgauge.llm.passages import (
    N_FEATURES,
    N_SHAPE_FEATURES,
    Bags,
    extract_passage_features,
)
from fleetgauge.llm.tasks import apply_text_udf, to_lists
from fleetgauge.llm.texts import Texts, sizes_to_bounds, bounds_to_segment_ids

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

TRAINING_STEPS = 1200
DOCUMENTS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 3e-4

# Lower bound on the standard deviation used for scaling, so near-constant features are not over-amplified.
MIN_FEATURE_SCALE = 0.05


class ForwardPass(NamedTuple):
    """Forward-pass activations. `pooled` and `scores` are per document; the other fields are per passage."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: Bags) -> ForwardPass:
    bag_starts = bags.bounds[:-1]
    bag_ids = bounds_to_segment_ids(bags.bounds)
    encoded = np.maximum(
        bags.features @ weights["encoder"] + weights["encoder_bias"], 0
    )
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (signal * gate) @ weights["salience"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    return ForwardPass(
        encoded,
        signal,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["judge"] + weights["judge_bias"]),
    )


def gradients(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean document log loss with respect to the weights."""
    activations = forward(weights, bags)
    bag_ids = bounds_to_segment_ids(bags.bounds)
    d_logits = (activations.scores - labels) / len(labels)
    d_pooled = np.outer(d_logits, weights["judge"])[bag_ids]
    d_attention_logits = activations.attention * np.sum(
        d_pooled * (activations.encoded - activations.pooled[bag_ids]), axis=1
    )
    d_product = np.outer(d_attention_logits, weights["salience"])
    d_signal = d_product * activations.gate * (1 - activations.signal**2)
    d_gate = d_product * activations.signal * activations.gate * (1 - activations.gate)
    d_encoded = (
        activations.attention[:, None] * d_pooled
        + d_signal @ weights["signal"].T
        + d_gate @ weights["gate"].T
    )
    d_encoded *= activations.encoded > 0
    return {
        "encoder": bags.features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "signal": activations.encoded.T @ d_signal,
        "gate": activations.encoded.T @ d_gate,
        "salience": (activations.signal * activations.gate).T @ d_attention_logits,
        "judge": activations.pooled.T @ d_logits,
        "judge_bias": d_logits.sum(keepdims=True),
    }


def initial_weights(rng: np.random.Generator, positive_rate: float) -> Weights:
    """Initialize the weights so that every document scores `positive_rate`."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_layer(N_FEATURES, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "signal": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "salience": init_layer(ATTENTION_SIZE),
        "judge": np.zeros(ENCODING_SIZE),
        "judge_bias": np.log([positive_rate / (1 - positive_rate)]),
    }


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights (a few thousand parameters) and feature scaling statistics."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on bags labeled 1 (good) or 0. If either class is missing, predict the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        weights = initial_weights(rng, (labels.sum() + 1) / (len(labels) + 2))
        if len(np.unique(labels)) < 2:
            return cls(weights, np.zeros(N_FEATURES), np.ones(N_FEATURES))
        mean = bags.features.mean(axis=0)
        scale = np.maximum(bags.features.std(axis=0), MIN_FEATURE_SCALE)
        # Hashed word features are mostly noise. Leave them unscaled so they only matter when many labels support them.
        scale[N_SHAPE_FEATURES:] = 1
        scaled_bags = Bags((bags.features - mean) / scale, bags.bounds)

        def compute_regularized_gradients(weights: Weights) -> Weights:
            batch_indices = rng.integers(len(labels), size=DOCUMENTS_PER_STEP)
            grads = gradients(
                weights, scaled_bags.take(batch_indices), labels[batch_indices]
            )
            return {
                name: grads[name] + WEIGHT_PENALTY * weights[name] for name in grads
            }

        return cls(
            minimize_adam(
                weights, compute_regularized_gradients, TRAINING_STEPS, LEARNING_RATE
            ),
            mean,
            scale,
        )

    def read(self, texts: Texts) -> pa.StructArray:
        """Return each text's predicted `score` and per-passage `attention` weights."""
        features, bounds = extract_passage_features(texts)
        activations = forward(
            self.weights, Bags((features - self.centre) / self.spread, bounds)
        )
        return pa.StructArray.from_arrays(
            [activations.scores, to_lists(activations.attention, bounds)],
            ["score", "attention"],
        )

    def score(self) -> Column:
        """Return the probability that `text` is high quality as a Column, so callers can filter without a join."""
        return apply_text_udf(lambda texts: self.read(texts).field("score"), "double")


def _flat_features(texts: Texts) -> pa.ListArray:
    features, bounds = extract_passage_features(texts)
    return to_lists(features.ravel(), bounds * N_FEATURES)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> QualityModel:
    """Train the classifier on a sample of documents labeled 1 (good) or 0, capped by `sample_limit`.

    Features come from the text only. Null and other labels are ignored; with no valid labels, every score is 0.5.
    """
    sample_df = draw_sample(docs, labels.where(F.col("label").isin(0, 1)), sample_limit)
    features_df = sample_df.select(
        "doc_id",
        "label",
        apply_text_udf(_flat_features, "array<float>").alias("features"),
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    bounds = sizes_to_bounds(features.value_lengths().to_numpy() // N_FEATURES)
    return QualityModel.fit(
        Bags(features.flatten().to_numpy().reshape(-1, N_FEATURES), bounds),
        table["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `attention` weights in passage order, without a shuffle.

    All passages are used regardless of text length. Null or empty text is scored as a single empty passage.
    Duplicate rows and rows with a null ID are scored normally.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    prediction = apply_text_udf(model.read, "score double, attention array<double>")
    return docs.select(
        "doc_id",
        prediction["score"].alias("score"),
        prediction["attention"].alias("attention"),
    )
