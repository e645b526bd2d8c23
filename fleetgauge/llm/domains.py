"""A classifier, trained on labelled documents, that predicts each text's domain probabilities."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.learning import (
    SampleLimit,
    Weights,
    minimize_adam,
    known_labels,
    sample_round_robin,
)
from fleetgauge.llm.tasks import apply_text_udf, rows_to_lists, to_matrix
from fleetgauge.llm.texts import Texts

FEATURE_BITS = 10

TRAINING_STEPS = 300
DOCUMENTS_PER_STEP = 256
BLENDED_SHARE = 0.25
LEARNING_RATE = 0.1
WEIGHT_PENALTY = 1e-5

TRAINING_SAMPLE_LIMIT = SampleLimit(documents=5_000, text_bytes=32 << 20)


def trigram_profiles(texts: Texts) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte trigrams in each full text.

    A text with no trigrams gets a row of zeros.
    """
    data = np.frombuffer(texts.data, np.uint8).astype(np.uint32)
    # Fibonacci hashing: multiplying by 2^32 / golden ratio spreads the trigrams evenly over the high bits.
    buckets = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        2_654_435_769
    ) >> (32 - FEATURE_BITS)
    counts = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, start, end in zip(
        counts, texts.bounds[:-1], texts.bounds[1:], strict=True
    ):
        row[:] = np.bincount(buckets[start : max(end - 2, start)], minlength=len(row))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _posteriors(weights: Weights, profiles: np.ndarray) -> np.ndarray:
    logits = profiles @ weights["profile"] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """A multinomial logistic regression over the sorted `domains`."""

    domains: list[str | None]
    weights: Weights

    @classmethod
    def untrained(cls, domains: list[str | None]) -> Self:
        return cls(
            domains,
            {
                "profile": np.zeros((1 << FEATURE_BITS, len(domains))),
                "bias": np.zeros(len(domains)),
            },
        )

    @classmethod
    def fit(cls, domains: list[str], profiles: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model on labelled profiles and random pairwise mixtures of them (mixup; Zhang et al., 2018).

        Mixup trains the model to split a mixed text's probability across its domains instead of picking one. Domains
        are sampled in proportion to the square root of their size, so rare ones are learned without being overweighted.
        """
        label_ids = np.searchsorted(np.array(domains, object), labels)
        sample_weights = np.bincount(label_ids)[label_ids] ** -0.5
        rng = np.random.default_rng(0)
        initial = cls.untrained(domains)

        def compute_gradients(weights: Weights) -> Weights:
            idx_a, idx_b = rng.choice(
                len(labels),
                (2, DOCUMENTS_PER_STEP),
                p=sample_weights / sample_weights.sum(),
            )
            mix_ratio = np.minimum(
                rng.random(DOCUMENTS_PER_STEP, np.float32) / BLENDED_SHARE, 1
            )
            mixed = np.sqrt(
                mix_ratio[:, None] * profiles[idx_a] ** 2
                + (1 - mix_ratio[:, None]) * profiles[idx_b] ** 2
            )
            errors = _posteriors(weights, mixed)
            row_idx = np.arange(DOCUMENTS_PER_STEP)
            errors[row_idx, label_ids[idx_a]] -= mix_ratio
            errors[row_idx, label_ids[idx_b]] -= 1 - mix_ratio
            profile_gradient = mixed.T @ errors / DOCUMENTS_PER_STEP
            return {
                "profile": profile_gradient + WEIGHT_PENALTY * weights["profile"],
                "bias": errors.mean(axis=0),
            }

        return cls(
            initial.domains,
            minimize_adam(
                initial.weights, compute_gradients, TRAINING_STEPS, LEARNING_RATE
            ),
        )

    def posteriors(self, texts: Texts) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per domain."""
        return _posteriors(self.weights, trigram_profiles(texts))


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> DomainModel:
    """Fit a model on a sample, capped by `limit`, of the documents that have a domain in `labels` (`doc_id`, `label`).

    The domains come from all labelled rows, and the sample is split evenly across them as far as their sizes allow.
    Null labels are ignored. If there are no labels, the model has a single null domain.
    """
    labelled = known_labels(
        docs, labels.withColumn("label", F.col("label").cast("string"))
    )
    label_counts = dict(labelled.groupBy("label").count().take(limit.documents + 1))
    if len(label_counts) > limit.documents:
        raise ValueError(
            f"A sample of {limit.documents} documents cannot cover so many domains; raise its bound"
        )
    if not label_counts:
        return DomainModel.untrained([None])
    count_map = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(list(label_counts.values()))
    )
    sample = sample_round_robin(docs, labelled, count_map[F.col("label")], limit)
    profile = apply_text_udf(
        lambda texts: rows_to_lists(trigram_profiles(texts)), "array<float>"
    )
    table = (
        sample.select("doc_id", "label", profile.alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return DomainModel.untrained(sorted(label_counts))
    return DomainModel.fit(
        sorted(label_counts),
        to_matrix(table["profile"].combine_chunks()),
        table["label"].to_numpy(),
    )
