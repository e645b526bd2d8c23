"""Shared classifier utilities: size-limited training samples and gradient descent."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text, deterministic_uniform
from fleetgauge.llm.tasks import shuffle_partitions
from fleetgauge.session import checkpoint

Weights = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes in a training sample. Scoring always covers all rows."""

    documents: int = 10_000
    text_bytes: int = 48 << 20


@dataclass(frozen=True)
class Fold:
    """A fold of documents where the CRC-32 of `doc_id` (as a string) modulo `n_folds` equals `remainder`."""

    remainder: int
    n_folds: int

    def holds(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.n_folds
            == self.remainder
        )


def known_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the maximum `label` for each `doc_id` in `docs`, ignoring rows with a null id or label."""
    matched = (
        labels.select("doc_id", "label")
        .dropna()
        .join(select_id_and_text(docs), "doc_id", "left_semi")
    )
    return checkpoint(matched.groupBy("doc_id").agg(F.max("label").alias("label")))


def draw_sample(docs: DataFrame, labels: DataFrame, limit: SampleLimit) -> DataFrame:
    """Randomly sample labelled documents up to `limit`, returning `doc_id`, `label` and the full `text`.

    `labels` has `doc_id` and `label` columns, and rows with a null in either are ignored. If an id has multiple labels
    or texts, the maximum is used. Sampling is deterministic, and only ids are shuffled to select the sample.
    """
    valid_labels = known_labels(docs, labels)
    return sample_round_robin(docs, valid_labels, F.lit(valid_labels.count()), limit)


def sample_round_robin(
    docs: DataFrame, labels: DataFrame, group_size: Column, limit: SampleLimit
) -> DataFrame:
    """Sample like `draw_sample`, but round-robin across groups of `known_labels` so small groups are fully included."""
    docs = select_id_and_text(docs)
    sort_key = deterministic_uniform("doc_id", "training sample") * group_size
    # Prefilter so that the global sort and limit doesn't collect a full set of top rows from every task.
    candidates = labels.where(sort_key < 1.2 * limit.documents + 100)
    sampled_labels = candidates.orderBy(sort_key, "doc_id").limit(limit.documents)
    texts = docs.join(F.broadcast(sampled_labels), "doc_id").repartition(
        shuffle_partitions(docs), "doc_id"
    )
    sample = checkpoint(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    sample = sample.where(F.octet_length("text") <= limit.text_bytes)
    sizes = sorted(sample.select(sort_key, F.octet_length("text")).collect())
    n_within_limit = sum(
        total <= limit.text_bytes for total in accumulate(size for _, size in sizes)
    )
    return (
        sample
        if n_within_limit == len(sizes)
        else sample.where(sort_key < sizes[n_within_limit][0])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], n_steps: int, lr: float
) -> Weights:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `lr` to zero."""
    weights = dict(weights)
    moment1 = {name: np.zeros_like(values) for name, values in weights.items()}
    moment2 = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        for name, gradient in gradient_fn(weights).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
            moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
            direction = (
                moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-8)
            )
            weights[name] = weights[name] - lr * (1 - (step - 1) / n_steps) * direction
    return weights
