"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators confirm toxic documents, but the rest are never verified as clean. Unlabelled text is therefore treated as
a mixture with a known fraction of toxic documents, the *prior*, and the loss on clean documents is estimated as the
loss on unlabelled ones minus the prior-weighted loss on confirmed ones. The estimate is clamped at zero, because the
model would otherwise overfit by driving it negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in the square roots of the selected terms' counts. Counts are not normalised by text length, so
abuse at the end of a long document is still detected.

The unlabelled part of the risk uses the whole corpus. Each document's sparse term counts are materialised once, and
each gradient descent step aggregates the gradient over that narrow table in Spark.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from fleetgauge.llm.learning import (
    SampleLimit,
    Weights,
    minimize_adam,
    draw_sample,
    sigmoid,
)
from fleetgauge.llm.simhash import simhash_duplicates
from fleetgauge.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    sum_over_batches,
    to_lists,
    column_to_numpy,
)
from fleetgauge.llm.texts import (
    WHITE_SPACE,
    Texts,
    iter_text_chunks,
    bounds_to_segment_ids,
)
from fleetgauge.session import checkpoint_iteration

SEPARATORS = WHITE_SPACE + string.punctuation.encode()

# Word prefixes of these lengths also count as terms, so that inflections of a word share features.
STEM_LENGTHS = (3, 4, 5, 6)

# Feature selection thresholds. A term needs this much evidence (a log-likelihood ratio) of being more common in
# confirmed documents than in the corpus, and roughly this fraction of the documents containing it must be toxic.
MIN_EVIDENCE = 3.0
MIN_PRECISION = 0.3

TRAINING_STEPS = 60
LEARNING_RATE = 0.3

# Regularisation strengths. Terms with stronger evidence are penalised less.
TERM_PENALTY = 7.5
LENGTH_PENALTY = 0.05

CONFIRMED_SAMPLE_LIMIT = SampleLimit(documents=10_000, text_bytes=48 << 20)

# Maximum Hamming distance between the SimHash fingerprints of near-duplicate texts.
NEAR_DUPLICATE_DISTANCE = 3


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return an array of lowercase words, then an array of stems per stem length (null if the word is too short)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"^[\pP\pZ]+|[\pP\pZ]+$", ""
    )
    lengths = pc.utf8_length(normalized)
    terms = [normalized]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(normalized, stem_length, 2**31, "*")
        terms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return terms


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate format, sorted by text, plus each text's word count."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


def count_terms(
    texts: Texts, vocabulary: pa.Array | None = None
) -> tuple[TermCounts, pa.Array]:
    """Return the term counts per text and the vocabulary used, which defaults to all observed terms."""
    words = texts.words(SEPARATORS)
    terms = pa.concat_arrays(_extract_terms(words.distinct))
    text_ids = bounds_to_segment_ids(words.bounds)
    if vocabulary is None:
        encoded = terms.dictionary_encode()
        vocabulary = encoded.dictionary
        vocab_indices = encoded.indices
    else:
        vocab_indices = pc.index_in(terms, vocabulary)
    packed_pairs = []
    for word_to_term in np.split(
        vocab_indices.fill_null(-1).to_numpy(), 1 + len(STEM_LENGTHS)
    ):
        term_ids = word_to_term[words.numbers]
        matched = np.flatnonzero(term_ids >= 0)
        packed_pairs.append(text_ids[matched] << 32 | term_ids[matched])
    pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    return (
        TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts, np.diff(words.bounds)),
        vocabulary,
    )


def _length_features(counts: TermCounts) -> np.ndarray:
    """Build intercept and log-length features, which let the model allow for incidental matches in long texts."""
    return np.column_stack(
        [np.ones(len(counts.n_words)), np.log10(1 + counts.n_words / 100)]
    )


def _logits(weights: Weights, counts: TermCounts) -> np.ndarray:
    """Compute each text's logit. Term weights are `root` squared, so no term can offset another's contribution."""
    contributions = weights["root"][counts.term] ** 2 * np.sqrt(counts.count)
    return (
        np.bincount(counts.text, contributions, len(counts.n_words))
        + _length_features(counts) @ weights["length"]
    )


def nonnegative_risk(
    confirmed: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the non-negative positive-unlabelled risk under the sigmoid loss, followed by its gradient.

    `confirmed` and `unlabelled` each hold that group's mean score, followed by the gradient of the mean.
    """
    positive_risk = -prior * confirmed
    negative_risk = unlabelled - prior * confirmed
    positive_risk[0] += prior
    return positive_risk + negative_risk if negative_risk[0] >= 0 else positive_risk


def mean_scores(examples: DataFrame, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Compute the inputs to `nonnegative_risk` in one pass over the output of `term_counts`.

    Each array holds the mean score, then its gradients with respect to `length` and `root`, in that order.
    """
    root = weights["root"]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        arrays = (
            pc.list_parent_indices(batch["term"]),
            batch["term"].flatten(),
            batch["count"].flatten(),
        )
        counts = TermCounts(
            *(array.to_numpy() for array in arrays), column_to_numpy(batch, "n_words")
        )
        scores = sigmoid(_logits(weights, counts))
        is_confirmed = column_to_numpy(batch, "confirmed")
        totals = []
        for mask in (is_confirmed, ~is_confirmed):
            n_texts = column_to_numpy(batch, "n_texts") * mask
            slopes = n_texts * scores * (1 - scores)
            term_grad = np.bincount(
                counts.term, slopes[counts.text] * np.sqrt(counts.count), len(root)
            )
            totals.append(
                [
                    n_texts.sum(),
                    n_texts @ scores,
                    *slopes @ _length_features(counts),
                    *2 * root * term_grad,
                ]
            )
        return np.array(totals)

    confirmed, unlabelled = sum_over_batches(
        examples, aggregate_batch, (2, 4 + len(root))
    )
    return confirmed[1:] / confirmed[0], unlabelled[1:] / unlabelled[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier holding the selected `terms` and their weights. Stems end in `*`."""

    terms: list[str]
    weights: Weights

    @classmethod
    def harmless(cls) -> Self:
        """Return a model that scores every text 0, for use when there are no confirmed toxic documents."""
        return cls([], {"root": np.zeros(0), "length": np.array([-100.0, 0.0])})

    @classmethod
    def fit(
        cls,
        evidence: dict[str, float],
        examples: DataFrame,
        n_confirmed: int,
        prior: float,
    ) -> Self:
        """Fit the model to the output of `term_counts`, which must include both confirmed and unlabelled texts."""
        example_weight = prior / n_confirmed
        penalties = (
            example_weight * TERM_PENALTY / np.array(list(evidence.values())) ** 2
        )

        def compute_gradients(weights: Weights) -> Weights:
            _, length_grad, root_grad = np.split(
                nonnegative_risk(*mean_scores(examples, weights), prior), [1, 3]
            )
            return {
                "root": root_grad + 2 * penalties * weights["root"] ** 3,
                "length": length_grad
                + example_weight * LENGTH_PENALTY * weights["length"],
            }

        init_weights = {
            "root": np.full(len(evidence), 0.1),
            "length": np.array([np.log(prior / (1 - prior)), 0.0]),
        }
        return cls(
            list(evidence),
            minimize_adam(
                init_weights, compute_gradients, TRAINING_STEPS, LEARNING_RATE
            ),
        )

    def read(self, texts: Texts) -> pa.Array:
        counts, _ = count_terms(texts, pa.array(self.terms, pa.string()))
        return pa.array(sigmoid(_logits(self.weights, counts)))

    def score(self) -> Column:
        """Return the toxicity score of `text`, from 0 to 1, as a column so that filtering needs no join."""
        return apply_text_udf(self.read, "double")


class DeduplicatedCorpus:
    """A corpus grouped into near-duplicates. Each group counts once, since a lightly edited copy adds no evidence.

    Rows are first deduplicated by id (`deduplicate_by_id`), with null ids replaced by a hash of the text.
    """

    def __init__(self, docs: DataFrame):
        self.docs = deduplicate_by_id(
            select_id_and_text(docs).withColumn(
                "doc_id", F.coalesce("doc_id", F.xxhash64("text"))
            )
        )
        self._groups = checkpoint_iteration(
            simhash_duplicates(self.docs, max_distance=NEAR_DUPLICATE_DISTANCE)
        )

    def count(self) -> int:
        return self._groups.where("kept").count()

    def texts(self) -> DataFrame:
        """Return the text with the smallest id in each group."""
        return exclude_documents(self.docs, self._groups.where("NOT kept")).select(
            "text"
        )

    def labels(self, labels: DataFrame) -> DataFrame:
        """Return each labelled group's maximum `label` and the smallest `doc_id` with that label.

        Null ids and labels other than 0 and 1 are ignored. An id missing from the corpus forms its own group.
        """
        valid_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .where(F.col("label").isin(0, 1))
            .distinct()
        )
        grouped = valid_labels.join(self._groups, "doc_id", "left").groupBy(
            F.coalesce("component_id", "doc_id")
        )
        representative_id = F.min_by(
            "doc_id", F.struct(-F.col("label"), "doc_id")
        ).alias("doc_id")
        return grouped.agg(representative_id, F.max("label").alias("label")).select(
            "doc_id", "label"
        )


def _select_discriminative_terms(
    examples: DataFrame, n_confirmed: int, n_texts: int, prior: float
) -> dict[str, float]:
    """Return the terms overrepresented in confirmed examples, mapped to their evidence in descending order.

    Every selected term occurs in the bounded sample of confirmed texts, so the result doesn't grow with the corpus.
    """

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                counts, terms = count_terms(texts)
                confirmed = column_to_numpy(batch, "confirmed")[rows][counts.text]
                doc_freqs = [
                    np.bincount(counts.term[mask], minlength=len(terms))
                    for mask in (confirmed, ~confirmed)
                ]
                yield pa.record_batch(
                    [terms, *doc_freqs], ["term", "in_confirmed", "in_unlabelled"]
                )

    observed = F.sum("in_confirmed")
    expected = (F.sum("in_unlabelled") + 1) * (n_confirmed / (n_texts + 1))
    scored_terms = (
        map_batches(
            examples,
            count_doc_frequencies,
            "term string, in_confirmed long, in_unlabelled long",
        )
        .groupBy("term")
        .agg(
            (observed / expected).alias("lift"),
            (observed * F.ln(observed / expected) - observed + expected).alias(
                "evidence"
            ),
        )
        .where(
            (F.col("lift") > max(MIN_PRECISION / prior, 1))
            & (F.col("evidence") >= MIN_EVIDENCE)
        )
    )
    return dict(
        scored_terms.orderBy(F.desc("evidence"), "term")
        .select("term", "evidence")
        .collect()
    )


def term_counts(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Checkpoint each text's sparse features (`term`, `count`, `n_words`), grouping identical rows into one."""

    def extract_features(texts: Texts) -> pa.StructArray:
        counts, _ = count_terms(texts, pa.array(terms, pa.string()))
        bounds = np.searchsorted(counts.text, np.arange(len(texts) + 1))
        arrays = [
            to_lists(counts.term, bounds),
            to_lists(counts.count, bounds),
            counts.n_words,
        ]
        return pa.StructArray.from_arrays(arrays, ["term", "count", "n_words"])

    features_col = apply_text_udf(
        extract_features, "term array<long>, count array<long>, n_words long"
    )
    features = examples.select("confirmed", features_col.alias("row")).select(
        "confirmed", "row.*"
    )
    return checkpoint_iteration(
        features.groupBy(*features.columns).agg(F.count("*").alias("n_texts"))
    )


def estimate_prior(labels: DataFrame) -> float:
    """Estimate the fraction of toxic documents (`label` 1) from a random audit, smoothed to never be 0 or 1.

    If the audit may contain duplicates, pass it through `DeduplicatedCorpus.labels` first.
    """
    label = F.col("label")
    return labels.agg(
        (F.count_if(label == 1) + 1) / (F.count_if(label.isin(0, 1)) + 2)
    ).first()[0]


def fit_toxicity_model(
    docs: DataFrame | DeduplicatedCorpus,
    confirmed: DataFrame,
    prior: float,
    sample_limit: SampleLimit = CONFIRMED_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Fit a model to a sample of the documents whose `doc_id` is in `confirmed`, with all documents as unlabelled data.

    A near-duplicate group counts once, and is confirmed if any member is. `prior` is the fraction of groups that are
    toxic. Features come from the text only. Null and duplicate ids in `confirmed` are ignored. If it matches no
    document, for example because it is empty, the model scores every text 0.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1")
    corpus = docs if isinstance(docs, DeduplicatedCorpus) else DeduplicatedCorpus(docs)
    labels = corpus.labels(confirmed.select("doc_id", F.lit(1).alias("label")))
    positives = draw_sample(corpus.docs, labels, sample_limit).select(
        "text", F.lit(True).alias("confirmed")
    )
    if not (n_confirmed := positives.count()):
        return ToxicityModel.harmless()
    examples = positives.union(corpus.texts().withColumn("confirmed", F.lit(False)))
    evidence = _select_discriminative_terms(
        examples, n_confirmed, corpus.count(), prior
    )
    return ToxicityModel.fit(
        evidence, term_counts(examples, list(evidence)), n_confirmed, prior
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and the toxicity `score` of its full text, from 0 to 1, without a shuffle.

    Null or empty text is scored as having no terms. Duplicate rows and rows with a null id are scored normally.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    return docs.select("doc_id", model.score().alias("score"))
