"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A classifier assigns each document a posterior over the domains, and its tokens are attributed to them proportionally.
Each document gets a sampling rate (its expected number of copies) chosen so that the expected token count per domain
is as close to the target as the rate bounds allow. This is a least-squares problem with one variable per document,
solved by accelerated projected gradient descent (Beck and Teboulle, 2009).

Each step needs only one total per domain, and a document's rate is determined by its posterior and the previous
totals. Tasks therefore replay the steps instead of storing rates, making each step a stateless scan of a narrow table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    deterministic_uniform,
    unique_column_name,
)
from fleetgauge.llm.domains import DomainModel
from fleetgauge.llm.tasks import (
    Batches,
    apply_text_udf,
    map_batches,
    rows_to_lists,
    sum_over_batches,
    to_matrix,
    column_to_numpy,
)
from fleetgauge.llm.texts import Texts
from fleetgauge.session import checkpoint_iteration

# The solver converges when no domain's token count changes by more than this fraction of its input total in a step.
TOLERANCE = 2e-4

# Log a warning when a domain misses its target by more than this fraction of the total target tokens.
DEVIATION_THRESHOLD = 0.01


@dataclass(frozen=True)
class Mix:
    """Target mix: domain `weights`, `size` as a multiple of the input token count, and the maximum sampling rate.

    Domains missing from `weights` keep their share of the input. Listed domains known to the model split the remainder
    by weight. A `max_rate` of 1 only downsamples; a higher value also allows upsampling.

    If `size` is None, the largest size that satisfies the weights is used, so the domain with the fewest tokens
    relative to its weight is sampled at `max_rate`. To keep a tiny domain from shrinking the whole mix, a domain is
    considered *too scarce* if its share of the weighted domains' tokens is below `least_supply` times its share of
    their weights. Such a domain is kept in full, its shortfall is reported, and the other domains determine the size.

    `count_tokens` defines the unit for weights and size, and counts words by default. Tokens per word vary by
    language, so a training mix should use the training tokenizer (`tokenizing.make_token_counter`).
    """

    weights: Mapping[str, float]
    size: float | None = 1.0
    max_rate: float = 4.0
    count_tokens: Callable[[Texts], np.ndarray] = Texts.count_words
    least_supply: float = 0.25
    max_steps: int = 100

    def __post_init__(self):
        if self.starting_rate <= 0 or any(
            weight < 0 for weight in self.weights.values()
        ):
            raise ValueError(
                "A mix needs a positive size and highest rate, and no negative weight"
            )

    @property
    def starting_rate(self) -> float:
        """The initial sampling rate of every document, before domain weights are applied."""
        return float(
            self.max_rate if self.size is None else min(self.size, self.max_rate)
        )

    def _shares(
        self, domains: Sequence[str | None], input_tokens: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Redistribute tokens by weight among the domains in both `mask` and `weights`, leaving the rest unchanged."""
        is_listed = mask & np.array([domain in self.weights for domain in domains])
        weights = is_listed * np.array(
            [self.weights.get(domain, 0.0) for domain in domains]
        )
        return np.where(
            is_listed,
            weights / (weights.sum() or 1) * input_tokens[is_listed].sum(),
            input_tokens,
        )

    def too_scarce(
        self, domains: Sequence[str | None], input_tokens: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the domains that are too scarce. Only applies when `size` is None.

        Domains are flagged one at a time, scarcest first, because excluding one changes the others' shares.
        """
        is_weighted = np.array(
            [self.weights.get(domain, 0.0) > 0 for domain in domains]
        )
        is_scarce = np.zeros(len(domains), bool)
        while self.size is None:
            active = is_weighted & ~is_scarce
            supply = np.where(
                active,
                input_tokens
                / np.maximum(self._shares(domains, input_tokens, active), 1),
                np.inf,
            )
            if supply.min() >= self.least_supply:
                break
            is_scarce[supply.argmin()] = True
        return is_scarce

    def targets(
        self, domains: Sequence[str | None], input_tokens: np.ndarray
    ) -> np.ndarray:
        """Compute the target token count per domain from the input token counts."""
        is_scarce = self.too_scarce(domains, input_tokens)
        shares = self._shares(domains, input_tokens, ~is_scarce)
        max_size = self.max_rate * np.min(
            input_tokens[shares > 0] / shares[shares > 0], initial=1
        )
        return (
            np.where(
                is_scarce, self.max_rate, max_size if self.size is None else self.size
            )
            * shares
        )


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent history: each domain's excess over its target at each step, divided by its input tokens.

    The loss sums each domain's squared token excess divided by its input tokens. With documents weighted by token
    count, the gradient is `posterior @ excess` and the curvature is at most 1, so a step size of 1 is safe.
    Documents whose most likely domain is `scarce` are not optimized and stay fixed at `max_rate`.
    """

    start: float
    max_rate: float
    scarce: np.ndarray
    excesses: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay the recorded steps and return the sampling rates and the lookahead point for the next gradient."""
        rates = lookahead = np.full(len(posteriors), self.start)
        min_rates = self.max_rate * self.scarce[posteriors.argmax(axis=1)]
        for step, excess in enumerate(self.excesses):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ excess, min_rates, self.max_rate)
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


class MixFit(NamedTuple):
    """Fit result: input (`natural`), `target` and `expected` token counts per domain, and convergence status."""

    domains: Sequence[str | None]
    natural: np.ndarray
    target: np.ndarray
    expected: np.ndarray
    has_converged: bool
    descent: _DescentState

    def shortfalls(self, mix: Mix) -> list[str]:
        """Return warning messages describing where the fit deviates from the requested mix."""
        missing_domains = [
            domain
            for domain, weight in mix.weights.items()
            if weight and domain not in self.domains
        ]
        issues = [f"The mix has no documents of {domain}" for domain in missing_domains]
        domain_results = zip(
            self.domains, self.target, self.expected, self.descent.scarce, strict=True
        )
        for domain, target, tokens, is_scarce in domain_results:
            if is_scarce:
                goal = mix.weights[domain] / sum(mix.weights.values())
                share = tokens / max(self.expected.sum(), 1)
                issues.append(
                    f"The mix keeps all of {domain}, which is too scarce: {share:.2%} instead of {goal:.2%}"
                )
            elif abs(tokens - target) > DEVIATION_THRESHOLD * self.target.sum():
                issues.append(
                    f"The mix gives {domain} {tokens:.0f} tokens instead of {target:.0f}"
                )
        return (
            issues
            if self.has_converged
            else [*issues, f"The mix had not converged after {mix.max_steps} steps"]
        )


def _optimize_rates(
    memberships: DataFrame, domains: Sequence[str | None], mix: Mix
) -> MixFit:
    def compute_expected_tokens(descent: _DescentState) -> np.ndarray:
        """Compute expected tokens per domain (columns) at the current rates and the lookahead point (rows)."""

        def sum_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
            posteriors = to_matrix(batch["posterior"])
            return (
                descent.replay(posteriors) * column_to_numpy(batch, "n_tokens")
            ) @ posteriors

        return sum_over_batches(
            memberships.select("n_tokens", "posterior"),
            sum_batch_tokens,
            (2, len(domains)),
        )

    descent, has_converged = (
        _DescentState(mix.starting_rate, mix.max_rate, np.zeros(len(domains), bool)),
        False,
    )
    expected, lookahead = compute_expected_tokens(descent)
    input_tokens = expected / descent.start
    targets = mix.targets(domains, input_tokens)
    scale = np.maximum(input_tokens, 1)
    descent = replace(descent, scarce=mix.too_scarce(domains, input_tokens))
    scale[descent.scarce] = np.inf
    while not has_converged and len(descent.excesses) < mix.max_steps:
        descent = replace(
            descent, excesses=(*descent.excesses, (lookahead - targets) / scale)
        )
        prev_lookahead, (expected, lookahead) = lookahead, compute_expected_tokens(
            descent
        )
        has_converged = bool(
            np.all(np.abs(expected - prev_lookahead) <= TOLERANCE * scale)
        )
    fit = MixFit(domains, input_tokens, targets, expected, has_converged, descent)
    for shortfall in fit.shortfalls(mix):
        logging.getLogger(__name__).warning(shortfall)
    return fit


def _memberships(docs: DataFrame, model: DomainModel, mix: Mix) -> DataFrame:
    """Build and checkpoint the narrow table scanned by the solver: `doc_id`, `n_tokens` and `posterior`."""

    def compute_membership(texts: Texts) -> pa.StructArray:
        fields = [mix.count_tokens(texts), rows_to_lists(model.posteriors(texts))]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "posterior"])

    membership_col = apply_text_udf(
        compute_membership, "n_tokens long, posterior array<double>"
    ).alias("described")
    return checkpoint_iteration(
        docs.select("doc_id", membership_col).select("doc_id", "described.*")
    )


def fit_mix(docs: DataFrame, model: DomainModel, mix: Mix) -> MixFit:
    """Fit the sampling rates to preview a mix without sampling it. Input rows are handled as in `mixing_rates`."""
    return _optimize_rates(
        _memberships(deduplicate_by_id(select_id_and_text(docs)), model, mix),
        model.domains,
        mix,
    )


def _sample_copy_count(rate: Column) -> Column:
    return F.floor(rate + deterministic_uniform(F.col("doc_id").cast("long"), "mixing"))


def mixing_rates(docs: DataFrame, model: DomainModel, mix: Mix) -> DataFrame:
    """Fit a sampling rate for each document and sample its copy count.

    Returns `doc_id`, `n_tokens` (as counted by `mix.count_tokens`), the `posterior` over the model's domains, the most
    likely `domain` (the first on a tie), `rate` and `n_copies`. `n_copies` is the rate stochastically rounded using a
    hash of the ID, so it is unbiased.

    Null or empty texts have no tokens but still get a rate from their posterior. Rows with a null ID are dropped and
    the rest are deduplicated by ID (`deduplicate_by_id`). Infeasible targets are approximated as closely as the rate
    bounds allow, and each shortfall is logged as a warning. Other columns are ignored regardless of name, and empty
    input produces empty output.
    """
    memberships = _memberships(deduplicate_by_id(select_id_and_text(docs)), model, mix)
    descent = _optimize_rates(memberships, model.domains, mix).descent

    def add_domain_and_rate(batches: Batches) -> Batches:
        for batch in batches:
            posteriors = to_matrix(batch["posterior"])
            batch = batch.append_column(
                "domain",
                pa.array(model.domains, pa.string()).take(posteriors.argmax(axis=1)),
            )
            yield batch.append_column("rate", pa.array(descent.replay(posteriors)[0]))

    rates = map_batches(
        memberships,
        add_domain_and_rate,
        f"{memberships.schema.toDDL()}, domain string, rate double",
    )
    return rates.withColumn("n_copies", _sample_copy_count(F.col("rate")))


def mix_documents(docs: DataFrame, model: DomainModel, mix: Mix) -> DataFrame:
    """Resample the corpus using the same copy counts as `mixing_rates`, preserving all columns.

    A fitted rate depends only on the text, so tasks recompute it instead of joining, which avoids shuffling the text.
    Null or empty texts, null IDs and duplicate IDs are handled as in `mixing_rates`.
    """
    docs, copy_col = deduplicate_by_id(docs), unique_column_name(docs, "copy")
    descent = _optimize_rates(
        _memberships(docs, model, mix), model.domains, mix
    ).descent
    rate = apply_text_udf(
        lambda texts: pa.array(descent.replay(model.posteriors(texts))[0]), "double"
    )
    return docs.withColumn(
        copy_col,
        F.explode(F.array_repeat(F.lit(0), _sample_copy_count(rate).cast("int"))),
    ).drop(copy_col)


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Resample like `mix_documents`, but by joining a stored or edited table of `doc_id` and `n_copies`."""
    id_col = unique_column_name(docs, "chosen_id")
    copy_col = unique_column_name(docs, "copy")
    counts = rates.where(F.col("n_copies") > 0).select(
        F.col("doc_id").alias(id_col), F.col("n_copies").alias(copy_col)
    )
    joined = deduplicate_by_id(docs).join(counts, F.col("doc_id") == F.col(id_col))
    return joined.withColumn(copy_col, F.explode(F.sequence(F.lit(1), copy_col))).drop(
        id_col, copy_col
    )
