"""Bin packing over a histogram of lengths, by solving and rounding the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins needed to hold
`demand[length]` items of every length, allowing fractional use of configurations (Gilmore and Gomory, 1961). The cost
depends on the bin capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

PRICING_PASSES = 30
UPDATES_PER_PASS = 100

# Step sizes of the two multiplicative updates. The updates are stable as long as the product is below 1.
USAGE_STEP = 30.0
PRICE_STEP = 0.03

# A configuration is pruned if it covers less than this fraction of its lengths' demand and its usage isn't growing.
NEGLIGIBLE_SHARE = 1e-4

# Rounding thresholds to try. A usage is rounded up when its fractional part reaches the threshold.
ROUND_UP_THRESHOLDS = (1.0, 0.9, 0.5, 0.1)


@dataclass(frozen=True)
class Relaxation:
    """LP relaxation result: fractional bin counts per configuration, and a lower bound on any packing's bin count."""

    usage: dict[Configuration, float]
    lower_bound: int


def _configuration(lengths: list[int]) -> Configuration:
    return tuple(sorted(Counter(lengths).items(), reverse=True))


def best_configurations(prices: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Return the highest-value configuration containing each priced length, with its value, and the overall maximum.

    One unbounded-knapsack table covers all lengths: each is combined with the best packing of the remaining capacity.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        # A length with a zero price represents that much unused space.
        candidate_values = prices[1 : free_space + 1] + best_value[free_space - 1 :: -1]
        last_length[free_space] = int(candidate_values.argmax()) + 1
        best_value[free_space] = candidate_values[last_length[free_space] - 1]

    is_priced = (prices > 0).tolist()
    config_values = {}
    for length in np.flatnonzero(prices).tolist():
        lengths, free_space = [length], capacity - length
        while free_space:
            if is_priced[last_length[free_space]]:
                lengths.append(last_length[free_space])
            free_space -= last_length[free_space]
        config_values[_configuration(lengths)] = (
            prices[length] + best_value[capacity - length]
        )
    return config_values, best_value[capacity]


def best_fit(demand: np.ndarray) -> Counter[Configuration]:
    """Pack items using best-fit decreasing, filling identical bins in bulk."""
    capacity = len(demand) - 1
    bins: list[tuple[int, Configuration, int]] = [(capacity, (), int(demand.sum()))]
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, config, n_bins = bins.pop(bisect_left(bins, (length,)))
            copies = min(free_space // length, remaining)
            n_filled = min(n_bins, remaining // copies)
            insort(
                bins,
                (free_space - copies * length, (*config, (length, copies)), n_filled),
            )
            if n_filled < n_bins:
                insort(bins, (free_space, config, n_bins - n_filled))
            remaining -= n_filled * copies
    plan: Counter[Configuration] = Counter()
    for _, config, n_bins in bins:
        if config:
            plan[config] += n_bins
    return plan


def _update_weights(
    usage: dict[Configuration, float],
    new_configs: list[Configuration],
    initial_share: float,
    prices: np.ndarray,
    demand: np.ndarray,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run multiplicative updates on the existing and new configurations, and return the mean usages and prices.

    Combined, the new configurations initially cover at most `initial_share` of the demand for any length.
    """
    configs = [*usage, *new_configs]
    column, length, copies = np.array(
        [(i, *entry) for i, config in enumerate(configs) for entry in config]
    ).T
    share = copies / demand[length]

    def compute_coverage(bin_counts: np.ndarray) -> np.ndarray:
        return np.bincount(length, bin_counts[column] * share, len(demand))

    def compute_values(prices: np.ndarray) -> np.ndarray:
        return np.bincount(column, prices[length] * copies)

    max_new_coverage = np.zeros(len(configs))
    np.maximum.at(
        max_new_coverage,
        column,
        compute_coverage(np.arange(len(configs)) >= len(usage))[length],
    )
    bin_counts = np.concatenate(
        [list(usage.values()), initial_share / max_new_coverage[len(usage) :]]
    )

    coverage, mean_counts, mean_prices = compute_coverage(bin_counts), 0.0, 0.0
    for _ in range(UPDATES_PER_PASS):
        bin_counts = bin_counts * np.exp(
            np.clip(USAGE_STEP * (compute_values(prices) - 1), -0.5, 0.5)
        )
        prev_coverage = coverage
        coverage = compute_coverage(bin_counts)
        # Update prices from the extrapolated coverage. Using the current coverage would make the two oscillate.
        prices = prices * np.exp(
            PRICE_STEP * np.clip(1 - (2 * coverage - prev_coverage), -1, 1)
        )
        mean_counts += bin_counts / UPDATES_PER_PASS
        mean_prices += prices / UPDATES_PER_PASS

    is_active = (
        np.bincount(column, mean_counts[column] * share) > NEGLIGIBLE_SHARE
    ) | (compute_values(mean_prices) > 1)
    return {configs[i]: mean_counts[i] for i in np.flatnonzero(is_active)}, mean_prices


def solve_relaxation(demand: np.ndarray) -> Relaxation:
    """Solve the LP relaxation with multiplicative weights, starting from the `best_fit` configurations.

    Each length has a dual price, initially its fraction of the bin capacity. The price rises while its demand is
    under-covered and falls while it is over-covered. A configuration's usage rises while its value exceeds the cost of
    one bin, and falls otherwise. Each pass solves a knapsack to add configurations whose value exceeds that cost
    (column generation).
    """
    if not demand.any():
        return Relaxation({}, 0)
    capacity = len(demand) - 1
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    usage, lower_bound = dict(best_fit(demand)), 0.0
    for _ in range(PRICING_PASSES):
        candidates, max_value = best_configurations(prices)
        # Any prices are dual feasible once scaled so that no configuration's value exceeds the cost of one bin.
        lower_bound = max(lower_bound, prices @ demand / max_value)
        new_configs = [
            config
            for config, value in candidates.items()
            if value > 1 + 1e-9 and config not in usage
        ]
        usage, prices = _update_weights(
            usage, new_configs, min(max_value - 1, 1) / 2, prices, demand
        )
    return Relaxation(usage, math.ceil(lower_bound * (1 - 1e-12)))


def _round_solution(
    usage: dict[Configuration, float], demand: np.ndarray, threshold: float
) -> Counter[Configuration]:
    """Round usages in descending order, capped by remaining demand, then pack the rest into new bins with best fit."""
    remaining, plan = demand.tolist(), Counter()
    for config in sorted(usage, key=usage.get, reverse=True):
        max_bins = min(remaining[length] // copies for length, copies in config)
        plan[config] = min(int(usage[config] + 1 - threshold), max_bins)
        for length, copies in config:
            remaining[length] -= plan[config] * copies
    return plan + best_fit(np.array(remaining))


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of bins per configuration, with exactly one slot for every item.

    `demand` is indexed by length, from 0 (which must have no items) up to the capacity.
    """
    usage = solve_relaxation(demand).usage
    return min(
        (
            _round_solution(usage, demand, threshold)
            for threshold in ROUND_UP_THRESHOLDS
        ),
        key=Counter.total,
    )
