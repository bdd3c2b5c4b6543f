"""Bin packing for a histogram of lengths, using the configuration linear program (LP).

A *pattern* is a multiset of lengths that fits in one bin. The LP chooses the number of bins per pattern that covers
the histogram with the fewest bins in total (Gilmore and Gomory 1961). It is solved by multiplicative weights (Garg
and Könemann 1998): every length has a price that decays as its demand is covered, and each step picks the most
valuable pattern from a knapsack table. The running time depends on the capacity, not on the number of items.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Price decay rates. Slow decay minimizes waste when bins can be filled exactly, fast decay when they cannot.
DECAY_RATES = (0.3, 6.0)
# Approximate number of patterns per plan, and number of stages over which the prices decay.
_STEPS = 8_000
_STAGES = 60


def knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Return the best unbounded-knapsack value for each size up to the capacity. `prices` is indexed by length."""
    best = np.maximum.accumulate(prices)
    for length in np.flatnonzero(prices[: len(prices) // 2 + 1]):
        if prices[length] >= best[length]:
            span, price = length, prices[length]
            while span < len(best):
                np.maximum(best[span:], best[:-span] + price, out=best[span:])
                span, price = 2 * span, 2 * price
    return best


def _best_pattern(
    prices: np.ndarray, table: np.ndarray, remaining: np.ndarray
) -> Pattern:
    """Backtrack through the knapsack table to build a pattern, limiting each length to its `remaining` demand."""
    prices, free_space, selected = prices.copy(), len(prices) - 1, Counter()
    while free_space:
        values = np.where(
            prices[1 : free_space + 1] > 0,
            prices[1 : free_space + 1] + table[free_space - 1 :: -1],
            0,
        )
        length = free_space - int(np.argmax(values[::-1] >= values.max() * (1 - 1e-12)))
        if not prices[length]:
            break
        selected[length] += 1
        free_space -= length
        if selected[length] >= remaining[length]:
            prices[length] = 0
    return tuple(sorted(selected.elements(), reverse=True))


def solve_fractional_plan(
    demand: np.ndarray, decay_rate: float
) -> dict[Pattern, float]:
    """Return fractional bin counts per pattern that cover `demand`, in the order the patterns were found.

    Prices only decrease, so a stale knapsack table is still an upper bound. It is reused as long as its patterns
    stay close to the value of the first one it produced.
    """
    lengths = np.arange(len(demand))
    remaining = demand.astype(float)
    plan = defaultdict(float)
    step = np.clip(np.count_nonzero(demand) / _STEPS, 0.005, 0.25)
    prices = np.where(demand > 0, lengths, 0.0)
    table = None
    baseline_value = 0.0
    while prices.any():
        rebuild_table = table is None
        table = knapsack_table(prices) if rebuild_table else table
        pattern = _best_pattern(prices, table, remaining)
        used, copies = np.unique(pattern, return_counts=True)
        if not rebuild_table and prices[used] @ copies < baseline_value * np.exp(
            -decay_rate / _STAGES
        ):
            table = None
            continue
        baseline_value = prices[used] @ copies if rebuild_table else baseline_value
        n_bins = min(
            (remaining[used] / copies).min(),
            max(1.0, step * (demand[used] / copies).min()),
        )
        plan[pattern] += n_bins
        remaining[used] -= n_bins * copies
        prices[used] = np.where(remaining[used] > 1e-9 * demand[used], prices[used], 0)
        prices[used] *= np.exp(-decay_rate * n_bins * copies / demand[used])
    return plan


def best_fit_decreasing(bins: Counter[Pattern], demand: np.ndarray) -> Counter[Pattern]:
    """Return `bins` with `demand` added longest first, each item in the fullest bin that fits it or in a new bin."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in bins.items()
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect.bisect_left(groups, (length,))
            free_space, pattern, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            bisect.insort(
                groups,
                (free_space - copies * length, pattern + (length,) * copies, n_filled),
            )
            if pattern and n_filled < count:
                bisect.insort(groups, (free_space, pattern, count - n_filled))
            remaining -= n_filled * copies
    packed = Counter()
    for _, pattern, count in groups:
        packed[tuple(sorted(pattern, reverse=True))] += count
    return packed


def round_plan(
    plan: dict[Pattern, float], demand: np.ndarray, max_waste: int
) -> Counter[Pattern]:
    """Round the patterns that waste at most `max_waste` to whole bins, then pack the remaining items by best fit."""
    bins, remaining = Counter(), demand.copy()
    for pattern, fractional_bins in plan.items():
        copies = Counter(pattern)
        n_bins = min(
            round(fractional_bins),
            *(int(remaining[length]) // count for length, count in copies.items()),
        )
        if n_bins and len(demand) - 1 - sum(pattern) <= max_waste:
            bins[pattern] = n_bins
            remaining[list(copies)] -= n_bins * np.array(list(copies.values()))
    return best_fit_decreasing(bins, remaining)


def solve_cutting_stock(demand: np.ndarray) -> Counter[Pattern]:
    """Return bin counts per pattern that hold exactly ``demand[length]`` items of each positive length.

    The capacity is the last index of `demand`. Several LP roundings are tried, and the one with the fewest bins is
    returned.
    """
    capacity, packings = len(demand) - 1, []
    lower_bound = -(-int(demand @ np.arange(len(demand))) // capacity)
    for decay_rate in DECAY_RATES:
        plan = solve_fractional_plan(demand, decay_rate)
        packings += [
            round_plan(plan, demand, waste)
            for waste in (capacity, capacity // 128, capacity // 1024, 0)
        ]
        if min(map(Counter.total, packings)) == lower_bound:
            break
    return min(packings, key=Counter.total)
