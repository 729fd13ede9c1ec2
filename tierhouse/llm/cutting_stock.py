"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the bin capacity: the input is a histogram and the output a short list of patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9

# Simplex converges well within this limit. The basis stays feasible after every pivot, so a plan is always complete.
_PIVOTS_PER_SIZE = 50


class Pattern(NamedTuple):
    """A packing pattern: the item `sizes` in one bin, and the number of `bins` packed that way."""

    sizes: tuple[int, ...]
    bins: int


def plan_bins(
    histogram: dict[int, int], capacity: int, gap: float = 5e-4
) -> list[Pattern]:
    """Return patterns that pack exactly `histogram[size]` items of each size into a near-minimal number of bins.

    The LP relaxation is solved to within a relative optimality `gap` plus half a bin, then rounded down.
    The few remaining items are packed greedily.
    """
    if not histogram:
        return []
    if min(histogram) < 1 or max(histogram) > capacity:
        raise ValueError(f"sizes must be from 1 to the capacity of {capacity}")
    sizes = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[size] for size in sizes])
    basis = _solve_relaxation(sizes, demand, capacity, gap)
    plan = []
    for pattern, n_bins in zip(
        basis.patterns.T, np.floor(basis.usage + 1e-6).astype(np.int64)
    ):
        n_bins = min(n_bins, _max_repeats(pattern, demand))
        if n_bins > 0:
            plan.append((pattern, n_bins))
            demand = demand - pattern * n_bins
    plan += _pack_greedily(sizes, demand, capacity)
    return [
        Pattern(tuple(np.repeat(sizes, pattern).tolist()), int(n_bins))
        for pattern, n_bins in plan
    ]


def _max_repeats(pattern: np.ndarray, demand: np.ndarray) -> int:
    """Return how many times a pattern can be used without exceeding the demand."""
    return (demand[pattern > 0] // pattern[pattern > 0]).min()


class _Basis:
    """A feasible basis for the revised simplex method: `patterns` as columns, their fractional `usage` and the inverse.

    The initial basis has one pattern per size.
    """

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        per_bin = capacity // sizes
        self.patterns = np.diag(per_bin)
        self.inverse = np.diag(1 / per_bin)
        self.usage = demand / per_bin

    def prices(self) -> np.ndarray:
        """Return the dual prices: the current marginal cost, in bins, of an item of each size."""
        return self.inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot a pattern into the basis using the minimum ratio test, and return the index of the leaving column."""
        direction = (self.inverse[:, pattern > 0] * pattern[pattern > 0]).sum(axis=1)
        ratios = np.divide(
            self.usage,
            direction,
            out=np.full(len(pattern), np.inf),
            where=direction > _EPSILON,
        )
        leaving = ratios.argmin()
        pivot_row = self.inverse[leaving] / direction[leaving]
        changed = direction != 0
        self.inverse[changed] -= direction[changed, None] * pivot_row
        self.usage = np.maximum(self.usage - direction * ratios[leaving], 0)
        self.patterns[:, leaving], self.inverse[leaving], self.usage[leaving] = (
            pattern,
            pivot_row,
            ratios[leaving],
        )
        return leaving


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> _Basis:
    """Solve the LP relaxation by column generation, warm-started with first-fit patterns that each exhaust a size.

    The pricing subproblem is a knapsack over the dual prices. Its best pattern enters the basis while its value
    exceeds the cost of one bin. That value also gives the lower bound (Farley, 1990) used as the stopping criterion.
    """
    basis = _Basis(sizes, demand, capacity)
    available = np.full(len(sizes), capacity)
    while available.any():
        available[basis.enter(_first_fit(sizes, available, capacity))] = 0
    lower_bound = (sizes * demand).sum() / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        value, pattern = _solve_knapsack(sizes, basis.prices(), capacity)
        lower_bound = max(lower_bound, basis.usage.sum() / value)
        if basis.usage.sum() <= lower_bound * (1 + gap) + 0.5:
            break
        basis.enter(pattern)
    return basis


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack by dynamic programming. Return the optimal value and the item count per size."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = [0]
    for free_capacity in range(1, capacity + 1):
        candidates = best_value[:free_capacity] + price_by_size[free_capacity:0:-1]
        remainder = candidates.argmax()
        best_value[free_capacity] = candidates[remainder]
        last_size.append(free_capacity - remainder)
    counts = np.zeros(capacity + 1, np.int64)
    free_capacity = capacity
    while free_capacity:
        counts[last_size[free_capacity]] += price_by_size[last_size[free_capacity]] > 0
        free_capacity -= last_size[free_capacity]
    return best_value[capacity], counts[sizes]


def _first_fit(sizes: np.ndarray, available: np.ndarray, capacity: int) -> np.ndarray:
    """Build a pattern by repeatedly taking the largest available item that still fits."""
    pattern = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while (fits := (sizes <= free_capacity) & (pattern < available)).any():
        index = fits.argmax()
        pattern[index] = min(available[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern


def _pack_greedily(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Pack the items using first-fit decreasing, one pattern at a time."""
    plan = []
    while demand.any():
        pattern = _first_fit(sizes, demand, capacity)
        n_bins = _max_repeats(pattern, demand)
        plan.append((pattern, n_bins))
        demand = demand - pattern * n_bins
    return plan
