"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each size class are packed into one sequence. The linear program minimizes the
number of sequences whose patterns sum to the histogram. Its size depends on the capacity and the number of classes,
not on the number of items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CuttingPlan:
    """``repeats[p]`` sequences each hold ``patterns[p, c]`` items of class ``c``, of length at most ``sizes[c]``."""

    sizes: np.ndarray
    patterns: np.ndarray
    repeats: np.ndarray

    @property
    def sequences(self) -> int:
        return int(self.repeats.sum())


def size_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sizes and demands for at most ``max_classes`` classes, rounding lengths up where it adds least padding."""
    sizes = np.flatnonzero(histogram)
    demands = histogram[sizes]
    while len(sizes) > max_classes:
        merge_index = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_index + 1] += demands[merge_index]
        sizes = np.delete(sizes, merge_index)
        demands = np.delete(demands, merge_index)
    return sizes, demands


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each class, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        if price <= best_value[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            is_better = candidate_value > best_value[size:] + _EPSILON
            np.copyto(best_value[size:], candidate_value, where=is_better)
            last_added[size:][is_better] = item
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while (unfinished := np.flatnonzero(last_added[remaining_capacity] >= 0)).size:
        items = last_added[remaining_capacity[unfinished]]
        patterns[unfinished, items] += 1
        remaining_capacity[unfinished] -= sizes[items]
    return patterns


class _MasterProblem:
    """The restricted master problem, solved by revised simplex. The initial basis has one pattern per class."""

    def __init__(self, sizes: np.ndarray, demands: np.ndarray, capacity: int):
        self.basis = np.diag((capacity // sizes).astype(float))
        self._inverse = np.diag(1 / np.diag(self.basis))
        # Perturb the demands slightly so that the simplex doesn't stall on degenerate pivots.
        self.repeats = (
            demands + np.random.default_rng(0).uniform(1e-6, 1e-5, len(sizes))
        ) / np.diag(self.basis)

    @property
    def prices(self) -> np.ndarray:
        return self._inverse.sum(axis=0)

    def admit(self, candidates: np.ndarray) -> bool:
        """Pivot in patterns with negative reduced cost, using the steepest-edge rule. Return whether any entered."""
        n_classes, n_pivots = len(self.basis), 0
        tableau = np.hstack([self._inverse, self._inverse @ candidates.T])
        gains = candidates @ self.prices - 1
        while gains.max() > _TOLERANCE and n_pivots < 4 * n_classes:
            edges = tableau[:, n_classes:]
            entering = np.argmax(
                (gains > _TOLERANCE)
                * gains**2
                / (1 + np.einsum("ij,ij->j", edges, edges))
            )
            direction = edges[:, entering].copy()
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible_rows[
                np.argmin(self.repeats[eligible_rows] / direction[eligible_rows])
            ]
            step = self.repeats[leaving] / direction[leaving]
            pivot_row = tableau[leaving] / direction[leaving]
            tableau -= np.outer(direction, pivot_row)
            gains, self.repeats = gains - gains[entering] * pivot_row[
                n_classes:
            ], np.maximum(self.repeats - step * direction, 0)
            self.basis[leaving], tableau[leaving], self.repeats[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
            n_pivots += 1
        self._inverse = tableau[:, :n_classes]
        return n_pivots > 0


def solve_relaxation(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    gap: float = 1e-4,
    max_iterations: int = 150,
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional repeats that meet the demands, warm-starting the LP from a greedy packing.

    Each iteration solves the knapsack subproblem with the master's dual prices and adds the resulting patterns to the
    master. It stops once Farley's bound proves the solution is within the relative ``gap`` of the optimum, or after
    ``max_iterations`` to limit tailing off. Every intermediate solution is feasible, so the limit only costs padding.
    """
    master = _MasterProblem(sizes, demands, capacity)
    master.admit(
        np.array(
            [pattern for pattern, _ in _first_fit_decreasing(sizes, demands, capacity)],
            float,
        )
    )
    lower_bound = float(sizes @ demands) / capacity
    for _ in range(max_iterations):
        candidates = price_patterns(sizes, master.prices, capacity)
        lower_bound = max(
            lower_bound, master.repeats.sum() / (candidates @ master.prices).max()
        )
        if master.repeats.sum() <= lower_bound * (1 + gap) or not master.admit(
            candidates
        ):
            break
    return master.basis.astype(np.int64), master.repeats


def _first_fit_decreasing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    unmet_demands, packing = demands.copy(), []
    while unmet_demands.any():
        pattern = np.zeros_like(unmet_demands)
        remaining_capacity = capacity
        while (
            candidates := np.flatnonzero(
                (unmet_demands > pattern) & (sizes <= remaining_capacity)
            )
        ).size:
            item = candidates[-1]
            pattern[item] = min(unmet_demands[item], remaining_capacity // sizes[item])
            remaining_capacity -= pattern[item] * sizes[item]
        packing.append((pattern, _max_pattern_repeats(pattern, unmet_demands)))
        unmet_demands -= pattern * packing[-1][1]
    return packing


def _max_pattern_repeats(pattern: np.ndarray, demands: np.ndarray) -> int:
    return int((demands[pattern > 0] // pattern[pattern > 0]).min())


def plan_cuts(histogram: np.ndarray, capacity: int, max_classes: int) -> CuttingPlan:
    """Build an integer cutting plan with exactly one slot for each of the ``histogram[length]`` items.

    Fractional repeats are rounded down, then up where enough items remain, largest fractional part first. The residual
    items, less than one sequence per class, are packed with first-fit decreasing.
    """
    sizes, unmet_demands = size_classes(histogram, max_classes)
    if not sizes.size:
        return CuttingPlan(sizes, np.zeros((0, 0), np.int64), unmet_demands)
    patterns, fractional_repeats = solve_relaxation(sizes, unmet_demands, capacity)
    repeats = np.zeros(len(patterns), np.int64)
    for targets in (np.floor(fractional_repeats), np.ceil(fractional_repeats - 1e-3)):
        for i in np.argsort(-(fractional_repeats % 1), kind="stable"):
            increment = min(
                max(int(targets[i]) - repeats[i], 0),
                _max_pattern_repeats(patterns[i], unmet_demands),
            )
            repeats[i] += increment
            unmet_demands = unmet_demands - increment * patterns[i]
    packing = [*zip(patterns[repeats > 0], repeats[repeats > 0], strict=True)]
    packing += _first_fit_decreasing(sizes, unmet_demands, capacity)
    return CuttingPlan(sizes, *map(np.array, zip(*packing, strict=True)))
