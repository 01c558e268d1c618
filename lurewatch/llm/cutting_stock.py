"""The configuration LP for bin packing (Gilmore and Gomory 1961), for a small number of distinct sizes.

A *configuration* gives the number of items of each size in one bin. The LP minimises the number of bins needed to
meet the demand for every size. It is solved by the simplex method, with a knapsack subproblem for column generation.
The cost depends on the number of sizes and the capacity, but not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-9
# Relative optimality gap: stop once the bin count is provably within this fraction of the minimum.
_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 40


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration (unbounded knapsack). ``sizes`` must be in ascending order."""
    undominated = np.flatnonzero(
        values > np.maximum.accumulate(np.append(0, values[:-1])) + _TOLERANCE
    )
    # No item is smaller than the stride, so each block of that many capacities depends only on earlier blocks.
    stride = sizes[undominated[0]]
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for start in range(stride, capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        residuals = capacities[:, None] - sizes[undominated]
        totals = np.where(
            residuals >= 0, best_value[residuals] + values[undominated], -1
        )
        best_value[capacities], last_item[capacities] = (
            totals.max(axis=1),
            undominated[totals.argmax(axis=1)],
        )
    configuration = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while free_capacity >= stride:
        configuration[last_item[free_capacity]] += 1
        free_capacity -= sizes[last_item[free_capacity]]
    return configuration


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial basis with one configuration per size.

    Each configuration packs the largest remaining items first, and is used until the demand for one size is met.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    unmet_demand = demand.copy()
    is_active = np.ones(len(sizes), bool)
    for configuration in basis:
        free_capacity = capacity
        while (feasible := np.flatnonzero(is_active & (sizes <= free_capacity))).size:
            configuration[feasible[-1]], free_capacity = divmod(
                free_capacity, sizes[feasible[-1]]
            )
        used = np.flatnonzero(configuration)
        bottleneck = used[np.argmin(unmet_demand[used] / configuration[used])]
        unmet_demand -= configuration * (
            unmet_demand[bottleneck] / configuration[bottleneck]
        )
        is_active[bottleneck] = False
    return basis


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations, one per row, and their fractional bin counts. ``sizes`` must be strictly increasing."""
    # Perturb the demand to avoid degenerate simplex pivots.
    perturbed_demand = demand + np.linspace(1e-5, 2e-5, len(sizes)) ** 1.1
    basis = _greedy_basis(sizes, perturbed_demand, capacity)
    basis_inverse = np.linalg.inv(basis.T)
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        duals = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, duals, capacity)
        if duals @ entering <= 1 + _GAP:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin(
                basis_inverse[candidates] @ perturbed_demand / direction[candidates]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
    return basis, np.maximum(np.linalg.solve(basis.T, demand), 0)
