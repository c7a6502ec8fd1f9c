"""Choose how many documents of each length to select so that their total length matches a budget."""

import numpy as np

# Budget reserved for the dynamic programming step. Sizes are tried in order until one gives an exact fit.
RESERVE_SIZES = (1 << 12, 1 << 16, 1 << 20)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select from the available ``counts``.

    Lengths must be positive, and the budget must not exceed the total available length. Most of the budget
    is allocated proportionally, preserving the length distribution. A bounded knapsack fills the remainder,
    so time and memory scale with the number of distinct lengths rather than documents. For budgets up to the
    largest reserve the sum is the nearest possible; above that, it is within half the maximum length.
    """
    length_gcd = max(int(np.gcd.reduce(lengths)), 1)
    candidates = []
    for reserve in RESERVE_SIZES:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        selected += find_nearest_subset_sum(
            lengths, counts - selected, budget - int(selected @ lengths), seed
        )
        candidates.append(selected)
        if reserve >= budget or 2 * abs(selected @ lengths - budget) <= length_gcd:
            break
    return min(candidates, key=lambda candidate: abs(candidate @ lengths - budget))


def find_nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, target: int, seed: int = 0
) -> np.ndarray:
    """Return the selection, bounded by ``counts``, whose total length is nearest the target (the lower on ties).

    Each count is split into bundles of 1, 2, 4, ... documents, which are tried in a seeded order. The DP
    table records the bundle that first reached each sum, which is enough to backtrack to a solution.
    """
    reachable = np.zeros(2 * target + 1, bool)
    backpointers = np.zeros(2 * target + 1, np.int32)
    bundles = [
        (index, bundle_size)
        for index in np.random.default_rng(seed).permutation(len(lengths))
        for bundle_size in _binary_split(
            min(counts[index], 2 * target // lengths[index])
        )
    ]
    reachable[0] = True
    for bundle_id, (index, bundle_size) in enumerate(bundles):
        if reachable[target]:
            break
        step = bundle_size * lengths[index]
        new_sums = step + np.flatnonzero(reachable[:-step] & ~reachable[step:])
        reachable[new_sums], backpointers[new_sums] = True, bundle_id

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - target).argmin()]
    while total:
        index, bundle_size = bundles[backpointers[total]]
        selected[index] += bundle_size
        total -= bundle_size * lengths[index]
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into powers of two plus a remainder, so that every number up to it is a subset sum."""
    powers = [1 << exponent for exponent in range(int(count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)] if count > sum(powers) else powers


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction at every length, rounding down and carrying the remainder to shorter lengths."""
    selected = np.zeros_like(counts)
    total = int(lengths @ counts)
    cumulative_length = 0
    allocated = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_length += length * count
        selected[index] = min(
            count, (budget * cumulative_length // total - allocated) // length
        )
        allocated += length * int(selected[index])
    return selected
