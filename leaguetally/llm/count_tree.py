"""An R-tree over count vectors for finding candidate sets that may meet a Jaccard similarity threshold with a probe.

A set's tokens are hashed into groups, and the per-group counts form its point. The intersection size of
two sets is at most the sum of their element-wise minima, and the union size is at least the sum of the
maxima. Computed against a bounding box's upper and lower corners, these bounds hold for every point inside,
so whole subtrees are pruned without false negatives. See Zhang et al., "An Efficient Framework for Exact
Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
TOKENS_PER_GROUP = 4
MIN_GROUPS = 128
MAX_DIMENSIONS = 512
PROBES_PER_BATCH = 32


class CountTree(NamedTuple):
    """Point indices in leaf order, and the lower and upper bounding box corners of each level, root first.

    The tree is packed: the children of node ``i`` start at index ``FANOUT * i`` in the next level.
    """

    order: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Return uint8 token counts over a power-of-two number of groups. Larger sets need more to stay distinguishable."""
    num_groups = max(
        1 << (len(tokens) // (2 * TOKENS_PER_GROUP)).bit_length(), MIN_GROUPS
    )
    while (
        counts := np.bincount(
            tokens.view(np.int64) & (num_groups - 1), minlength=num_groups
        )
    ).max() > 255:
        num_groups *= 2
    return counts.astype(np.uint8)


def vectors_to_points(
    vectors: Sequence[np.ndarray], max_dimensions: int = MAX_DIMENSIONS
) -> np.ndarray:
    """Reduce count vectors to a common length by merging groups."""
    dimensions = min(max_dimensions, *map(len, vectors))
    return np.array(
        [vector.reshape(-1, dimensions).sum(0, np.int32) for vector in vectors]
    )


def overlap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on two sets' intersection size, comparing their count vectors at the shorter length."""
    return int(vectors_to_points([left, right], len(left)).min(0).sum())


def build_tree(points: np.ndarray, indices: np.ndarray) -> CountTree:
    """Bulk-load a tree from the points at ``indices``, which must not be empty."""
    order = _compute_leaf_order(points, indices)
    levels = [(points[order], points[order])]
    while len(levels[0][0]) > 1:
        lower, upper = levels[0]
        starts = np.arange(0, len(lower), FANOUT)
        levels.insert(
            0, (np.minimum.reduceat(lower, starts), np.maximum.reduceat(upper, starts))
        )
    return CountTree(order, levels)


def search_tree(
    tree: CountTree, points: np.ndarray, probes: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield the (probe index, candidate index) pairs whose similarity upper bound meets the threshold."""
    for start in range(0, len(probes), PROBES_PER_BATCH):
        active_probes = probes[start : start + PROBES_PER_BATCH]
        nodes = np.zeros(len(active_probes), np.intp)
        for lower, upper in tree.levels:
            children = FANOUT * nodes[:, None] + np.arange(FANOUT)
            exists = children < len(lower)
            active_probes = np.repeat(active_probes, exists.sum(1))
            nodes = children[exists]
            overlap = np.minimum(points[active_probes], upper[nodes]).sum(1)
            union = np.maximum(points[active_probes], lower[nodes]).sum(1)
            is_candidate = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            active_probes = active_probes[is_candidate]
            nodes = nodes[is_candidate]
        yield from zip(active_probes.tolist(), tree.order[nodes].tolist())


def _compute_leaf_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively bisect the points along their widest dimension, splitting only at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    ordered = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = subtree_size * max(len(indices) // (2 * subtree_size), 1)
    return np.concatenate(
        [
            _compute_leaf_order(points, ordered[:split]),
            _compute_leaf_order(points, ordered[split:]),
        ]
    )
