"""Exact top-k inner product search between two blocks of vectors, pruning most candidates by an upper bound.

Vectors are rotated onto the items' singular vectors, so the leading coordinates account for most of an inner
product. By Cauchy-Schwarz, the residual coordinates add at most the product of their norms. See Li et al.,
"FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
"""

from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
QUERIES_PER_BATCH = 256
MAX_ITEMS_PER_STEP = 1024
COMPONENTS_PER_GATHER = 1 << 17
# Bounds are floating point, so widen them by this fraction of the norms' product, well above the rounding error.
BOUND_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Integer vectors and their norms. ``reduced`` holds the leading rotated coordinates, then the residual norm."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    reduced: np.ndarray


def prepare_vectors(
    ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, leading: int
) -> Vectors:
    """Rotate and reduce vectors so that the reduced inner product is an upper bound on the exact one."""
    rotated = vectors.astype(np.float64) @ rotation
    reduced = np.column_stack(
        [rotated[:, :leading], np.linalg.norm(rotated[:, leading:], axis=1)]
    )
    return Vectors(ids, vectors, np.linalg.norm(rotated, axis=1), reduced)


def search(
    queries: Vectors, thresholds: np.ndarray, items: Vectors, k: int
) -> np.ndarray:
    """Return (query id, item id, score) for each query's top ``k`` other items that meet its score threshold."""
    norm_order = np.lexsort([items.ids, -items.norms])
    items = Vectors(*(column[norm_order] for column in items))
    batches = (
        slice(start, start + QUERIES_PER_BATCH)
        for start in range(0, len(thresholds), QUERIES_PER_BATCH)
    )
    return np.concatenate(
        [
            _scan_with_pruning(
                Vectors(*(column[batch] for column in queries)),
                thresholds[batch].copy(),
                items,
                k,
            )
            for batch in batches
        ]
    )


def _scan_with_pruning(
    queries: Vectors, thresholds: np.ndarray, items: Vectors, k: int
) -> np.ndarray:
    """Scan items in growing chunks, raising the thresholds until no remaining norm is large enough to meet them."""
    top_k, start = np.empty((0, 3), np.int64), 0
    while start < len(items.ids):
        end = start + min(max(start // 2, k + 1), MAX_ITEMS_PER_STEP)
        upper_bounds = queries.norms * items.norms[start]
        cutoffs = np.where(
            thresholds == LOWEST, -np.inf, thresholds - BOUND_TOLERANCE * upper_bounds
        )
        active = np.flatnonzero(upper_bounds >= cutoffs)
        if not len(active):
            break
        query_idx, item_idx = np.nonzero(
            queries.reduced[active] @ items.reduced[start:end].T
            >= cutoffs[active, None]
        )
        query_idx = active[query_idx]
        item_idx = start + item_idx
        scores = _products(
            queries.exact,
            query_idx,
            items.exact,
            item_idx,
            may_overflow=upper_bounds.max() > HIGHEST / 2,
        )
        eligible = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != items.ids[item_idx]
        )

        top_k = np.concatenate(
            [top_k, np.column_stack([query_idx, items.ids[item_idx], scores])[eligible]]
        )
        top_k = top_k[np.lexsort([top_k[:, 1], ~top_k[:, 2], top_k[:, 0]])]
        ranks = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
        thresholds[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 2]
        top_k, start = top_k[ranks < k], end
    return np.column_stack([queries.ids[top_k[:, 0]], top_k[:, 1:]])


def _products(
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    others: np.ndarray,
    may_overflow: bool,
):
    scores = np.empty(len(rows), np.int64)
    chunk_size = max(COMPONENTS_PER_GATHER // left.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        if may_overflow:
            scores[chunk] = (
                (left[rows[chunk]].astype(object) * right[others[chunk]])
                .sum(1)
                .clip(LOWEST, HIGHEST)
            )
        else:
            scores[chunk] = np.einsum(
                "ij,ij->i", left[rows[chunk]], right[others[chunk]]
            )
    return scores
