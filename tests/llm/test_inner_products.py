"""Test the pruned top-k inner product search against brute force."""

import numpy as np
import pytest

from leaguetally.llm import pruned_search
from leaguetally.llm.inner_products import quantised, top_inner_products
from leaguetally.llm.pruned_search import HIGHEST, LOWEST, prepare_vectors, search
from tests.helpers import assert_same_rows, evaluate
from tests.llm.made_up import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        products = (
            (sum(x * y for x, y in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, HIGHEST), LOWEST), vec_id) for score, vec_id in products
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("band_items, block_queries", [(4, 100), (90, 7)])
def test_matches_brute_force_with_duplicates_ties_and_invalid_rows(
    spark, plans, band_items, block_queries
):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (200, 6)) * rng.integers(0, 9, (200, 1))).tolist()
    vectors += [vectors[1]] * 100 + [[], [5], [1] * 9]
    items = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = [*items[::10], (900, [-1] * 12)]
    invalid_rows = [(901, None), (902, [1, None]), (None, [99])]
    queries_df, items_df = (
        with_conflicting_columns(
            spark.createDataFrame(rows * 2 + invalid_rows, VECTOR_SCHEMA)
        )
        for rows in (queries, items)
    )
    result_df = top_inner_products(queries_df, items_df, 5, band_items, block_queries)
    assert_same_rows(result_df, brute_force_top_k(queries, items, 5))


def test_handles_fewer_than_k_items_overflow_and_empty_input(spark):
    items = [(1, [2**40, 1]), (2, [2**40, -(2**62)]), (3, [-(2**40), 3]), (4, [1, 0])]
    vectors_df = spark.createDataFrame(items, VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(items, items, 20),
    )
    assert top_inner_products(
        vectors_df, spark.createDataFrame([], VECTOR_SCHEMA), 20
    ).isEmpty()


def test_pruning_skips_most_full_inner_products(monkeypatch):
    rng = np.random.default_rng(0)
    product_counts = []
    original_products = pruned_search._products
    vectors = (
        rng.normal(size=(20_000, 4)) @ rng.normal(size=(4, 32)) * 20
        + rng.normal(size=(20_000, 32))
    ).astype(int)
    items = prepare_vectors(
        np.arange(len(vectors)),
        vectors,
        np.linalg.svd(vectors.T @ vectors)[0],
        leading=4,
    )

    def products_spy(left, rows, *args, **kwargs):
        product_counts.append(len(rows))
        return original_products(left, rows, *args, **kwargs)

    monkeypatch.setattr(pruned_search, "_products", products_spy)
    assert (
        len(
            search(
                pruned_search.Vectors(*(column[:10] for column in items)),
                np.full(10, LOWEST),
                items,
                5,
            )
        )
        == 50
    )
    assert sum(product_counts) < 0.01 * 10 * len(vectors)


def test_quantisation_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.999],),
        ([],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
    ]
    assert evaluate(spark, quantised, rows, "embedding array<float>") == [
        [32, -1, 63],
        [],
        None,
        None,
        None,
        None,
    ]
