"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from leaguetally.llm.count_tree import (
    vectors_to_points,
    build_tree,
    count_vector,
    search_tree,
)
from leaguetally.llm.jaccard import find_jaccard_components, find_jaccard_pairs
from leaguetally.operators import joins
from tests.helpers import assert_same_rows
from tests.llm.made_up import documents, apply_random_edits, generate_text


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(shingle_sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = itertools.combinations(
        sorted(
            doc_id
            for doc_id in shingle_sets
            if shingle_sets[doc_id] and doc_id is not None
        ),
        2,
    )
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 6_000)
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, _: apply_random_edits(rng, text, 1),
            initial=generate_text(rng, 70),
        )
    )
    number_sequences = [
        " ".join(map(str, range(length))) for length in (10, 11, 12, 14)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "Two words",
        "two\x0bWORDS ",
        "two words\xa0",
        "É",
        "é",
        "ha " * 9,
        "ha " * 5,
    ]
    all_texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(70)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(1, 30))}"
            for _ in range(40)
        ),
        *(
            apply_random_edits(rng, long_text, num_edits)
            for num_edits in (0, 60, 120, 400)
        ),
        *edit_chain,
        *number_sequences,
        *edge_cases,
    ]
    return {
        None: base_text,
        **dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts)),
    }


@pytest.mark.parametrize(
    "width, threshold, tile_size, broadcast_bytes",
    [(3, "0.9", 6, 2**26), (5, "0.8", 256, 0)],
)
def test_components_match_brute_force(
    spark, plans, texts, monkeypatch, width, threshold, tile_size, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, Fraction(threshold)):
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: min_id if label == max_id else label
            for doc_id, label in component_ids.items()
        }

    rows = list(texts.items())
    result_df = find_jaccard_components(
        documents(spark, rows + rows[:5]), width, float(threshold), tile_size
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in texts
        ],
    )


def test_finds_all_similar_representative_pairs_across_tiles(spark, texts):
    shingle_sets = {
        doc_id: shingles(text, 3)
        for doc_id, text in texts.items()
        if doc_id is not None
    }
    representatives = {
        shingle_sets[doc_id]: doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
        if shingle_sets[doc_id]
    }
    members_df, pairs_df = find_jaccard_pairs(
        documents(spark, [(doc_id, texts[doc_id]) for doc_id in shingle_sets]),
        3,
        0.8,
        16,
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(doc_shingles), representatives.get(doc_shingles, doc_id))
            for doc_id, doc_shingles in shingle_sets.items()
        ],
    )
    assert_same_rows(
        pairs_df,
        brute_force_similar_pairs(
            {doc_id: doc_shingles for doc_shingles, doc_id in representatives.items()},
            Fraction("0.8"),
        ),
    )


def test_tree_search_matches_brute_force_bound_and_is_selective():
    rng = np.random.default_rng(0)
    token_sets = [
        rng.integers(0, 2**60, rng.integers(50, 70)).astype(np.uint64)
        for _ in range(300)
    ]
    token_sets += [tokens[3:] for tokens in token_sets[:50]]
    points = vectors_to_points(list(map(count_vector, token_sets)))
    indices = np.arange(len(token_sets))
    candidates = set(
        search_tree(build_tree(points, indices), points, indices, Fraction("0.8"))
    )
    within_bound = 5 * np.minimum(points, points[:, None]).sum(2) >= 4 * np.maximum(
        points, points[:, None]
    ).sum(2)
    assert candidates == set(zip(*np.nonzero(within_bound)))
    assert len(candidates) == 350 + 2 * 50


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert find_jaccard_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(documents(spark, []), threshold=0)
