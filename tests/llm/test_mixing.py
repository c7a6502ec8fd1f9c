"""Test source mixing against hand-computed targets, and budget fitting against a brute-force subset sum."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leaguetally.llm.knapsack import fit_budget
from leaguetally.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from leaguetally.llm.queries import source_mix
from tests.helpers import assert_same_rows
from tests.llm.made_up import documents


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from sources of 100, 1000, 300, 0 and 600 words, with cyclic weights 3, 1, 2, 3 and 1."""
    rng = random.Random(0)
    rows = [
        (None, None, None, "Z"),
        (-1, " \n", None, "é"),
        *[(-2, "a\xa0b c\x0bd", None, "a")] * 2,
    ]
    for source, num_words in {"Z": 100, "a": 994, "b": 300, None: 600}.items():
        boundaries = [
            0,
            *sorted(rng.sample(range(1, num_words), num_words // 10)),
            num_words,
        ]
        for start, end in itertools.pairwise(boundaries):
            rows.append((len(rows), "word " * (end - start), None, source))
    return documents(spark, rows)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 9_000), st.integers(1, 5), max_size=5),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(histogram, budget_share):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    budget = int(budget_share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    subset_sums = map(
        sum,
        itertools.product(
            *(
                range(0, length * count + 1, length)
                for length, count in histogram.items()
            )
        ),
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ lengths - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(7, 3_000)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = fit_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_redistributes_excess_from_capped_sources_and_meets_targets(
    spark, plans, docs, tmp_path
):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mix = source_mix(spark, str(tmp_path)).toPandas().fillna({"source": "none"})
    source_totals = mix.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    expected = [
        ("Z", 100, 200, 200),
        ("a", 1000, 1100, 1100),
        ("b", 300, 600, 600),
        ("none", 600, 1100, 1100),
    ]
    assert_same_rows(source_totals.itertuples(), [*expected, ("é", 0, 0, 0)])
    assert len(mix) == docs.count() and mix.copies.between(0, 2).all()


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, uncoalesced):
    weights_df = spark.createDataFrame(
        [("a", 2), (None, 1), ("absent", 5)], "source string, weight int"
    )
    baseline, repartitioned, reseeded = (
        plan_mix(df, weights_df, 0.45, seed=seed)
        .select("doc_id", "source", "size", "copies")
        .collect()
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert_same_rows(baseline, repartitioned)
    assert set(baseline) != set(reseeded)
    for plan in (baseline, reseeded):
        word_counts = {
            source: sum(row.size * row.copies for row in plan if row.source == source)
            for source in ("a", None, "b")
        }
        assert word_counts == {"a": 600, None: 300, "b": 0}


def test_mix_upsamples_full_rows_and_handles_empty_input(spark, docs):
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs), budget_share=9)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert_same_rows(
        mixed_df.drop("epoch"), [row for row in docs.collect() if row.source != "é"] * 2
    )
    assert mix_documents(
        documents(spark, []), assign_cyclic_weights(documents(spark, []))
    ).isEmpty()
