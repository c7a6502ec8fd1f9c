"""Frequent itemset mining for pairs and triples of picks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, when

from leaguetally.form import CHOICE_QUESTIONS, number_of
from leaguetally.operators.encoding import encode_answers
from leaguetally.operators.picks import get_choice_entries
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise

# An itemset is frequent if its support is at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_SUPPORT_DENOMINATOR = 5


def find_frequent_itemsets(entries: DataFrame) -> DataFrame:
    """Find frequent pairs and triples of picks in the output of `get_choice_entries`, with support and lift.

    Every item in a frequent itemset is itself frequent, and a question has at most
    `MIN_SUPPORT_DENOMINATOR` frequent picks, so at most 230 picks are collected to the driver for any
    input. Each task then counts all their combinations by matrix multiplication, and only those
    counts are shuffled.
    """
    total_entries = entries.count()
    grouped_picks = entries.mapInArrow(
        _count_picks, "choice bigint, answer string, holders bigint"
    ).groupBy("choice", "answer")
    frequent_picks = sorted(
        grouped_picks.agg(F.sum("holders").alias("holders"))
        .filter(col("holders") * MIN_SUPPORT_DENOMINATOR >= total_entries)
        .collect()
    )

    itemsets = (
        entries.mapInArrow(
            partial(_count_itemsets, frequent_picks),
            "first bigint, second bigint, third bigint, entries bigint",
        )
        .groupBy("first", "second", "third")
        .agg(F.sum("entries").alias("entries"))
        .filter(col("entries") * MIN_SUPPORT_DENOMINATOR >= total_entries)
    )

    item_labels = lit(
        [
            f"{number_of(CHOICE_QUESTIONS[pick.choice])}={pick.answer}"
            for pick in frequent_picks
        ]
    )
    item_supports = lit([pick.holders / total_entries for pick in frequent_picks]).cast(
        "array<double>"
    )
    third_index = when(col("third") > col("second"), col("third"))
    item_indices = [
        index.cast("int") for index in (col("first"), col("second"), third_index)
    ]
    support_1, support_2, support_3 = (
        get(item_supports, index) for index in item_indices
    )
    support = col("entries") / total_entries
    return itemsets.select(
        *(
            get(item_labels, index).cast("string").alias(f"item_{position}")
            for position, index in enumerate(item_indices, 1)
        ),
        "entries",
        support.alias("support"),
        (support / (support_1 * support_2 * coalesce(support_3, lit(1.0)))).alias(
            "lift"
        ),
    )


def _count_picks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, choices, answers = encode_answers(batch["answers"])
        yield pa.record_batch(
            [choices, answers, np.bincount(codes[codes >= 0])],
            names=["choice", "answer", "holders"],
        )


def _count_itemsets(
    picks: list[Row], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the entries containing picks ``first < second <= third``; pairs have ``second == third``."""
    num_picks = len(picks)
    counts = np.zeros((num_picks, num_picks, num_picks), dtype=np.int64)
    for batch in batches:
        codes, choices, answers = encode_answers(batch["answers"])
        code_by_option = {
            option: code
            for code, option in enumerate(zip(choices, answers.to_pylist()))
        }
        pick_codes = [
            code_by_option.get((pick.choice, pick.answer), len(code_by_option))
            for pick in picks
        ]
        has_pick = codes[:, [pick.choice for pick in picks]] == pick_codes
        for first in range(num_picks):
            submatrix = has_pick[has_pick[:, first], first + 1 :].astype(np.float64)
            counts[first, first + 1 :, first + 1 :] += np.triu(
                submatrix.T @ submatrix
            ).astype(np.int64)
    nonzero_indices = np.nonzero(counts)
    yield pa.record_batch(
        [*nonzero_indices, counts[nonzero_indices]],
        names=["first", "second", "third", "entries"],
    )


def frequent_pick_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pick combinations with at least 20% support across all entries, along with their lift."""
    return find_frequent_itemsets(
        materialise(
            get_choice_entries(read_submissions(spark, data_dir)).select("answers")
        )
    )
