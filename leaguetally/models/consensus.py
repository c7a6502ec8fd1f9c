"""Weighted consensus on every outcome per league, down-weighting entrants who often disagree with it.

An answer's belief is its voters' share of the total weight on the question, and an entrant's weight is the
mean belief of their votes. The two are updated alternately, starting from uniform weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from leaguetally.form import CHOICE_QUESTIONS, number_of
from leaguetally.operators.encoding import encode_answers
from leaguetally.operators.joins import (
    split_into_blocks,
    join_group_summary,
    repartition_across_cores,
)
from leaguetally.operators.picks import get_choice_entries, count_league_submissions
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise

PASSES = 10
ENTRIES_PER_BLOCK = 50_000

BLOCK_KEY = ["league_id", "block"]
OPTION_KEY = ["league_id", "choice", "answer"]
BLOCK_SCHEMA = (
    "league_id bigint, block int, blocks int, codes binary, "
    "options array<struct<choice bigint, answer string, votes bigint, mass double>>"
)


def compute_consensus(
    entries: DataFrame,
    league_sizes: DataFrame,
    passes: int = PASSES,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Compute the ``votes`` and final ``belief`` of every answer in the output of `get_choice_entries`.

    Entries are packed into bounded-size blocks. Single-block leagues run all passes locally.
    Larger leagues aggregate each option's total weight across blocks after every pass.
    """
    blocked_entries = split_into_blocks(
        entries, league_sizes, "league_id", ["submission_id"], entries_per_block
    )
    blocks = materialise(
        blocked_entries.groupBy(*BLOCK_KEY).applyInArrow(
            lambda block: _pack_block(block, passes), BLOCK_SCHEMA
        )
    )
    large_league_blocks = blocks.filter(col("blocks") > 1)
    options = _explode_options(large_league_blocks)
    if not large_league_blocks.isEmpty():
        large_league_blocks = materialise(large_league_blocks)
        for _ in range(passes - 1):
            options = materialise(_run_next_pass(large_league_blocks, options))
    final_beliefs = _compute_beliefs(
        options.union(_explode_options(blocks.filter(col("blocks") == 1)))
    )
    question_number = get(
        lit([number_of(position) for position in CHOICE_QUESTIONS]),
        col("choice").cast("int"),
    )
    return final_beliefs.select(
        "league_id",
        question_number.alias("question_number"),
        "answer",
        "votes",
        "belief",
    )


def weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's consensus with ten reweighting passes. No answer key is required."""
    submissions = read_submissions(spark, data_dir)
    return compute_consensus(
        get_choice_entries(submissions), count_league_submissions(submissions)
    )


def _explode_options(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    exploded = blocks.select(
        *BLOCK_KEY, *extra_cols, posexplode("options").alias("code", "option")
    )
    return exploded.select(*BLOCK_KEY, *extra_cols, "code", "option.*")


def _compute_beliefs(options: DataFrame) -> DataFrame:
    option_totals = options.groupBy(*OPTION_KEY).agg(
        F.sum("votes").alias("votes"), F.sum("mass").alias("mass")
    )
    question_totals = options.groupBy("league_id", "choice").agg(
        F.sum("mass").alias("total")
    )
    belief = (col("mass") / col("total")).alias("belief")
    return join_group_summary(
        option_totals, question_totals, ["league_id", "choice"]
    ).select(*OPTION_KEY, "votes", belief)


def _run_next_pass(blocks: DataFrame, options: DataFrame) -> DataFrame:
    sorted_beliefs = sort_array(collect_list(struct("code", "belief")))["belief"]
    beliefs = (
        options.join(_compute_beliefs(options), OPTION_KEY, "left")
        .groupBy(*BLOCK_KEY)
        .agg(sorted_beliefs.alias("beliefs"))
    )
    masses = arrow_udf(_reweight_blocks, "array<double>")("codes", "beliefs")
    reweighted = _explode_options(
        repartition_across_cores(
            blocks.join(beliefs, BLOCK_KEY, "left"), *BLOCK_KEY
        ).withColumn("masses", masses),
        "masses",
    )
    return reweighted.withColumn("mass", get("masses", col("code"))).drop("masses")


def _reweight_votes(codes: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
    """Return each option's mass: the total weight of its voters in this block, given ``beliefs``."""
    has_vote = codes >= 0
    vote_counts = has_vote.sum(axis=1)
    weights = np.append(beliefs, 0.0)[codes].sum(axis=1) / np.maximum(vote_counts, 1)
    return np.bincount(codes[has_vote], np.repeat(weights, vote_counts), len(beliefs))


def _reweight_blocks(codes: pa.Array, beliefs: pa.Array) -> pa.Array:
    matrices = (
        np.frombuffer(block.as_buffer(), np.int32).reshape(-1, len(CHOICE_QUESTIONS))
        for block in codes
    )
    masses = [
        _reweight_votes(matrix, np.array(block_beliefs.as_py() or []))
        for matrix, block_beliefs in zip(matrices, beliefs)
    ]
    return pa.array(masses, pa.list_(pa.float64()))


def _pack_block(entries: pa.Table, passes: int) -> pa.Table:
    codes, choices, answers = encode_answers(entries["answers"].combine_chunks())
    mass = vote_counts = np.bincount(codes[codes >= 0], minlength=len(choices))
    is_single_block = entries["blocks"][0].as_py() == 1
    for _ in range(passes - 1 if is_single_block else 0):
        mass = _reweight_votes(codes, mass / np.bincount(choices, mass)[choices])
    options = pa.StructArray.from_arrays(
        [choices, answers, vote_counts, mass.astype(float)],
        ["choice", "answer", "votes", "mass"],
    )
    return (
        entries.select([*BLOCK_KEY, "blocks"])
        .slice(0, 1)
        .append_column(
            "codes",
            pa.array(
                [None if is_single_block else codes.astype(np.int32).tobytes()],
                pa.binary(),
            ),
        )
        .append_column("options", pa.ListArray.from_arrays([0, len(options)], options))
    )
