"""Approximate nearest-neighbour search for the entry in the same league with the most similar picks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    char,
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from leaguetally.form import CHOICE_QUESTIONS
from leaguetally.operators.encoding import encode_answers
from leaguetally.operators.joins import lookup_join, task_count
from leaguetally.operators.packing import pack_answers, unpack_answers
from leaguetally.operators.picks import get_choice_entries
from leaguetally.operators.ranking import first_per_group, with_row_number
from leaguetally.sources.hosted import read_submissions
from leaguetally.storage.scratch import materialise

ENTRIES_PER_BLOCK = 2_048
ENTRIES_PER_TASK = 50_000

# Each answer that must match for two rivals to share a block halves the candidates, and about 80% of their answers
# match. The probability of sharing a block in one ordering therefore decays with this power of the block count.
ORDERING_GROWTH = 0.3
MEETINGS = 3


def find_nearest_rivals(
    entries: DataFrame, entries_per_block: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Find the ``rival_id`` and exact number of ``agreeing`` picks for each entry from `get_choice_entries`.

    Entries are compared within bounded-size blocks, so results are exact for single-block leagues. Larger
    leagues are sorted by all answers under several random permutations of the questions, and each ordering
    is split into blocks. The number of orderings scales with league size, so close rivals are expected to
    share `MEETINGS` blocks in a league of any size.
    """
    large_league_sizes = materialise(
        entries.groupBy("league_id").count().filter(col("count") > entries_per_block)
    )
    packed = pack_answers(entries)
    with_league_size = lookup_join(
        packed, large_league_sizes, ["league_id"], ["submission_id"], "left"
    )
    blocked_entries = with_league_size.filter(col("count").isNull()).select(
        *packed.columns, lit(0).cast("bigint").alias("block")
    )
    if not large_league_sizes.isEmpty():
        block_assignments = _assign_sorted_blocks(
            entries, large_league_sizes, entries_per_block
        )
        large_league_entries = with_league_size.filter(col("count").isNotNull()).drop(
            "count"
        )
        blocked_entries = blocked_entries.unionByName(
            block_assignments.join(large_league_entries.hint("merge"), "submission_id")
        )

    schema = "submission_id bigint, league_id bigint, rival_id bigint, agreeing int"
    num_partitions = max(task_count(entries), entries.count() // ENTRIES_PER_TASK)
    repartitioned = unpack_answers(
        blocked_entries.repartition(num_partitions, "league_id", "block")
    )
    candidates = repartitioned.groupBy("league_id", "block").applyInArrow(
        _find_nearest_in_block, schema
    )
    non_self_matches = candidates.filter(col("rival_id") != col("submission_id"))
    return first_per_group(
        non_self_matches, ["submission_id"], desc("agreeing"), "rival_id"
    )


def approx_nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest rival for each submission in leagues with at least two submissions."""
    return find_nearest_rivals(
        materialise(get_choice_entries(read_submissions(spark, data_dir)))
    )


def _generate_orderings(league_sizes: DataFrame, entries_per_block: int) -> DataFrame:
    """Return one row per large league and ordering, with the number of ``blocks`` and the permuted ``questions``."""

    def with_sort_key(choice: Column) -> Column:
        return struct(xxhash64("ordering", choice), choice.alias("choice"))

    num_blocks = ceil(col("count") / entries_per_block)
    ordering = explode(sequence(lit(1), ceil(MEETINGS * num_blocks**ORDERING_GROWTH)))
    questions = sort_array(
        transform(lit(list(range(len(CHOICE_QUESTIONS)))), with_sort_key)
    )["choice"]
    return league_sizes.withColumns(
        {"blocks": num_blocks, "ordering": ordering}
    ).withColumn("questions", questions)


def _assign_sorted_blocks(
    entries: DataFrame, league_sizes: DataFrame, entries_per_block: int
) -> DataFrame:
    """Assign each entry to one ``block`` per ordering. Blocks are evenly sized within a league."""

    def hash_answer_to_char(choice: Column) -> Column:
        return char(pmod(F.hash("ordering", get("answers", choice)), lit(127)) + 1)

    replicated = lookup_join(
        entries,
        _generate_orderings(league_sizes, entries_per_block),
        ["league_id"],
        ["submission_id"],
    )
    sort_keys = replicated.withColumn(
        "key", array_join(transform("questions", hash_answer_to_char), "")
    ).drop("answers", "questions")
    ranked = with_row_number(
        materialise(sort_keys),
        ["league_id", "ordering"],
        ["key", "submission_id"],
        "place",
    )
    block_id = col("ordering") * col("blocks") + floor(
        (col("place") - 1) / col("count") * col("blocks")
    )
    return ranked.select("submission_id", block_id.alias("block"))


def _find_nearest_in_block(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("submission_id")
    codes = encode_answers(entries["answers"].combine_chunks()).codes
    entry_idx = np.nonzero(codes >= 0)[0]
    option_codes = codes[codes >= 0]
    is_shared = np.bincount(option_codes)[option_codes] > 1
    shared_options, column_idx = np.unique(option_codes[is_shared], return_inverse=True)
    pick_matrix = np.zeros((len(entries), len(shared_options)), np.float32)
    pick_matrix[entry_idx[is_shared], column_idx] = 1
    match_counts = pick_matrix @ pick_matrix.T
    np.fill_diagonal(match_counts, -1)
    return (
        entries.select(["submission_id", "league_id"])
        .append_column(
            "rival_id", entries["submission_id"].take(match_counts.argmax(axis=1))
        )
        .append_column("agreeing", pa.array(match_counts.max(axis=1).astype(np.int32)))
    )
