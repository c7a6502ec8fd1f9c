"""Compute team totals and ranks.

A team is identified by league, team name and pay type, compared null-safely. Duplicate entries and duplicate
key lines are summed. Each week's score is a full restatement, so scores are never summed across weeks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    expr,
    get,
    getbit,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    size,
    when,
)

from leaguetally.form import (
    LEAGUE_WEEK,
    SEASON_WEEKS,
    TEAM,
    TEAM_WEEK,
    TWO_STATEMENTS,
    SplitRule,
)
from leaguetally.functions.matching import (
    normalise_for_matching,
    is_correct,
    is_match,
    points_earned,
    rounded,
)
from leaguetally.operators.grading import (
    grade_entries,
    build_grading_sheet,
    get_slot_answer,
    with_accepted_text,
    with_answer_slots,
)
from leaguetally.operators.joins import (
    SHARD,
    salted_join,
    capped_task_count,
    with_team_shard,
)
from leaguetally.operators.keys import merge_equivalent_lines
from leaguetally.operators.packing import deal_entries
from leaguetally.operators.ranking import with_rank
from leaguetally.operators.reshape import entry_columns

STANDINGS_SCHEMA = (
    "league_id bigint, week int, team string, pay_type string, rank int, score double"
)

WEEKS_PER_PIVOT = len(SEASON_WEEKS)
TEAM_PIVOT_KEY = [*TEAM, "first_week"]
LEAGUE_SHARD = ["league_id", SHARD]


def sum_detail_scores(detail: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum detail rows into each team's weekly ``score``, which is null if none of its answers has a score."""
    return detail.groupBy(*TEAM_WEEK, *extra_group_cols).agg(
        rounded(F.sum("score")).alias("score")
    )


def compute_week_totals(
    entries: DataFrame, answer_key: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Compute each hosted team's ``score`` from an answer key that has one week per league."""
    return sum_detail_scores(
        grade_entries(entries, build_grading_sheet(merge_equivalent_lines(answer_key))),
        *extra_group_cols,
    )


def compute_team_totals(
    entries: DataFrame,
    answer_key: DataFrame,
    rule: SplitRule = TWO_STATEMENTS,
    by_league: bool = False,
) -> DataFrame:
    """Compute each team's ``score`` for every week in the key. Faster than `sum_detail_scores` for multiple weeks.

    Detail rows are never built. A season's keys are pivoted to one row per question, so each
    answer is extracted and normalised once for all weeks, and each team is shuffled as one row.
    With ``by_league``, that shuffle partitions by league and an added ``shard``, and the tasks are smaller.
    """
    answer = col("given")
    multiple_answers = col("multiple_answers")
    pivoted_key = with_answer_slots(_pivot_key_by_week(answer_key), rule)
    partitioner = (
        partial(deal_entries, min_tasks=capped_task_count(entries))
        if by_league
        else deal_entries
    )
    joined = salted_join(
        entries,
        pivoted_key,
        ["league_id"],
        entry_columns(entries),
        deal=partitioner,
        keep_shard=by_league,
    )
    joined = joined.withColumns(
        {
            "given": normalise_for_matching(get_slot_answer(rule), multiple_answers),
            "on_form": col("position") < size("answers"),
        }
    )
    weekly_sums = []
    for offset in range(WEEKS_PER_PIVOT):
        matched = col("on_form") & is_match(
            answer, col(f"accepted_{offset}"), multiple_answers
        )
        weekly_sums.append(F.sum(when(matched, col(f"worth_{offset}"))))
    totals = joined.groupBy(
        [*TEAM_PIVOT_KEY, SHARD] if by_league else TEAM_PIVOT_KEY
    ).agg(
        expr("bit_or(keyed) FILTER (WHERE size(answers) > 0)").alias("keyed"),
        expr(
            "bit_or(if(given IS NULL, scores_blanks, scores_answers)) FILTER (WHERE on_form)"
        ).alias("scored"),
        array(*weekly_sums).alias("earned"),
    )
    if by_league:
        totals = _sum_by_league_shard(totals, entries)
    team_cols = [name for name in ("team", "pay_type", SHARD) if name in totals.columns]
    week = (col("first_week") + col("column")).cast("int")
    score = when(
        getbit("scored", "column") == 1, coalesce(rounded(col("points")), lit(0.0))
    )
    return (
        totals.select("*", posexplode_outer("earned").alias("column", "points"))
        .filter(getbit("keyed", "column") == 1)
        .select("league_id", week.alias("week"), *team_cols, score.alias("score"))
    )


def rank_teams(totals: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rank totals within each league and week, regardless of pay type. Null scores tie for last."""
    extra_cols = [name for name in totals.columns if name not in (*TEAM_WEEK, "score")]
    return with_rank(totals, LEAGUE_WEEK, "score", placed_by=partition_cols).select(
        *TEAM_WEEK, "rank", "score", *extra_cols
    )


def rank_entries(
    entries: DataFrame,
    answer_key: DataFrame,
    rule: SplitRule = TWO_STATEMENTS,
    by_league: bool = False,
) -> DataFrame:
    """Compute the standings for every league and week in ``answer_key``.

    ``by_league`` ranks teams in the same task that aggregates them and keeps each team's weekly rows adjacent.
    It is intended for callers that execute the plan themselves with `BUCKETED_JOIN_SETTINGS`.
    """
    totals = compute_team_totals(entries, answer_key, rule, by_league)
    return (
        rank_teams(totals, LEAGUE_SHARD).drop(SHARD)
        if by_league
        else rank_teams(totals)
    )


def _sum_by_league_shard(partial_sums: DataFrame, entries: DataFrame) -> DataFrame:
    """Combine each team's partial sums from all grading tasks, partitioning by league and team ``shard``."""
    masks = (bit_or(name).alias(name) for name in ("keyed", "scored"))
    weekly_sums = array(
        *(F.sum(get("earned", offset)) for offset in range(WEEKS_PER_PIVOT))
    )
    sharded = with_team_shard(partial_sums, entries).repartition(
        capped_task_count(partial_sums), *LEAGUE_SHARD
    )
    return sharded.groupBy(*TEAM_PIVOT_KEY, SHARD).agg(
        *masks, weekly_sums.alias("earned")
    )


def _pivot_key_by_week(answer_key: DataFrame) -> DataFrame:
    """Pivot key lines into ``accepted_N`` and ``worth_N`` columns, where N is the offset from ``first_week``.

    Lines that accept the same text are merged by summing their points, and each conflicting line for a
    question and week produces an extra row. Three bitmasks hold one bit per week: ``keyed`` if the week
    has a line, ``scores_answers`` if that line gives an answer a score (including 0), and ``scores_blanks``
    if it gives a null answer a score.
    """
    accepted = col("accepted")

    def score_answer(answer: Column) -> Column:
        return points_earned(
            is_correct(answer, accepted, col("included"), col("multiple_answers")),
            col("points"),
        )

    offset = pmod(col("week").cast("bigint") - 1, lit(WEEKS_PER_PIVOT))
    group_cols = ["league_id", "first_week", "question_number", "multiple_answers"]
    lines = (
        with_accepted_text(answer_key)
        .withColumns({"first_week": col("week") - offset, "column": offset.cast("int")})
        .groupBy(*group_cols, "column", "accepted")
        .agg(
            F.sum(score_answer(accepted)).alias("worth"),
            F.sum(score_answer(lit(None).cast("string"))).alias("if_blank"),
        )
        .repartition(*group_cols)
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy(*group_cols, "column").orderBy(accepted)
            ),
        )
    )
    masks = {
        "keyed": "`column`",
        "scores_answers": "worth",
        "scores_blanks": "if_blank",
    }
    agg_exprs = [
        f"bit_or(if({value} IS NULL, 0, shiftleft(1, `column`))) AS {name}"
        for name, value in masks.items()
    ]
    agg_exprs += [
        f"max({field}) FILTER (WHERE `column` = {offset}) AS {field}_{offset}"
        for offset in range(WEEKS_PER_PIVOT)
        for field in ("accepted", "worth")
    ]
    return lines.groupBy(*group_cols, "copy").agg(*map(expr, agg_exprs)).drop("copy")
