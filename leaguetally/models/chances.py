"""Monte Carlo estimate of each team's probability of winning its league, given the standings and open questions.

Included questions are treated as final. For each open question, answers are sampled from all the league's
picks, independently of other questions. The number of draws is the average number of answers accepted by
the keys that already include the question. A team's win probability is its share of wins over a fixed set
of scenarios, with ties split equally. Teams with similar picks therefore have correlated results, a team
that cannot catch the leader gets 0, and probabilities sum to 1 per league. The expected score is exact.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    first,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leaguetally.form import (
    FREE_TEXT_QUESTIONS,
    LEAGUE_QUESTION,
    LEAGUE_WEEK,
    QUESTIONS,
    TEAM,
    TEAM_WEEK,
    number_of,
)
from leaguetally.functions.matching import accepted_items, rounded
from leaguetally.functions.text import plain
from leaguetally.operators.joins import (
    split_into_blocks,
    join_group_summary,
    join_null_safe,
    lookup_join,
    repartition_across_cores,
    with_likely_match,
)
from leaguetally.operators.keys import find_open_questions
from leaguetally.operators.picks import count_picks, find_multi_entry_teams
from leaguetally.operators.ranking import first_per_group, with_row_number
from leaguetally.operators.reshape import answer_in, answer_parts
from leaguetally.operators.standings import compute_team_totals
from leaguetally.sources.hosted import read_catalog, read_entries, read_keys
from leaguetally.storage.scratch import materialise

SCENARIOS = 1_000
TEAMS_PER_BLOCK = 2_500
SCORE_GRID = 2**20
COMMON_PICK_SHARE = 0.01

BLOCK_KEY = ["league_id", "block"]
LEADS_SCHEMA = (
    "league_id bigint, week int, scenario bigint, lead double, sharers bigint"
)
CHANCES_SCHEMA = "league_id bigint, week int, team string, pay_type string, score double, expected_score double, win_chance double"


def simulate_win_chances(
    entries: DataFrame,
    keys: DataFrame,
    catalog: DataFrame,
    scenarios: int = SCENARIOS,
    teams_per_block: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Return each team's ``score``, final ``expected_score`` and ``win_chance`` for every week with an answer key.

    Teams are scored in bounded-size blocks that all use the same scenarios. For multi-block leagues,
    a first pass finds each scenario's top score and the number of teams tied at that score.
    """
    odds = materialise(_compute_pick_odds(entries, scenarios))
    questions = materialise(_get_open_questions_with_draws(keys, catalog))
    sampled_odds = odds.filter(col("tickets") > 0)
    entry_picks = _extract_entry_picks(entries)
    weeks = _collect_open_outcomes(keys, questions, sampled_odds)
    scores = materialise(_scores_by_week(entries, keys))
    league_sizes = materialise(entries.groupBy("league_id").count())
    partial_rows = scores
    for partial_df in (
        _merge_team_picks(entry_picks, sampled_odds),
        materialise(_estimate_unsampled_gains(entry_picks, odds, questions)),
    ):
        partial_rows = partial_rows.unionByName(partial_df, allowMissingColumns=True)
    blocked_scores, partial_rows = (
        split_into_blocks(df, league_sizes, "league_id", TEAM, teams_per_block)
        for df in (scores, partial_rows)
    )
    teams = _merge_team_parts(partial_rows)
    block_weeks = materialise(
        blocked_scores.select(*BLOCK_KEY, "blocks")
        .distinct()
        .join(weeks.hint("merge"), "league_id")
    )

    multi_block_inputs = (df.filter(col("blocks") > 1) for df in (teams, block_weeks))
    leads = _aggregate_league_leads(
        _apply_by_block(
            *multi_block_inputs, partial(_leads_in_block, scenarios), LEADS_SCHEMA
        )
    )
    weeks_with_leads = block_weeks.join(leads, LEAGUE_WEEK, "left")
    chances = _apply_by_block(
        teams, weeks_with_leads, partial(_chances_in_block, scenarios), CHANCES_SCHEMA
    )
    return chances.withColumn("expected_score", rounded(col("expected_score")))


def win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every hosted team's probability of winning its league, as of each week."""
    return simulate_win_chances(
        read_entries(spark, data_dir),
        read_keys(spark, data_dir),
        read_catalog(spark, data_dir),
    )


def _merge_team_parts(partial_rows: DataFrame) -> DataFrame:
    """Merge partial rows into one row per scored team, partitioning by block so they are shuffled only once."""
    first_non_null = (
        first(name, ignorenulls=True).alias(name)
        for name in ("scores", "picks", "times", "long_shots")
    )
    teams = (
        repartition_across_cores(partial_rows, *BLOCK_KEY)
        .groupBy(*BLOCK_KEY, "blocks", "team", "pay_type")
        .agg(*first_non_null)
    )
    return teams.filter(col("scores").isNotNull())


def _apply_by_block(
    teams: DataFrame, weeks: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        df.toDF(*df.columns).groupBy(*BLOCK_KEY)
        for df in (teams, repartition_across_cores(weeks, *BLOCK_KEY))
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _compute_pick_odds(entries: DataFrame, scenarios: int) -> DataFrame:
    """Compute each pick's ``share`` of its question and its range of sampling slots (``tickets``).

    Uses systematic sampling: each question has one slot per scenario, spaced evenly over all its picks.
    A pick too rare for a full slot gets zero or one, so rare picks are represented proportionally overall.
    """
    pick_counts = materialise(
        count_picks(entries)
        .dropna()
        .withColumn("outcome", xxhash64("question_number", "pick"))
    )
    pick_offsets = with_row_number(
        pick_counts.drop("pick"),
        LEAGUE_QUESTION,
        ["outcome"],
        "first",
        size=col("picks"),
    )
    totals = pick_counts.groupBy(*LEAGUE_QUESTION).agg(F.sum("picks").alias("total"))
    start_slot, end_slot = (
        ceil((col("first") - 1 + offset) / col("total") * scenarios - 0.5)
        for offset in (0, col("picks"))
    )
    return join_null_safe(pick_offsets, totals, LEAGUE_QUESTION, "left").select(
        *LEAGUE_QUESTION,
        "outcome",
        (col("picks") / col("total")).alias("share"),
        start_slot.alias("first_ticket"),
        (end_slot - start_slot).alias("tickets"),
    )


def _get_open_questions_with_draws(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``draws`` to `find_open_questions`: the mean number of accepted answers in that week's other keys."""
    accepted_count = size(
        accepted_items(col("correct_answer"), col("multiple_answers"))
    )
    avg_draws = (
        keys.filter("included")
        .groupBy("week", "question_number")
        .agg(F.round(avg(accepted_count)).alias("draws"))
    )
    questions = join_group_summary(
        find_open_questions(keys, catalog), avg_draws, ["week", "question_number"]
    )
    return questions.withColumn("draws", coalesce(col("draws").cast("int"), lit(1)))


def _expected_gain() -> Column:
    return col("worth") * (1 - (1 - col("share")) ** col("draws"))


def _collect_open_outcomes(
    keys: DataFrame, questions: DataFrame, sampled_odds: DataFrame
) -> DataFrame:
    """Collect the sampled ``outcomes`` of open questions into one row per league and week with an answer key."""
    outcome = struct(
        "outcome", "position", "worth", "draws", "first_ticket", "tickets", "gain"
    )
    outcome_gains = sampled_odds.join(questions, LEAGUE_QUESTION).withColumn(
        "gain", _expected_gain()
    )
    weekly_outcomes = outcome_gains.groupBy(*LEAGUE_WEEK).agg(
        collect_list(outcome).alias("outcomes")
    )
    weeks = (
        keys.select(*LEAGUE_WEEK).distinct().join(weekly_outcomes, LEAGUE_WEEK, "left")
    )
    return weeks.withColumn("outcomes", coalesce("outcomes", array()))


def _estimate_unsampled_gains(
    entry_picks: DataFrame, odds: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each team's expected gain from picks not sampled in any scenario, as a map keyed by week."""
    unsampled_odds = odds.filter(col("tickets") == 0).join(questions, LEAGUE_QUESTION)
    join_keys = ["league_id", "outcome"]
    gains = materialise(
        unsampled_odds.select(*LEAGUE_WEEK, "outcome", _expected_gain().alias("gain"))
    )
    picks = with_likely_match(
        entry_picks.select(*TEAM, explode("picks").alias("outcome")),
        gains,
        join_keys,
        "rare",
    )
    weekly_gains = (
        lookup_join(picks.filter("rare"), gains, join_keys, TEAM)
        .groupBy(*TEAM_WEEK)
        .agg(F.sum("gain").alias("gain"))
    )
    return weekly_gains.groupBy(*TEAM).agg(
        map_from_entries(collect_list(struct("week", "gain"))).alias("long_shots")
    )


def _scores_by_week(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per team with its ``scores`` sorted by week and nulls filled with 0."""
    sorted_scores = sort_array(collect_list(struct("week", "score")))["score"]
    return (
        compute_team_totals(entries, keys)
        .fillna(0.0, ["score"])
        .groupBy(*TEAM)
        .agg(sorted_scores.alias("scores"))
    )


def _hash_picks() -> Column:
    """Hash an entry's picks to the outcome IDs used by `_compute_pick_odds`."""

    def hash_free_text(position: int) -> Column:
        raw_answer = col("answers")[position]
        number = lit(number_of(position))
        parts = transform(
            answer_parts(number), lambda part: answer_in(raw_answer, number, part)
        )
        return transform(parts, lambda answer: xxhash64(number, plain(answer)))

    raw_hash_exprs = (
        f"xxhash64('{number_of(p)}', answers[{p}])"
        for p in QUESTIONS
        if p not in FREE_TEXT_QUESTIONS
    )
    return concat(
        expr(f"array({', '.join(raw_hash_exprs)})"),
        *map(hash_free_text, FREE_TEXT_QUESTIONS),
    )


def _extract_entry_picks(entries: DataFrame) -> DataFrame:
    """Return each entry's hashed ``picks``. ``may_repeat`` is always set if its team has multiple entries."""
    flagged = with_likely_match(
        entries, find_multi_entry_teams(entries), TEAM, "may_repeat"
    )
    return materialise(
        flagged.select(*TEAM, "may_repeat", _hash_picks().alias("picks"))
    )


def _merge_team_picks(entry_picks: DataFrame, sampled_odds: DataFrame) -> DataFrame:
    """Return one row per team with its ``picks`` and, for multi-entry teams, their counts in ``times``.

    Only sampled outcomes are kept when merging multiple entries, which bounds the size of each team's row.
    """
    merged_picks = (
        entry_picks.filter("may_repeat")
        .select(*TEAM, explode("picks").alias("outcome"))
        .groupBy(*TEAM, "outcome")
        .count()
        .join(
            sampled_odds.select("league_id", "outcome", "share"),
            ["league_id", "outcome"],
            "left",
        )
        .groupBy(*TEAM)
        .agg(
            collect_list(when(col("share") > 0, struct("outcome", "count"))).alias(
                "held"
            )
        )
        .select(
            *TEAM, col("held.outcome").alias("picks"), col("held.count").alias("times")
        )
    )
    single_entry_picks = entry_picks.filter(~col("may_repeat")).drop("may_repeat")
    return single_entry_picks.unionByName(
        materialise(merged_picks), allowMissingColumns=True
    )


def _aggregate_league_leads(block_leads: DataFrame) -> DataFrame:
    tie_counts = block_leads.groupBy(*LEAGUE_WEEK, "scenario", "lead").agg(
        F.sum("sharers").alias("sharers")
    )
    top_scores = first_per_group(tie_counts, [*LEAGUE_WEEK, "scenario"], desc("lead"))
    return top_scores.groupBy(*LEAGUE_WEEK).agg(
        sort_array(collect_list(struct("scenario", "lead", "sharers"))).alias("leads")
    )


class _BlockSimulation(NamedTuple):
    """Results for one block and week. ``finals`` has a row per team in ``contenders`` and a column per scenario."""

    week: pa.StructScalar
    scores: np.ndarray
    expected: np.ndarray
    contenders: np.ndarray
    finals: np.ndarray


def _sample_outcomes(
    scenarios: int, outcomes: dict[str, np.ndarray], slot_cache: list[np.ndarray]
) -> np.ndarray:
    """Return an outcome-by-scenario mask of hits in any draw. ``slot_cache`` stores each draw's permuted slots."""
    hits = np.zeros((len(outcomes["draws"]), scenarios), bool)
    for draw in range(outcomes["draws"].max(initial=0)):
        if draw == len(slot_cache):
            ordered_slots = np.tile(
                np.arange(scenarios, dtype=np.int32), (len(QUESTIONS), 1)
            )
            slot_cache.append(
                np.random.default_rng(draw).permuted(ordered_slots, axis=1)
            )
        needs_draw = outcomes["draws"] > draw
        slot = slot_cache[draw][outcomes["position"][needs_draw]]
        start_slot = outcomes["first_ticket"][needs_draw, None]
        hits[needs_draw] |= (slot >= start_slot) & (
            slot < start_slot + outcomes["tickets"][needs_draw, None]
        )
    return hits


def _simulate_block(
    scenarios: int, teams: pa.Table, weeks: pa.Table
) -> Iterator[_BlockSimulation]:
    slot_cache: list[np.ndarray] = []
    picks = pc.list_flatten(teams["picks"])
    team_idx = pc.list_parent_indices(teams["picks"]).to_numpy()
    pick_counts = np.ones(len(picks))
    pick_counts[teams["times"].is_valid().to_numpy()[team_idx]] = pc.list_flatten(
        teams["times"]
    ).to_numpy()
    weekly_scores = (
        pc.list_flatten(teams["scores"]).to_numpy().reshape(len(teams), len(weeks)).T
    )

    for week, scores in zip(weeks.sort_by("week").to_struct_array(), weekly_scores):
        outcome_structs = week["outcomes"].values
        outcomes = {
            name: outcome_structs.field(name).to_numpy()
            for name in outcome_structs.type.names
        }
        points = outcomes["worth"].astype(float)
        gains = _sample_outcomes(scenarios, outcomes, slot_cache) * points[:, None]
        outcome_idx = (
            pc.index_in(picks, outcome_structs.field("outcome"))
            .fill_null(-1)
            .to_numpy()
        )
        pick_matrix = np.zeros((len(teams), len(outcome_structs)))
        np.add.at(
            pick_matrix,
            (team_idx[outcome_idx >= 0], outcome_idx[outcome_idx >= 0]),
            pick_counts[outcome_idx >= 0],
        )

        # Quantise to a power-of-two grid so that adding whole points is exact and tied final scores compare equal.
        quantised_scores = np.rint(scores * SCORE_GRID) / SCORE_GRID
        contenders = np.flatnonzero(
            quantised_scores + pick_matrix @ points >= quantised_scores.max()
        )
        final_scores = pick_matrix[contenders] @ gains
        final_scores += quantised_scores[contenders, None]
        yield _BlockSimulation(
            week,
            scores,
            scores + pick_matrix @ outcomes["gain"],
            contenders,
            final_scores,
        )


def _leads_in_block(scenarios: int, teams: pa.Table, weeks: pa.Table) -> pa.Table:
    tables = []
    for simulation in _simulate_block(scenarios, teams, weeks):
        top_scores = simulation.finals.max(axis=0)
        key_columns = {
            name: pa.repeat(simulation.week[name], scenarios) for name in LEAGUE_WEEK
        }
        tie_counts = np.count_nonzero(simulation.finals == top_scores, axis=0)
        tables.append(
            pa.table(
                {
                    **key_columns,
                    "scenario": np.arange(scenarios),
                    "lead": top_scores,
                    "sharers": tie_counts,
                }
            )
        )
    return pa.concat_tables(tables)


def _chances_in_block(scenarios: int, teams: pa.Table, weeks: pa.Table) -> pa.Table:
    tables = []
    for week, scores, expected_scores, contenders, final_scores in _simulate_block(
        scenarios, teams, weeks
    ):
        league_leads = week["leads"].values
        top_scores = (
            final_scores.max(axis=0)
            if league_leads is None
            else league_leads.field("lead").to_numpy()
        )
        winner_idx, scenario_idx = np.divmod(
            np.flatnonzero(final_scores == top_scores), scenarios
        )
        tie_counts = (
            np.bincount(scenario_idx)
            if league_leads is None
            else league_leads.field("sharers").to_numpy()
        )
        unsampled_gains = pc.map_lookup(
            teams["long_shots"], week["week"], "first"
        ).fill_null(0.0)
        result_columns = {
            "week": pa.repeat(week["week"], len(teams)),
            "score": scores,
            "expected_score": expected_scores + unsampled_gains.to_numpy(),
            "win_chance": np.bincount(
                contenders[winner_idx], 1 / tie_counts[scenario_idx], len(teams)
            )
            / scenarios,
        }
        tables.append(
            pa.table({**{name: teams[name] for name in TEAM}, **result_columns})
        )
    return pa.concat_tables(tables).select(
        [*TEAM_WEEK, "score", "expected_score", "win_chance"]
    )
