"""What-if analysis of how open questions could change the standings. Included questions are treated as final."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    get,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from leaguetally.form import (
    FREE_TEXT_NUMBERS,
    KEY_QUESTION,
    LEAGUE_QUESTION,
    LEAGUE_WEEK,
    QUESTIONS,
    TEAM,
    TEAM_WEEK,
    TWO_STATEMENTS,
    column_of,
    number_of,
)
from leaguetally.functions.matching import rounded
from leaguetally.functions.text import split_on_literal
from leaguetally.operators.joins import (
    SHARD,
    join_group_summary,
    join_null_safe,
    filter_likely_matches,
    lookup_join,
    salted_join,
    capped_task_count,
    spread_by_size,
    with_likely_match,
)
from leaguetally.operators.keys import find_open_questions
from leaguetally.operators.packing import deal_entries
from leaguetally.operators.picks import count_answers, find_multi_entry_teams
from leaguetally.operators.ranking import first_per_group, count_ties
from leaguetally.operators.reshape import long_responses, to_entries, trimmed_team
from leaguetally.operators.standings import compute_team_totals
from leaguetally.sources.hosted import read_catalog, read_keys, read_submissions
from leaguetally.storage.scratch import materialise

OUTCOME_KEY = [*KEY_QUESTION, "answer"]


def _count_answered_parts(position: int) -> Column:
    if number_of(position) not in TWO_STATEMENTS.questions:
        return expr(f"int({column_of(position)} IS NOT NULL)")
    part_count = array_size(
        split_on_literal(col(column_of(position)), TWO_STATEMENTS.delimiter)
    )
    return least(coalesce(part_count, lit(0)), lit(TWO_STATEMENTS.parts))


def sum_entry_open_points(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """For each submission and week, sum the points available from the open ``questions`` it answered."""
    answered_parts = array(*map(_count_answered_parts, QUESTIONS)).alias("answered")
    entries = submissions.select(
        "league_id", "submission_id", *trimmed_team(), answered_parts
    )
    weekly_questions = questions.groupBy(*LEAGUE_WEEK).agg(
        collect_list(struct("position", "worth")).alias("open")
    )
    open_points = aggregate(
        "open",
        lit(0).cast("bigint"),
        lambda acc, question: acc
        + question["worth"].cast("bigint") * get("answered", question["position"]),
    )
    weekly_entries = salted_join(
        entries, weekly_questions, ["league_id"], ["submission_id"], deal=spread_by_size
    )
    return weekly_entries.select(*TEAM_WEEK, open_points.alias("open_points"))


def title_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each team can still gain after each week, and whether it can reach the leading score."""
    submissions = read_submissions(spark, data_dir)
    keys = read_keys(spark, data_dir)
    open_points = sum_entry_open_points(
        submissions, find_open_questions(keys, read_catalog(spark, data_dir))
    )
    teams = materialise(
        compute_team_totals(to_entries(submissions), keys)
        .unionByName(open_points, allowMissingColumns=True)
        .groupBy(*TEAM_WEEK)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("score", "open_points")
            )
        )
    )
    top_scores = teams.groupBy(*LEAGUE_WEEK).agg(F.max("score").alias("lead"))
    return (
        join_group_summary(teams, top_scores, LEAGUE_WEEK)
        .withColumn("best_case", rounded(col("score") + col("open_points")))
        .withColumn("in_contention", col("best_case") >= col("lead"))
        .drop("lead")
    )


def simulate_outcomes(
    entries: DataFrame, totals: DataFrame, questions: DataFrame
) -> DataFrame:
    """Simulate the effect on the lead if each answer to the open ``questions`` were correct, all else unchanged.

    Only contenders can take the lead, and only multi-entry teams can have duplicate answers. These two
    groups are processed at team level; the rest only contribute to counts. Only multi-entry teams have
    their answers aggregated per team.
    """
    top_scores = first_per_group(
        count_ties(totals, *LEAGUE_WEEK, "score"), LEAGUE_WEEK, desc("score")
    )
    question_leads = materialise(
        questions.join(
            top_scores.toDF(*LEAGUE_WEEK, "lead", "old_leaders"), LEAGUE_WEEK
        )
    )
    multi_entry_teams = materialise(find_multi_entry_teams(entries))
    contenders = materialise(
        _filter_contenders(totals, multi_entry_teams, question_leads)
    )
    teams = (
        contenders.filter("may_repeat")
        .select(*TEAM)
        .union(multi_entry_teams.select(*TEAM))
        .distinct()
    )
    flagged = with_likely_match(entries, multi_entry_teams, TEAM, "may_repeat")
    multi_entries = join_null_safe(
        flagged.filter("may_repeat"), teams.hint("merge"), TEAM, "left_semi"
    )
    responses = long_responses(
        deal_entries(multi_entries, min_tasks=capped_task_count(entries))
    )
    team_picks = materialise(
        responses.groupBy(*TEAM, "question_number", "answer").agg(
            count("*").alias("times")
        )
    )

    outcomes = question_leads.join(
        _count_teams_per_answer(entries, team_picks), LEAGUE_QUESTION
    )
    # Materialise separately: in a single plan, the outcome filters make Spark build a large Bloom filter per team key.
    best_scores = materialise(
        _get_best_challenger_scores(
            team_picks, flagged.filter(~col("may_repeat")), contenders, question_leads
        )
    )
    outcomes = outcomes.join(best_scores, OUTCOME_KEY, "left")
    beats_lead = col("best") > col("lead")
    ties_lead = col("best") == col("lead")
    new_count = col("at_best")
    old_count = col("old_leaders")
    return outcomes.select(
        *OUTCOME_KEY,
        "teams_gaining",
        coalesce("best", "lead").alias("top_score"),
        when(beats_lead, new_count)
        .when(ties_lead, new_count + old_count)
        .otherwise(old_count)
        .alias("leaders"),
        when(beats_lead, (new_count != old_count) | (col("led_before") != old_count))
        .otherwise(new_count.isNotNull())
        .alias("lead_changes"),
    )


def _filter_contenders(
    totals: DataFrame, multi_entry_teams: DataFrame, question_leads: DataFrame
) -> DataFrame:
    """Keep the team totals that one open question could raise to the lead, adding a ``may_repeat`` flag."""
    max_points = materialise(
        question_leads.groupBy(*LEAGUE_WEEK, "lead").agg(F.max("worth").alias("most"))
    )
    flagged = with_likely_match(
        lookup_join(totals, max_points, LEAGUE_WEEK, TEAM),
        multi_entry_teams,
        TEAM,
        "may_repeat",
    )
    candidates = flagged.filter(
        col("may_repeat") | (rounded(col("score") + col("most")) >= col("lead"))
    )
    teams = join_null_safe(candidates, multi_entry_teams, TEAM, "left")
    best_case_score = rounded(col("score") + col("most") * coalesce("entries", lit(1)))
    return teams.filter(best_case_score >= col("lead")).select(
        *totals.columns, "may_repeat"
    )


def _count_teams_per_answer(entries: DataFrame, team_picks: DataFrame) -> DataFrame:
    """Count distinct teams per answer by subtracting each team's duplicate picks from the total."""
    group_cols = [*LEAGUE_QUESTION, "answer"]
    adjustments = team_picks.filter(col("times") > 1).select(
        *group_cols, (1 - col("times")).alias("picks")
    )
    counts = (
        count_answers(entries)
        .select(*group_cols, "picks")
        .union(adjustments)
        .filter(col("answer") != "")
    )
    return counts.groupBy(*group_cols).agg(F.sum("picks").alias("teams_gaining"))


def _get_single_entry_answers(
    single_entries: DataFrame, challengers: DataFrame
) -> DataFrame:
    """Return the answers of single-entry challengers, exploding each entry only after the join."""
    # Struct keys match even with null fields and, unlike null-safe keys, let the join reuse the partitioning.
    team_key = struct(*TEAM).alias("whose")
    partitioned = deal_entries(
        single_entries.select(team_key, "answers"),
        "whose",
        min_tasks=capped_task_count(single_entries),
    )
    entries = partitioned.join(
        challengers.select("*", team_key).hint("merge"), "whose"
    ).drop("whose")
    return long_responses(entries).drop("answer_part").withColumn("times", lit(1))


def _get_best_challenger_scores(
    team_picks: DataFrame,
    single_entries: DataFrame,
    contenders: DataFrame,
    question_leads: DataFrame,
) -> DataFrame:
    """Return the ``best`` score among teams that picked each outcome, and its tie count, if it reaches the lead."""
    points_map = map_from_entries(
        collect_set(struct("question_number", "worth"))
    ).alias("worths")
    challengers = join_group_summary(
        contenders,
        question_leads.groupBy(*LEAGUE_WEEK, "lead").agg(points_map),
        LEAGUE_WEEK,
        "inner",
    )
    score_counts = (
        join_null_safe(team_picks, challengers.hint("merge"), TEAM)
        .unionByName(
            _get_single_entry_answers(
                filter_likely_matches(single_entries, contenders, TEAM), challengers
            )
        )
        .withColumn(
            "best",
            rounded(
                col("score") + col("worths")[col("question_number")] * col("times")
            ),
        )
        .filter(col("best") >= col("lead"))
        .groupBy(*OUTCOME_KEY, "best")
        .agg(
            count("*").alias("at_best"),
            count_if(col("score") == col("lead")).alias("led_before"),
        )
    )
    return first_per_group(score_counts, OUTCOME_KEY, desc("best"))


def what_if_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submitted answer to an open multiple-choice question would change the leaders."""
    entries = to_entries(read_submissions(spark, data_dir))
    keys = read_keys(spark, data_dir)
    questions = find_open_questions(keys, read_catalog(spark, data_dir))
    totals = materialise(
        compute_team_totals(entries, keys, by_league=True)
        .drop(SHARD)
        .fillna(0.0, ["score"])
    )
    return simulate_outcomes(
        entries,
        totals,
        questions.filter(~col("question_number").isin(FREE_TEXT_NUMBERS)),
    )
