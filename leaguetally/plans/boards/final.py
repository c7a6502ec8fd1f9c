"""Final league results under the latest answer key: valid entries, tie-breaks and prize payouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    least,
    lit,
    map_from_arrays,
    size,
    trim,
    when,
)

from leaguetally.form import (
    COUNTING_QUESTION,
    PAYING,
    TEAM,
    TEAM_WEEK,
    column_of,
    number_of,
)
from leaguetally.functions.text import guessed_count
from leaguetally.operators.deadlines import with_timing
from leaguetally.operators.joins import join_group_summary, join_null_safe
from leaguetally.operators.keys import get_last_line_per_question
from leaguetally.operators.ranking import (
    first_per_group,
    count_ties,
    rank_from_counts,
    with_row_number,
)
from leaguetally.operators.reshape import to_entries, trimmed_team
from leaguetally.operators.standings import rank_teams, compute_week_totals
from leaguetally.sources.hosted import read_latest_key, read_submissions
from leaguetally.sources.tables import read_table
from leaguetally.storage.scratch import materialise

WINNER_TAKES_ALL = "Winner Takes All"
TOP_THREE_SHARE = "Top Three Share"

# The share of the prize pool that each rule pays to places 1, 2 and so on.
PAYOUTS = {WINNER_TAKES_ALL: [1.0], TOP_THREE_SHARE: [0.5, 0.3, 0.2]}


def latest_entry_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each named team on its latest entry before the deadline, ignoring superseded and late entries."""
    entries = to_entries(read_submissions(spark, data_dir), "received_at", "form_time")
    timed_entries = with_timing(
        entries.filter(col("team") != ""), read_table(spark, data_dir, "leagues")
    )
    latest_first = coalesce("sent_at", "received_at").desc(), desc("submission_id")
    latest = first_per_group(
        timed_entries.filter(~col("after_close")), ["league_id", "team"], *latest_first
    )
    valid_entries = materialise(latest.select(*TEAM, "submission_id", "answers"))
    totals = compute_week_totals(
        valid_entries, read_latest_key(spark, data_dir), "submission_id"
    )
    return rank_teams(totals).select(*TEAM_WEEK, "submission_id", "rank", "score")


def find_closest_guesses(submissions: DataFrame, key: DataFrame) -> DataFrame:
    """Return each team's minimum absolute error (``miss``) on the counting question, using numeric values only."""
    key_lines = get_last_line_per_question(
        key.filter(col("question_number") == number_of(COUNTING_QUESTION))
    )
    targets = key_lines.select(
        "league_id", guessed_count(col("correct_answer")).alias("target")
    )
    guess = guessed_count(col(column_of(COUNTING_QUESTION))).alias("guess")
    guesses = join_group_summary(
        submissions.select("league_id", *trimmed_team(), guess), targets, ["league_id"]
    )
    return guesses.groupBy(*TEAM).agg(
        F.min(F.abs(col("guess") - col("target"))).alias("miss")
    )


def tie_break_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standings with ties broken by the closest guess on the unscored counting question.

    ``miss`` is the absolute error of the team's best guess. Teams without a guess rank last within
    their tie, and teams that are equally close still share their ``final_rank``.
    """
    submissions = read_submissions(spark, data_dir)
    key = read_latest_key(spark, data_dir)
    totals = compute_week_totals(to_entries(submissions), key)
    teams = materialise(
        join_null_safe(totals, find_closest_guesses(submissions, key), TEAM, "left")
    )
    tie_cols = ["league_id", "score", "miss"]
    order = [desc_nulls_last("score"), asc_nulls_last("miss")]
    final_ranks = with_row_number(
        count_ties(teams, *tie_cols),
        ["league_id"],
        order,
        "final_rank",
        size=col("ties"),
    )
    ranked = join_null_safe(rank_teams(teams), final_ranks, tie_cols, "left")
    return ranked.select(*TEAM_WEEK, "rank", "miss", col("final_rank").cast("int"))


def get_voted_payout_rules(paid_submissions: DataFrame) -> DataFrame:
    """Each league's ``rule`` for the pot. The winner takes all only if that has more votes."""
    vote = col("split_type")
    rule = when(
        count_if(vote == WINNER_TAKES_ALL) > count_if(vote == TOP_THREE_SHARE),
        WINNER_TAKES_ALL,
    )
    votes = paid_submissions.select(
        "league_id", "submission_id", "split_type"
    ).distinct()
    return votes.groupBy("league_id").agg(rule.otherwise(TOP_THREE_SHARE).alias("rule"))


def _tied_payout_share(rule: Column, place: Column, ties: Column) -> Column:
    """Return each tied team's equal share of the combined payout for the places they occupy."""
    payouts = map_from_arrays(lit(list(PAYOUTS)), lit(list(PAYOUTS.values())))[rule]
    tied_payouts = F.slice(payouts, place, least(ties, size(payouts)).cast("int"))
    return aggregate(tied_payouts, lit(0.0), lambda acc, payout: acc + payout) / ties


def prize_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winning team's share of its league's prize pool, under the rule paying entrants voted for.

    Only paying teams with a score are ranked. Unfilled places are not paid out.
    """
    paid_submissions = read_submissions(spark, data_dir).filter(
        trim("pay_type") == PAYING
    )
    totals = compute_week_totals(
        to_entries(paid_submissions), read_latest_key(spark, data_dir)
    ).filter(col("score").isNotNull())
    prizes = (
        count_ties(totals, "league_id", "score")
        .withColumn("place", rank_from_counts(["league_id"], "score").cast("int"))
        .join(get_voted_payout_rules(paid_submissions), "league_id")
        .withColumn("share", _tied_payout_share(col("rule"), col("place"), col("ties")))
        .filter(col("share") > 0)
    )
    winners = totals.join(prizes, ["league_id", "score"])
    return winners.select("league_id", "team", "rule", "place", "score", "share")
