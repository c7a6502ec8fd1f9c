"""Steps that build a leaderboard and its history from team totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from leaguetally.form import TEAM
from leaguetally.functions.times import local_date
from leaguetally.operators.history import season_report
from leaguetally.operators.reports import with_display_headers
from leaguetally.operators.standings import rank_teams, sum_detail_scores
from leaguetally.plans.boards.detail import newest_detail
from leaguetally.plans.boards.weekly import weekly_standings
from leaguetally.sources.form_exports import parse_export_entries
from leaguetally.sources.results import (
    parse_published_history,
    parse_published_standings,
)
from leaguetally.sources.tables import read_table


def newest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored detail into each team's total under its league's latest answer key."""
    return sum_detail_scores(newest_detail(spark, data_dir))


def newest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams within each league by their latest totals."""
    return rank_teams(newest_totals(spark, data_dir))


def totals_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the latest totals by league and descending score, with null scores last."""
    sort_order = (
        desc_nulls_last("score"),
        asc_nulls_last("team"),
        asc_nulls_last("pay_type"),
    )
    return newest_totals(spark, data_dir).orderBy("league_id", *sort_order)


def combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hosted leagues' standings and the file leagues' published results into one long-format history."""
    hosted_standings = weekly_standings(spark, data_dir)
    return hosted_standings.union(
        parse_published_history(read_table(spark, data_dir, "result_files")).select(
            *hosted_standings.columns
        )
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hosted team's rank movement and weekly ranks and scores, without writing any files."""
    return season_report(weekly_standings(spark, data_dir))


def leaderboard_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season leaderboard with display headers, such as ``Episode 3 Rank``."""
    return with_display_headers(leaderboard_history(spark, data_dir))


def published_in_standard_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each published record into rank, movement, score and previous-week values, for any input column order."""
    return parse_published_standings(read_table(spark, data_dir, "result_files"))


def published_scores_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the published scores per league and week, keeping the original rank as ``published_rank``."""
    history = parse_published_history(read_table(spark, data_dir, "result_files"))
    return rank_teams(
        history.withColumnRenamed("rank", "published_rank").drop("movement")
    )


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request with the local date that would be used in its archive name."""
    requests = read_table(spark, data_dir, "run_requests")
    return requests.withColumn("archive_date", local_date(col("requested_at")))


def teams_with_published_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each exported team to its latest published rank and score, the baseline for its next run."""
    teams = (
        parse_export_entries(read_table(spark, data_dir, "form_exports"))
        .select(*TEAM)
        .distinct()
    )
    return teams.join(
        published_in_standard_order(spark, data_dir).select(
            *TEAM, "week", "rank", "score"
        ),
        TEAM,
        "left",
    )
