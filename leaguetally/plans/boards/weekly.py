"""Weekly standings and the leaderboards derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    when,
)

from leaguetally.form import LEAGUE_WEEK, TEAM, TEAM_WEEK
from leaguetally.functions.matching import rounded
from leaguetally.operators.history import with_movement
from leaguetally.operators.joins import join_group_summary, join_null_safe
from leaguetally.operators.ranking import (
    count_ties,
    rank_from_counts,
    with_rank,
    with_row_number,
)
from leaguetally.operators.standings import rank_teams, compute_team_totals
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.storage.scratch import materialise


def compute_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every hosted team's weekly score by regrading the same entries against each week's answer key."""
    return compute_team_totals(
        read_entries(spark, data_dir), read_keys(spark, data_dir)
    )


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hosted team's score and rank in each week.

    A league has rows for the weeks in which it has an answer key. All pay types are ranked together, ties
    share a rank, and teams with a null score rank last.
    """
    return rank_teams(compute_weekly_totals(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's week-over-week change in rank and score, starting from week 2."""
    movements = with_movement(weekly_standings(spark, data_dir)).filter(col("week") > 1)
    return movements.select(
        *TEAM_WEEK, "rank", "previous_rank", "movement", "score_change"
    )


def overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams across all leagues for each week, with the fraction of teams ranked ahead."""
    totals = materialise(compute_weekly_totals(spark, data_dir))
    # A week's distinct scores across all leagues may not fit in one window partition, so rank them in blocks.
    order = [desc_nulls_last("score")]
    ranks = with_row_number(
        count_ties(totals, "week", "score"),
        ["week"],
        order,
        "overall_rank",
        size=col("ties"),
    )
    ranks = join_group_summary(ranks, totals.groupBy("week").count(), ["week"]).select(
        "week",
        "score",
        "overall_rank",
        ((col("overall_rank") - 1) / col("count")).alias("share_ahead"),
    )
    return join_null_safe(totals, ranks, ["week", "score"], "left")


def top_teams(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` teams per league, week and pay type, including ties, with the gap to the leader."""
    totals = compute_weekly_totals(spark, data_dir).filter(col("score").isNotNull())
    group_cols = [*LEAGUE_WEEK, "pay_type"]
    ranks = count_ties(totals, *group_cols, "score").select(
        *group_cols,
        "score",
        rank_from_counts(LEAGUE_WEEK, "score").cast("int").alias("league_rank"),
        rank_from_counts(group_cols, "score").cast("int").alias("board_rank"),
        rounded(
            F.max("score").over(Window.partitionBy(*group_cols)) - col("score")
        ).alias("points_behind"),
    )
    # Without the hint, Spark may pick totals as the build side, as it estimates their size before the weekly fan-out.
    top_n = join_null_safe(
        totals,
        ranks.filter(col("board_rank") <= places).hint("shuffle_hash"),
        [*group_cols, "score"],
    )
    return top_n.select(
        *group_cols, "team", "board_rank", "league_rank", "score", "points_behind"
    )


def biggest_movers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top ``places`` teams by rank gain and by rank loss per league and week, including ties."""
    movement = col("movement")
    movers = materialise(
        rank_movement(spark, data_dir)
        .filter(movement != 0)
        .select(*TEAM_WEEK, "rank", "movement")
    )
    changes = movers.withColumns(
        {
            "direction": when(movement > 0, "up").otherwise("down"),
            "steps": F.abs(movement),
        }
    )
    top_n = with_rank(changes, [*LEAGUE_WEEK, "direction"], "steps", "place").filter(
        col("place") <= places
    )
    return top_n.select(
        *LEAGUE_WEEK, "direction", "place", "team", "pay_type", "rank", "movement"
    )


def summarise_seasons(standings: DataFrame) -> DataFrame:
    """Aggregate weekly standings into one season summary row per team."""
    after_first_week = col("week") > 1
    rank_improved = coalesce(after_first_week & (col("movement") > 0), lit(False))
    streak_reset_week = F.max(when(~rank_improved, col("week"))).over(
        Window.partitionBy(*TEAM).orderBy("week")
    )
    streaks = with_movement(standings).withColumn(
        "climb", col("week") - streak_reset_week
    )
    return streaks.groupBy(*TEAM).agg(
        count("*").cast("int").alias("weeks"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        max_by("rank", "week").alias("final_rank"),
        max_by("score", "week").alias("final_score"),
        count_if((col("rank") == 1) & col("score").isNotNull())
        .cast("int")
        .alias("weeks_leading"),
        F.max("climb").alias("longest_climb"),
        count_if(after_first_week & (col("score_change") < 0))
        .cast("int")
        .alias("score_drops"),
    )


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's best, worst and final rank, weeks leading, longest streak of rank gains and score drops."""
    return summarise_seasons(weekly_standings(spark, data_dir))
