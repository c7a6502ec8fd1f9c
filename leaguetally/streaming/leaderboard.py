"""Incrementally update each league's leaderboard as entries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.form import TEAM, TEAM_WEEK
from leaguetally.functions.matching import rounded
from leaguetally.operators.grading import grade_entries, build_grading_sheet
from leaguetally.operators.joins import join_null_safe, filter_leagues
from leaguetally.operators.keys import merge_equivalent_lines
from leaguetally.operators.reshape import to_entries
from leaguetally.operators.standings import rank_teams
from leaguetally.sources.hosted import read_latest_key
from leaguetally.sources.tables import stream_table
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.slices import SliceTable
from leaguetally.streaming.running import batch_writer, run_available_now

TABLE = "live_standings"


def live_totals_table(spark: SparkSession, storage: str) -> SliceTable:
    """Return the table that stores each team's running ``total`` at full precision."""
    schema = "league_id bigint, week int, team string, pay_type string, entries bigint, total double"
    return SliceTable(spark, f"{storage}/{TABLE}", schema, TEAM)


def live_standings(spark: SparkSession, storage: str) -> DataFrame:
    """Return the current leaderboards. Ranks are computed on read because one entry can reorder a whole league."""
    totals = (
        live_totals_table(spark, storage)
        .read()
        .select(*TEAM_WEEK, "entries", rounded(col("total")).alias("score"))
    )
    return rank_teams(totals).select(*TEAM_WEEK, "entries", "rank", "score")


def leaderboard_writer(
    submissions: DataFrame, answer_key: DataFrame, storage: str
) -> DataStreamWriter:
    """Build a writer that grades only incoming rows and upserts totals for the affected teams."""
    table = live_totals_table(submissions.sparkSession, storage)
    grading_sheet = materialise(build_grading_sheet(merge_equivalent_lines(answer_key)))
    weeks = grading_sheet.select("league_id", "week").distinct()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A unique id lets duplicate deliveries of one row be spread across tasks.
        entries = materialise(
            batch.withColumn("arrival", monotonically_increasing_id())
        )
        batch_totals = (
            grade_entries(entries, grading_sheet)
            .groupBy(*TEAM_WEEK)
            .agg(F.sum("score").alias("total"))
        )
        entry_counts = entries.groupBy(*TEAM).agg(count("*").alias("entries"))
        existing_totals = join_null_safe(
            filter_leagues(table.read(), entries), entry_counts, TEAM, "left_semi"
        )
        totals = (
            existing_totals.unionByName(batch_totals, allowMissingColumns=True)
            .unionByName(
                entry_counts.join(weeks, "league_id"), allowMissingColumns=True
            )
            .groupBy(*TEAM_WEEK)
            .agg(F.sum("entries").alias("entries"), F.sum("total").alias("total"))
        )
        table.replace(totals, version=batch_id)

    return batch_writer(
        to_entries(submissions), process_batch, f"{storage}/checkpoints/{TABLE}"
    )


def stream_live_standings(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Grade all available entries against the latest answer keys and return the leaderboards."""
    storage = storage or new_scratch_path(spark)
    submissions = stream_table(spark, data_dir, "submissions", files_per_batch)
    run_available_now(
        spark,
        leaderboard_writer(submissions, read_latest_key(spark, data_dir), storage),
    )
    return live_standings(spark, storage)
