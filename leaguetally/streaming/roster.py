"""Maintain a roster of each league's teams and their latest entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.operators.reshape import trimmed_team
from leaguetally.sources.tables import stream_table
from leaguetally.storage.scratch import new_scratch_path
from leaguetally.storage.slices import SliceTable
from leaguetally.streaming.running import (
    run_available_now,
    drop_redeliveries,
    upsert_writer,
)

SCHEMA = (
    "league_id bigint, team string, submission_id bigint, player_name string, pay_type string, "
    "first_received_at timestamp_ntz, last_received_at timestamp_ntz, entries bigint"
)


def team_roster_table(spark: SparkSession, storage: str) -> SliceTable:
    """Return the roster table, with one row per league and named team."""
    return SliceTable(spark, f"{storage}/team_roster", SCHEMA, ["league_id", "team"])


def roster_writer(submissions: DataFrame, storage: str) -> DataStreamWriter:
    """Build a writer that upserts each team's latest entry, by event time (``received_at``) rather than arrival order."""
    entries = submissions.select(
        "league_id", "submission_id", "received_at", "player_name", *trimmed_team()
    )
    teams = (
        drop_redeliveries(entries.filter(col("team") != ""))
        .groupBy("league_id", "team")
        .agg(
            F.max(
                struct("received_at", "submission_id", "player_name", "pay_type")
            ).alias("current"),
            F.min("received_at").alias("first_received_at"),
            count("*").alias("entries"),
        )
        .select("*", "current.*")
        .withColumnRenamed("received_at", "last_received_at")
    )
    return upsert_writer(
        teams,
        team_roster_table(submissions.sparkSession, storage),
        f"{storage}/checkpoints/team_roster",
    )


def stream_team_roster(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available entries and return the stored roster."""
    storage = storage or new_scratch_path(spark)
    run_available_now(
        spark,
        roster_writer(
            stream_table(spark, data_dir, "submissions", files_per_batch), storage
        ),
    )
    return team_roster_table(spark, storage).read()
