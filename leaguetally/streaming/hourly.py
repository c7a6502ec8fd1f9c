"""Stream entry counts by league and hour to monitor submission volume before and after the deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    trim,
)
from pyspark.sql.streaming import DataStreamWriter

from leaguetally.form import PAYING
from leaguetally.functions.times import hour_start
from leaguetally.operators.joins import SHARD, fits_broadcast
from leaguetally.sources.tables import read_table, stream_table
from leaguetally.storage.scratch import new_scratch_path
from leaguetally.storage.slices import SliceTable
from leaguetally.streaming.running import (
    run_available_now,
    drop_redeliveries,
    upsert_writer,
)

SCHEMA = "league_id bigint, hour_start timestamp_ntz, entries bigint, paying_entries bigint, entries_after_close bigint"

SHARDS_PER_LEAGUE = 32


def hourly_entries_table(spark: SparkSession, storage: str) -> SliceTable:
    """Return the table of hourly entry counts."""
    return SliceTable(
        spark, f"{storage}/hourly_entries", SCHEMA, ["league_id", "hour_start"]
    )


def hourly_writer(
    submissions: DataFrame, leagues: DataFrame, storage: str
) -> DataStreamWriter:
    """Build a writer that upserts the counts for each hour with new entries, however late they arrive."""
    entries = drop_redeliveries(
        submissions.select("league_id", "submission_id", "received_at", "pay_type")
    )
    counts = (
        _with_deadline(entries, leagues.select("league_id", "closes_at"))
        .groupBy("league_id", hour_start(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("entries"),
            count_if(trim("pay_type") == PAYING).alias("paying_entries"),
            count_if(col("received_at") > col("closes_at")).alias(
                "entries_after_close"
            ),
        )
    )
    table = hourly_entries_table(submissions.sparkSession, storage)
    return upsert_writer(counts, table, f"{storage}/checkpoints/hourly_entries")


def _with_deadline(entries: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Join entries to their league's deadline, using a salted join if the deadlines are too large to broadcast.

    Skew cannot be measured up front on a stream, so every league gets the same number of salt buckets.
    """
    if fits_broadcast(deadlines):
        return entries.join(broadcast(deadlines), "league_id", "left")
    salted_entries = entries.withColumn(
        SHARD, pmod(F.hash("submission_id"), lit(SHARDS_PER_LEAGUE))
    )
    replicated_deadlines = deadlines.withColumn(
        SHARD, explode(sequence(lit(0), lit(SHARDS_PER_LEAGUE - 1)))
    )
    return salted_entries.join(
        replicated_deadlines.hint("merge"), ["league_id", SHARD], "left"
    )


def stream_hourly_entries(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available entries and return the stored hourly counts."""
    storage = storage or new_scratch_path(spark)
    submissions = stream_table(spark, data_dir, "submissions", files_per_batch)
    run_available_now(
        spark,
        hourly_writer(submissions, read_table(spark, data_dir, "leagues"), storage),
    )
    return hourly_entries_table(spark, storage).read()
