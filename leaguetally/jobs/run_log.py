"""Process a log of weekly run requests into the standings history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from leaguetally.form import LEAGUE_WEEK, TEAM_WEEK
from leaguetally.operators.history import with_movement
from leaguetally.operators.ranking import first_per_group
from leaguetally.operators.standings import STANDINGS_SCHEMA, rank_entries
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.sources.tables import read_table
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.slices import SliceTable


def get_history_table(spark: SparkSession, storage: str) -> SliceTable:
    """Return the table of standings per processed league and week, including the request that produced them."""
    schema = f"{STANDINGS_SCHEMA}, run_id bigint, requested_at timestamp_ntz"
    return SliceTable(spark, f"{storage}/served_standings", schema, LEAGUE_WEEK)


def with_rejection_reason(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid requests."""
    weeks_with_keys = keys.select(*LEAGUE_WEEK, lit(True).alias("keyed")).distinct()
    reason = (
        when(col("week").isNull(), "no_week")
        .when(col("week") < 1, "week_below_1")
        .when(col("keyed").isNull(), "no_key")
    )
    return requests.join(weeks_with_keys, LEAGUE_WEEK, "left").select(
        *requests.columns, reason.alias("reason")
    )


def serve_requests(
    requests: DataFrame, entries: DataFrame, keys: DataFrame, storage: str
) -> DataFrame:
    """Update the history from the request log, save the rejected requests, and return the history.

    A later request overwrites all rows stored for its league and week, so only the latest is graded,
    and only if neither it nor a newer request is already in the history.
    """
    history = get_history_table(requests.sparkSession, storage)
    validated = with_rejection_reason(requests, keys)
    save_table(
        validated.filter(col("reason").isNotNull()), f"{storage}/refused_requests"
    )

    request_columns = [*LEAGUE_WEEK, "run_id", "requested_at"]
    accepted = validated.filter(col("reason").isNull()).select(
        *request_columns, lit(False).alias("served")
    )
    served = (
        history.read().select(*request_columns, lit(True).alias("served")).distinct()
    )
    latest = first_per_group(
        accepted.union(served),
        LEAGUE_WEEK,
        *map(desc, ("requested_at", "run_id", "served")),
    )
    pending = materialise(latest.filter(~col("served")).select(*request_columns))
    if not pending.isEmpty():
        history.replace(
            rank_entries(entries, keys.join(pending, LEAGUE_WEEK, "left_semi")).join(
                pending, LEAGUE_WEEK, "left"
            )
        )
    return history.read()


def replay_run_requests(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Replay the full request log and return the history with rank movement between processed weeks."""
    requests = read_table(spark, data_dir, "run_requests")
    entries = read_entries(spark, data_dir)
    keys = read_keys(spark, data_dir)
    history = serve_requests(
        requests, entries, keys, storage or new_scratch_path(spark)
    )
    return with_movement(history).select(
        *TEAM_WEEK, "rank", "score", "movement", "run_id"
    )
