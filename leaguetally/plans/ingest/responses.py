"""Unpivot wide forms to long format and persist them so that every week grades the same text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    getbit,
    grouping,
    length,
    when,
)

from leaguetally.form import LEAGUE_QUESTION, TEAM
from leaguetally.functions.headers import hosted_positions, question_number
from leaguetally.operators.joins import SHARD, repartition_if_small
from leaguetally.operators.ranking import count_ties
from leaguetally.operators.reshape import long_responses, melt, to_entries
from leaguetally.sources.form_exports import parse_export_entries
from leaguetally.sources.hosted import read_entries, read_submissions
from leaguetally.sources.saved_responses import (
    hosted_responses_table,
    read_responses_csv,
    sharded_responses,
    write_responses_csv,
)
from leaguetally.sources.tables import read_table
from leaguetally.storage.league_folders import FileNames
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import materialise, new_scratch_path


def read_hosted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosted leagues' responses in long format, unpivoting submissions as they are read."""
    return long_responses(
        to_entries(
            repartition_if_small(read_submissions(spark, data_dir), "submission_id")
        )
    )


def reshape_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Save and return one row per hosted answer, or two rows for the two-statement question.

    The table is bucketed by league, so a season using the same storage can grade it without a shuffle.
    """
    responses_table = hosted_responses_table(
        spark, f"{storage or new_scratch_path(spark)}/{FileNames.long_responses}"
    )
    responses_table.write(sharded_responses(read_entries(spark, data_dir)))
    return responses_table.read().drop(SHARD)


def reshape_form_exports(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Unpivot form exports with any number of columns into one long table, then save and return it."""
    responses = long_responses(
        parse_export_entries(read_table(spark, data_dir, "form_exports"))
    )
    return save_table(
        responses, f"{storage or new_scratch_path(spark)}/{FileNames.long_responses}"
    )


def summarise_responses(responses: DataFrame) -> DataFrame:
    """Compute reconciliation counts per league and hosted question to detect lost, trimmed or merged text.

    A distinct count of teams per question would shuffle one row per answer. Instead, a single pass
    counts the answers and builds a bitmask of the questions that each team has a row for.
    """
    answer_keys = [*LEAGUE_QUESTION, "answer"]
    aggregates = materialise(
        responses.withColumn(
            "bit", expr("shiftleft(1L, int(substr(question_number, 2)))")
        )
        .groupingSets([answer_keys, TEAM], *answer_keys, "team", "pay_type")
        .agg(
            (grouping("team") == 0).alias("is_team"),
            count("*").alias("rows"),
            bit_or("bit").alias("questions"),
        )
    )

    answer, row_count = col("answer"), col("rows")
    answer_stats = (
        aggregates.filter(~col("is_team"))
        .groupBy(*LEAGUE_QUESTION)
        .agg(
            F.sum(row_count).alias("answers"),
            F.sum(when(answer.isNull(), row_count)).alias("null_answers"),
            F.sum(when(answer == "", row_count)).alias("empty_answers"),
            count(answer).alias("distinct_answers"),
            F.sum(row_count * length(answer)).alias("answer_chars"),
        )
    )
    team_counts = (
        count_ties(aggregates.filter("is_team"), "league_id", "questions")
        .withColumn("position", explode(hosted_positions()))
        .groupBy("league_id", question_number(col("position")).alias("question_number"))
        .agg(F.sum(col("ties") * getbit("questions", "position")).alias("teams"))
    )
    return answer_stats.fillna(0).join(team_counts, LEAGUE_QUESTION, "left")


def reload_saved_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Round-trip the long-format responses through CSV and summarise the reloaded data.

    Each league's responses are written together, so the reading task can pre-aggregate them before the shuffle.
    """
    path = f"{storage or new_scratch_path(spark)}/{FileNames.long_responses}.csv"
    write_responses_csv(
        sharded_responses(read_entries(spark, data_dir)).drop(SHARD), path
    )
    return summarise_responses(read_responses_csv(spark, path))


def melt_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ``part`` table, demonstrating `melt` on a non-form table with mixed column types."""
    return melt(
        read_table(spark, data_dir, "part"),
        ["p_partkey"],
        ["p_name", "p_brand", "p_type", "p_size"],
    )
