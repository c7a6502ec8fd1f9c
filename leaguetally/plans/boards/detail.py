"""Scores by answer, by question and by section of the form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    substring_index,
    trim,
    try_add,
    when,
)

from leaguetally.form import (
    LEAGUE_QUESTION,
    LEAGUE_WEEK,
    QUESTIONS,
    RULING_COLUMNS,
    TEAM_WEEK,
    column_of,
)
from leaguetally.functions.matching import rounded
from leaguetally.operators.grading import (
    grade_entries,
    build_grading_sheet,
    question_total,
)
from leaguetally.operators.keys import merge_equivalent_lines, get_latest_weeks
from leaguetally.operators.ranking import with_rank
from leaguetally.sources.hosted import (
    read_catalog,
    read_entries,
    read_keys,
    read_latest_key,
)
from leaguetally.storage.league_folders import FileNames
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import materialise, new_scratch_path

ANSWER_ID_COLUMNS = [*LEAGUE_WEEK, "submission_id", "question_number", "answer_part"]


def newest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every hosted answer against each matching line of its league's latest answer key."""
    return grade_entries(
        read_entries(spark, data_dir),
        build_grading_sheet(read_latest_key(spark, data_dir)),
    )


def score_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Grade every answer against the latest answer key, and save the detail with the key's columns for audits."""
    path = f"{storage or new_scratch_path(spark)}/{FileNames.scored_detail}"
    detail = save_table(newest_detail(spark, data_dir).drop("position"), path)
    return detail.select(
        *ANSWER_ID_COLUMNS, "team", "pay_type", "answer", "points", "correct", "score"
    )


def team_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team, with its points on each question under the latest answer key."""
    totals = (
        question_total(position).alias(column_of(position)) for position in QUESTIONS
    )
    sheet = build_grading_sheet(
        merge_equivalent_lines(read_latest_key(spark, data_dir))
    )
    return (
        grade_entries(read_entries(spark, data_dir), sheet)
        .groupBy(*TEAM_WEEK)
        .agg(*totals)
    )


def grid_section_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank teams on each grid: the questions that share a prompt and differ in subject."""
    section = trim(substring_index("question", "[", 1)).alias("section")
    grids = (
        read_catalog(spark, data_dir)
        .filter("is_grid")
        .select(*LEAGUE_QUESTION, section)
    )
    detail = grade_entries(
        read_entries(spark, data_dir),
        build_grading_sheet(read_latest_key(spark, data_dir), grids),
    )
    totals = detail.groupBy("league_id", "section", "team", "pay_type").agg(
        count_if("correct").alias("correct_answers"),
        rounded(F.sum("score")).alias("score"),
    )
    return with_rank(materialise(totals), ["league_id", "section"], "score")


def explain_score_change(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each team's per-question scores that changed between the previous week and the latest week."""
    latest_weeks = get_latest_weeks(keys)
    current = keys.join(latest_weeks, LEAGUE_WEEK).withColumn("is_new", lit(True))
    previous = keys.withColumn("week", try_add("week", lit(1))).join(
        latest_weeks, LEAGUE_WEEK
    )
    key_lines = current.join(
        previous.select("league_id").distinct(), "league_id"
    ).unionByName(previous.withColumn("is_new", lit(False)))

    # Most questions have identical key lines in both weeks. Their scores cannot change, so skip grading them.
    count_diff = F.sum(when(col("is_new"), 1).otherwise(-1)).alias("balance")
    changed_lines = (
        key_lines.groupBy(*LEAGUE_QUESTION, *RULING_COLUMNS)
        .agg(count_diff)
        .filter(col("balance") != 0)
    )
    sheet = key_lines.join(changed_lines, LEAGUE_QUESTION, "left_semi").filter(
        "included"
    )

    scored = grade_entries(entries, sheet).filter(col("score") != 0)
    week_filters = {"previous_score": ~col("is_new"), "score": col("is_new")}
    totals = scored.groupBy(*TEAM_WEEK, "question_number").agg(
        *(
            rounded(F.sum(when(cond, col("score")).otherwise(0.0))).alias(name)
            for name, cond in week_filters.items()
        )
    )
    changed_scores = totals.filter(col("score") != col("previous_score"))
    return changed_scores.withColumn(
        "change", rounded(col("score") - col("previous_score"))
    )


def score_change_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each team's latest score change by the questions on which it gained or lost points."""
    return explain_score_change(
        read_entries(spark, data_dir), read_keys(spark, data_dir)
    )
