"""Data quality checks for the manually maintained answer keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lag, lit, struct, when

from leaguetally.form import KEY_QUESTION, LEAGUE_QUESTION, LEAGUE_WEEK, RULING_COLUMNS
from leaguetally.operators.catalog import build_catalog
from leaguetally.operators.keys import get_last_line_per_question
from leaguetally.operators.ranking import first_per_group
from leaguetally.operators.reshape import melt
from leaguetally.sources.form_exports import parse_export_question_headers
from leaguetally.sources.hosted import read_catalog, read_keys
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.scratch import materialise


def find_key_problems(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per league, week, question and ``problem``, with the number of affected key lines."""
    questions = catalog.select(
        *LEAGUE_QUESTION, "position", col("points").alias("form_points")
    ).hint("merge")
    included = col("included")
    line_count = F.count("question_number")
    checks = {
        "unknown": count_if(col("position").isNull()),
        "repeated": when(line_count > 1, line_count),
        "null_flag": count_if(included.isNull() | col("multiple_answers").isNull()),
        "no_answer": count_if(included & col("correct_answer").isNull()),
        "no_points": count_if(included & col("points").isNull()),
        "points_differ": count_if(col("points") != col("form_points")),
    }
    key_lines = keys.join(questions, LEAGUE_QUESTION, "left")
    counts = key_lines.groupBy(*KEY_QUESTION).agg(
        *(count.alias(name) for name, count in checks.items())
    )
    problems = melt(counts, KEY_QUESTION, list(checks), "key_rows", "problem").filter(
        col("key_rows") > 0
    )

    expected = keys.select(*LEAGUE_WEEK).distinct().join(questions, "league_id")
    missing = expected.join(keys.hint("merge"), KEY_QUESTION, "left_anti")
    missing = missing.select(
        *KEY_QUESTION, lit("missing").alias("problem"), lit(0).alias("key_rows")
    )
    return missing.unionByName(problems)


def validate_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each answer key against its league's form to find errors that silently change scores.

    A question may be ``missing`` from the key, ``unknown`` to the form or ``repeated``. A line may have a
    ``null_flag``, be included with ``no_answer`` or ``no_points``, or have ``points_differ`` from the header.
    """
    return find_key_problems(read_keys(spark, data_dir), read_catalog(spark, data_dir))


def validate_key_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current key workbooks of file-based leagues against their form exports."""
    keys = materialise(
        open_workbooks(read_table(spark, data_dir, "key_workbooks")).key_lines()
    )
    catalog = materialise(
        build_catalog(
            parse_export_question_headers(read_table(spark, data_dir, "form_exports"))
        )
    )
    return find_key_problems(keys, catalog)


def key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rulings added, removed or changed since each league's previous answer key.

    If a question has several lines, the last one is compared. The comparison is case- and whitespace-sensitive.
    """
    keys = read_keys(spark, data_dir)
    previous_week = lag("week").over(Window.partitionBy("league_id").orderBy("week"))
    week_pairs = (
        keys.select(*LEAGUE_WEEK)
        .distinct()
        .withColumn("previous_week", previous_week)
        .dropna()
    )
    rulings = get_last_line_per_question(keys).select(
        *KEY_QUESTION, struct(*RULING_COLUMNS)
    )
    old, new = (
        rulings.toDF("league_id", week_col, "question_number", side).join(
            week_pairs, ["league_id", week_col]
        )
        for side, week_col in (("old", "previous_week"), ("new", "week"))
    )
    join_keys = [*LEAGUE_WEEK, "previous_week", "question_number"]
    change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in RULING_COLUMNS
        for side in ("old", "new")
    )
    changed = old.join(new, join_keys, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed.select(*join_keys, change.alias("change"), *value_cols)


def key_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-answer rulings that differ from the most common ruling for that question and week."""
    group_cols = ["week", "question_number"]
    single_answer_lines = read_keys(spark, data_dir).filter(
        col("included") & ~col("multiple_answers")
    )
    rulings = (
        single_answer_lines.select(*KEY_QUESTION, "correct_answer").dropna().distinct()
    )
    league_counts = rulings.groupBy(*group_cols, "correct_answer").agg(
        F.count("*").alias("leagues_same")
    )
    most_common = first_per_group(
        league_counts, group_cols, desc("leagues_same"), "correct_answer"
    )
    compared = league_counts.join(
        most_common.toDF(*group_cols, "usual_answer", "leagues_usual"), group_cols
    )
    disagreements = compared.filter(col("correct_answer") != col("usual_answer"))
    return rulings.join(disagreements, [*group_cols, "correct_answer"]).select(
        *KEY_QUESTION, "correct_answer", "usual_answer", "leagues_same", "leagues_usual"
    )
