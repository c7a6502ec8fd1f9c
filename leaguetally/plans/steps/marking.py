"""Steps that score an answer against its league's latest answer key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leaguetally.form import RULING_COLUMNS
from leaguetally.functions.matching import normalise_for_matching, is_match
from leaguetally.operators.grading import grade_entries
from leaguetally.plans.boards.detail import ANSWER_ID_COLUMNS, newest_detail
from leaguetally.sources.hosted import read_entries, read_latest_key


def answers_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every answer left-joined to the answer key lines for its question."""
    return newest_detail(spark, data_dir).select(
        *ANSWER_ID_COLUMNS, "answer", *RULING_COLUMNS
    )


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each answer equals its single-answer key line, ignoring the ``included`` flag."""
    return _match_answers(spark, data_dir, multiple_answers=False)


def contained_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each answer is contained in its multiple-answer key line, ignoring the ``included`` flag."""
    return _match_answers(spark, data_dir, multiple_answers=True)


def marked_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each answer is correct, with the answer key flags and text used to grade it."""
    return newest_detail(spark, data_dir).select(
        *ANSWER_ID_COLUMNS,
        "answer",
        "included",
        "multiple_answers",
        "correct_answer",
        "correct"
    )


def answer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer's score, with the ``correct`` flag and key line points it is derived from."""
    return newest_detail(spark, data_dir).select(
        *ANSWER_ID_COLUMNS, "correct", "points", "score"
    )


def _match_answers(
    spark: SparkSession, data_dir: str, multiple_answers: bool
) -> DataFrame:
    key_lines = read_latest_key(spark, data_dir).filter(
        col("multiple_answers") == multiple_answers
    )
    is_multiple = lit(multiple_answers)
    matches = is_match(
        normalise_for_matching(col("answer"), is_multiple),
        normalise_for_matching(col("correct_answer"), is_multiple),
        is_multiple,
    )
    graded = grade_entries(read_entries(spark, data_dir), key_lines)
    return graded.select(
        *ANSWER_ID_COLUMNS, "answer", "correct_answer", matches.alias("matches")
    )
