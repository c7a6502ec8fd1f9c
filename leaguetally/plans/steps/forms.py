"""Steps that transform a wide form into long-format responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaguetally.form import FREE_TEXT_QUESTIONS, TWO_STATEMENTS
from leaguetally.functions.text import normalise, get_split_part
from leaguetally.operators.reshape import (
    drop_timestamp,
    melt,
    rename_by_position,
    question_columns,
    select_responses,
    split_answers,
)
from leaguetally.sources.hosted import read_submissions

ID_COLUMNS = ["submission_id", "league_id"]
ENTRY_COLUMNS = [*ID_COLUMNS, "team", "pay_type"]


def form_without_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form rows without their timestamps, which grading ignores."""
    return drop_timestamp(read_submissions(spark, data_dir))


def form_named_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the question columns by position to the question numbers used in answer keys."""
    return rename_by_position(
        form_without_times(spark, data_dir), leading=len(ID_COLUMNS)
    )


def form_answer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the entry identifiers and the graded question columns, which are matched by name."""
    form = form_named_by_position(spark, data_dir)
    return form.select(*ENTRY_COLUMNS, *question_columns(form))


def form_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the form to one row per submission and question, preserving the raw cell values."""
    form = form_answer_columns(spark, data_dir)
    return melt(
        form, ENTRY_COLUMNS, question_columns(form), "answer", "question_number"
    )


def two_part_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot only the two-statement questions. No other answer column is read."""
    return melt(
        form_answer_columns(spark, data_dir),
        ENTRY_COLUMNS,
        TWO_STATEMENTS.questions,
        "answer",
        "question_number",
    )


def two_part_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-statement cell with its two graded parts and its ungraded third part."""
    part_columns = (
        get_split_part(col("answer"), TWO_STATEMENTS.delimiter, index).alias(
            f"piece_{index + 1}"
        )
        for index in range(3)
    )
    return two_part_cells(spark, data_dir).select(*ID_COLUMNS, "answer", *part_columns)


def split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each two-statement cell into two trimmed rows, leaving all other cells unchanged."""
    return split_answers(form_cells(spark, data_dir))


def normalised_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-text answer with the normalised text used to search the answer key."""
    responses = select_responses(read_submissions(spark, data_dir), FREE_TEXT_QUESTIONS)
    return responses.select(
        *ID_COLUMNS,
        "question_number",
        "answer_part",
        "answer",
        normalise(col("answer")).alias("normalised"),
    )
