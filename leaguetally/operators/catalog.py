"""The question catalog: each league's numbered questions with their points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaguetally.form import IDENTITY_COLUMNS
from leaguetally.functions import headers
from leaguetally.functions.text import trim_controls

FIRST_QUESTION_COLUMN = 1 + len(IDENTITY_COLUMNS)


def extract_question_headers(form_headers: DataFrame) -> DataFrame:
    """Return the hosted form headers that follow the time and identity columns, with their ``position``."""
    position = col("column_index") - FIRST_QUESTION_COLUMN
    questions = form_headers.filter(col("column_index") >= FIRST_QUESTION_COLUMN)
    return questions.select("league_id", position.alias("position"), "header_text")


def build_catalog(questions: DataFrame) -> DataFrame:
    """Number and parse questions from rows of ``league_id``, ``position`` and ``header_text``."""
    full_text = trim_controls(col("header_text"))
    return questions.select(
        "league_id",
        "position",
        headers.question_number(col("position")).alias("question_number"),
        full_text.alias("question_full"),
        headers.label(full_text).alias("question"),
        headers.points(full_text).alias("points"),
        headers.is_grid(full_text).alias("is_grid"),
    )
