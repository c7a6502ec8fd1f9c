"""Select and consolidate answer key lines and key edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from leaguetally.form import KEY_QUESTION, LEAGUE_WEEK, QUESTIONS
from leaguetally.operators.joins import join_group_summary
from leaguetally.operators.ranking import first_per_group


def get_latest_weeks(keys: DataFrame) -> DataFrame:
    """Return the latest ``week`` that has key lines for each league."""
    return keys.groupBy("league_id").agg(F.max("week").alias("week"))


def get_latest_key(keys: DataFrame) -> DataFrame:
    """Return the key lines for each league's latest week."""
    return join_group_summary(keys, get_latest_weeks(keys), LEAGUE_WEEK, "left_semi")


def merge_equivalent_lines(keys: DataFrame) -> DataFrame:
    """Merge key lines with identical grading rules by summing their points. Total scores are unchanged."""
    grouped = keys.groupBy(
        *KEY_QUESTION, "included", "multiple_answers", "correct_answer"
    )
    return grouped.agg(F.sum("points").alias("points"))


def get_last_line_per_question(keys: DataFrame) -> DataFrame:
    """Return the key line with the highest ``sheet_row`` for each league, week and question."""
    return first_per_group(
        keys.filter(col("question_number").isNotNull()), KEY_QUESTION, desc("sheet_row")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each question, regardless of out-of-order or duplicate deliveries."""
    return first_per_group(edits, KEY_QUESTION, desc("edited_at"), desc("edit_id"))


def find_open_questions(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each week with a key, find hosted questions with a positive ``worth`` that no key line includes yet."""
    scorable = catalog.filter((col("points") > 0) & (col("position") < len(QUESTIONS)))
    questions = scorable.select(
        "league_id", "question_number", "position", col("points").alias("worth")
    )
    weekly_questions = (
        keys.select(*LEAGUE_WEEK).distinct().join(questions.hint("merge"), "league_id")
    )
    return weekly_questions.join(
        keys.filter("included").hint("merge"), KEY_QUESTION, "left_anti"
    )
