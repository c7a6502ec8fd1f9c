"""Aggregate entrants' picks and reshape them for comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from leaguetally.form import (
    CHOICE_QUESTIONS,
    FREE_TEXT_NUMBERS,
    FREE_TEXT_QUESTIONS,
    LEAGUE_QUESTION,
    TEAM,
)
from leaguetally.functions.text import blank_to_null, plain
from leaguetally.operators.deliveries import deduplicate_submissions
from leaguetally.operators.joins import repartition_with_salt
from leaguetally.operators.packing import deal_entries
from leaguetally.operators.reshape import (
    long_responses,
    select_responses,
    trimmed_answers,
)


def count_answers(entries: DataFrame) -> DataFrame:
    """Count the ``picks`` of each answer by league, question and part, including null answers."""
    answers = entries.select("league_id", "submission_id", "answers")
    salted = repartition_with_salt(
        answers, ["league_id"], ["submission_id"], deal_entries
    )
    return (
        long_responses(salted)
        .groupBy(*LEAGUE_QUESTION, "answer_part", "answer")
        .agg(count("*").alias("picks"))
    )


def count_picks(entries: DataFrame) -> DataFrame:
    """Count each ``pick`` by league and question, across all parts, as ``picks``.

    Free text is normalised with `plain`, while choices must match exactly. Blanks count as a null pick.
    """
    answer = col("answer")
    is_free_text = col("question_number").isin(FREE_TEXT_NUMBERS)
    pick = blank_to_null(when(is_free_text, plain(answer)).otherwise(answer)).alias(
        "pick"
    )
    return (
        count_answers(entries)
        .groupBy(*LEAGUE_QUESTION, pick)
        .agg(F.sum("picks").alias("picks"))
    )


def extract_statements(submissions: DataFrame) -> DataFrame:
    """Return one row per free-text answer whose normalised ``statement`` is non-empty."""
    responses = select_responses(submissions, FREE_TEXT_QUESTIONS).withColumn(
        "statement", plain(col("answer"))
    )
    return responses.filter(col("statement") != "")


def get_choice_entries(submissions: DataFrame) -> DataFrame:
    """Return deduplicated submissions with their ``answers`` to the choice questions."""
    answers = trimmed_answers(CHOICE_QUESTIONS).alias("answers")
    entries = deduplicate_submissions(
        submissions.select("league_id", "submission_id", answers)
    )
    return deal_entries(entries.drop("count"), "submission_id")


def count_league_submissions(submissions: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct submissions in each league."""
    return (
        submissions.select("league_id", "submission_id")
        .distinct()
        .groupBy("league_id")
        .count()
    )


def find_multi_entry_teams(entries: DataFrame) -> DataFrame:
    """Return the teams that entered more than once, with their number of ``entries``."""
    return (
        entries.groupBy(*TEAM)
        .agg(count("*").alias("entries"))
        .filter(col("entries") > 1)
    )
