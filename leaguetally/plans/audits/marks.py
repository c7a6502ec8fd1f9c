"""Grading audits that find likely false positives (loose matches) and false negatives (near misses)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    levenshtein,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from leaguetally.form import (
    FREE_TEXT_NUMBERS,
    FREE_TEXT_QUESTIONS,
    KEY_QUESTION,
    LEAGUE_QUESTION,
)
from leaguetally.functions.matching import accepted_items
from leaguetally.functions.text import plain
from leaguetally.operators.grading import (
    grade_responses,
    grade_answers,
    build_grading_sheet,
    with_accepted_text,
)
from leaguetally.operators.joins import join_group_summary
from leaguetally.operators.picks import count_answers
from leaguetally.operators.reshape import select_responses
from leaguetally.sources.hosted import read_entries, read_latest_key, read_submissions

MAX_EDIT_DISTANCE = 2
MIN_FUZZY_MATCH_LENGTH = 8


def grade_answer_counts(counts: DataFrame, key: DataFrame) -> DataFrame:
    """Grade each distinct answer once per included key line, adding the normalised answer and accepted items."""
    key_lines = with_accepted_text(
        key.filter(col("included") & col("correct_answer").isNotNull())
    )
    items = accepted_items(col("correct_answer"), col("multiple_answers"))
    key_lines = key_lines.withColumn("items", transform(items, plain))
    answers = counts.filter(col("answer").isNotNull()).withColumn(
        "answer_text", plain(col("answer"))
    )
    return grade_answers(
        join_group_summary(answers, key_lines.hint("merge"), LEAGUE_QUESTION, "inner")
    )


def loose_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers graded correct only by a substring match on the key, without equalling an accepted answer."""
    key = read_latest_key(spark, data_dir).filter("multiple_answers")
    graded = grade_answer_counts(count_answers(read_entries(spark, data_dir)), key)
    text = col("answer_text")
    loose_matches = graded.filter(
        col("correct") & ((text == "") | ~array_contains("items", text))
    )
    return loose_matches.groupBy(*KEY_QUESTION, "answer_text").agg(
        F.sum("picks").alias("answers"),
        coalesce(F.sum(col("score") * col("picks")), lit(0.0)).alias("points_awarded"),
    )


def _nearest_item(text: Column, items: Column) -> Column:
    """Return an array holding the closest item within the allowed edit distance, or an empty array."""
    max_distance = when(
        length(text) >= MIN_FUZZY_MATCH_LENGTH, MAX_EDIT_DISTANCE
    ).otherwise(0)

    def with_distance(item: Column) -> Column:
        return struct(
            levenshtein(text, item, MAX_EDIT_DISTANCE).alias("distance"),
            item.alias("nearest_item"),
        )

    matches = F.filter(
        transform(items, with_distance),
        lambda item: item["distance"].between(0, max_distance),
    )
    return F.slice(sort_array(matches), 1, 1)


def near_miss_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers graded incorrect that differ from an accepted answer by case, punctuation or a typo.

    Up to two edits are allowed, but none in answers under eight characters, where they change the word.
    """
    graded = grade_answer_counts(
        count_answers(read_entries(spark, data_dir)), read_latest_key(spark, data_dir)
    )
    misses = graded.filter(~col("correct")).select(
        "*", inline(_nearest_item(col("answer_text"), col("items")))
    )
    grouped = misses.groupBy(
        *LEAGUE_QUESTION, "answer_text", "nearest_item", "distance"
    )
    return grouped.agg(F.sum("picks").alias("answers"))


def audit_sample(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Sample up to ``size`` free-text answers per league, question and grade for manual review.

    Rows are ordered by the SHA-256 of ``<submission_id>:<answer_part>``, so the sample is reproducible.
    Each task shuffles only its own first ``size`` rows per stratum.
    """
    responses = select_responses(
        read_submissions(spark, data_dir), FREE_TEXT_QUESTIONS
    ).drop("team", "pay_type")
    sheet = build_grading_sheet(read_latest_key(spark, data_dir)).filter(
        col("question_number").isin(FREE_TEXT_NUMBERS)
    )
    strata = [*LEAGUE_QUESTION, "correct"]
    answer_cols = ["submission_id", "answer_part", "answer"]
    graded = (
        grade_responses(responses.filter(col("answer") != ""), sheet)
        .select(*strata, *answer_cols)
        .distinct()
    )
    digest = sha2(concat_ws(":", "submission_id", "answer_part"), 256)
    row_number = F.row_number().over(Window.partitionBy(*strata).orderBy(digest))
    return graded.select(*strata, row_number.alias("draw"), *answer_cols).filter(
        col("draw") <= size
    )
