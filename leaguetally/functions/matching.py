"""Rules for grading an answer against an answer key row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, rint, when

from leaguetally.functions.text import normalise, split_on_literal

SCORE_DECIMALS = 6


def normalise_for_matching(text: Column, multiple_answers: Column) -> Column:
    """Normalise answer or key text if multiple answers are accepted; otherwise return it unchanged."""
    return when(multiple_answers, normalise(text)).otherwise(text)


def is_match(answer: Column, expected: Column, multiple_answers: Column) -> Column:
    """Return whether two strings prepared by `normalise_for_matching` match.

    Single-answer questions use exact, null-safe equality. Multiple-answer questions only require the
    answer to be a substring of the key, so partial and empty answers also match, and a null on either
    side returns null.
    """
    return when(multiple_answers, expected.contains(answer)).otherwise(
        answer.eqNullSafe(expected)
    )


def is_correct(
    answer: Column, expected: Column, included: Column, multiple_answers: Column
) -> Column:
    """Return null if either flag is null, false if the question is excluded this week, otherwise `is_match`."""
    flags_set = included.isNotNull() & multiple_answers.isNotNull()
    return when(flags_set, included & is_match(answer, expected, multiple_answers))


def points_earned(correct: Column, points: Column) -> Column:
    """Return full points if correct, zero if incorrect, or null if the answer is ungraded or has no point value."""
    return when(correct, points).when(~correct & points.isNotNull(), 0.0)


def rounded(score: Column) -> Column:
    """Round a score to remove floating-point error caused by summation order, so that equal totals tie."""
    # Nearly all totals are multiples of 1/64, which have at most six decimals and can skip the slower round().
    scaled_score = score * 2**SCORE_DECIMALS
    return when(scaled_score == rint(scaled_score), score).otherwise(
        F.round(score, SCORE_DECIMALS)
    )


def accepted_items(correct_answer: Column, multiple_answers: Column) -> Column:
    """Return an array of the individual answers listed in an answer key row."""
    return when(multiple_answers, split_on_literal(correct_answer, ",")).otherwise(
        array(correct_answer)
    )
