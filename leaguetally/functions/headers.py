"""Convert question numbers and parse form headers such as ``stem (3 Points) [subject]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_substr,
    sequence,
    substring_index,
    when,
)

from leaguetally.form import QUESTIONS
from leaguetally.functions.text import trim_controls


def hosted_positions() -> Column:
    """Return an array of all question positions on the hosted form."""
    return sequence(lit(QUESTIONS[0]), lit(QUESTIONS[-1]))


def question_number(position: Column) -> Column:
    """Format a zero-based position as ``Q`` plus at least two digits, e.g. Q07, Q99, Q100."""
    return concat(when(position < 10, "Q0").otherwise("Q"), position.cast("string"))


def question_position(number: Column) -> Column:
    """Parse a `question_number` back into its position. Return null for any other string."""
    return regexp_extract(number, r"\AQ([0-9]{2}|[1-9][0-9]{2,})\z", 1).try_cast("int")


def is_grid(header: Column) -> Column:
    """Return whether the header is a grid question row, which has its subject in square brackets."""
    return coalesce(header.contains("["), lit(False))


def stem(header: Column) -> Column:
    """Return the untrimmed text before the first ``(``, or the whole header if there is none."""
    return substring_index(header, "(", 1)


def subject(header: Column) -> Column:
    """Extract the text from the first ``[`` up to the next one or the end. Return null for non-grid headers."""
    return regexp_substr(header, lit(r"\[[^\[]*"))


def points(header: Column) -> Column:
    """Extract the integer part of the number immediately after the first ``(``.

    The number must be a separate token: ``(2.5 Points)`` gives 2, while ``(3)`` and ``(if any) (5 Points)`` give null.
    """
    return regexp_extract(
        header, r"\A[^(]*\(([+-]?[0-9]+)(?:\.[0-9]+)?(?:[ (]|\z)", 1
    ).try_cast("int")


def label(header: Column) -> Column:
    """Build the question label shown to organisers: the stem, plus the subject for grid questions."""
    return trim_controls(
        concat(stem(header), lit(" "), coalesce(subject(header), lit("")))
    )
