"""Reshape wide form rows into entries and long responses.

An *entry* is one form row with its trimmed cells in an ``answers`` array, indexed by question position.
*Long responses* have one row per answer, or fifty times as many rows, so data is shuffled as entries
and exploded as late as possible.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    trim,
    when,
)

from leaguetally.form import (
    IDENTITY_COLUMNS,
    QUESTIONS,
    TIME_HEADER,
    TWO_STATEMENTS,
    SplitRule,
    column_of,
    number_of,
)
from leaguetally.functions.headers import question_number
from leaguetally.functions.text import get_split_part


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    value_name: str = "value",
    var_name: str = "variable",
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``id_cols``, value and variable, keeping nulls.

    Values keep their type if all columns share it; otherwise they are cast to string.
    """
    if not value_cols:
        raise ValueError("name at least one column to melt")
    has_mixed_types = len({df.schema[name].dataType for name in value_cols}) > 1
    values = [
        _quoted_col(name).cast("string") if has_mixed_types else _quoted_col(name)
        for name in value_cols
    ]
    structs = (
        struct(value.alias(value_name), lit(name).alias(var_name))
        for name, value in zip(value_cols, values)
    )
    return df.select(*map(_quoted_col, id_cols), inline(array(*structs)))


def _quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since form headers can contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def drop_timestamp(form: DataFrame) -> DataFrame:
    """Drop a wide form's timestamp columns, if present. They are not used in grading."""
    return form.drop(TIME_HEADER, "form_time", "received_at")


def rename_by_position(form: DataFrame, leading: int = 0) -> DataFrame:
    """Rename all but the first ``leading`` columns to the identity column names, then ``Q00``, ``Q01``, ..."""
    names = [
        *form.columns[:leading],
        *IDENTITY_COLUMNS,
        *map(number_of, range(len(form.columns))),
    ]
    return form.toDF(*names[: len(form.columns)])


def question_columns(form: DataFrame) -> list[str]:
    """Return the question column names assigned by `rename_by_position`."""
    return [name for name in form.columns if re.fullmatch("Q[0-9]+", name)]


def trimmed_answers(positions: Iterable[int] = QUESTIONS) -> Column:
    """Return an array of a submission's trimmed answers at the given positions."""
    return expr(
        f"array({', '.join(f'trim({column_of(position)})' for position in positions)})"
    )


def trimmed_team() -> list[Column]:
    """Return trimmed ``team`` and ``pay_type`` columns, the canonical form used to identify a team."""
    return [trim(name).alias(name) for name in ("team", "pay_type")]


def to_entries(submissions: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each submission row to an entry, keeping duplicates and passing through ``extra_cols``."""
    return submissions.select(
        "league_id",
        "submission_id",
        *extra_cols,
        *trimmed_team(),
        trimmed_answers().alias("answers"),
    )


def entry_columns(entries: DataFrame) -> list[str]:
    """Return the columns that identify an entry: all except ``answers``."""
    return [name for name in entries.columns if name != "answers"]


def answer_parts(question: Column, rule: SplitRule = TWO_STATEMENTS) -> Column:
    """Return a question's graded part numbers, or ``[1]`` if its answer is not split."""
    return when(
        question.isin(*rule.questions), lit(list(range(1, rule.parts + 1)))
    ).otherwise(lit([1]))


def answer_in(
    cell: Column, question: Column, part: Column, rule: SplitRule = TWO_STATEMENTS
) -> Column:
    """Extract one answer part from a cell. Missing parts are null, and text beyond the last part is dropped."""
    return when(
        question.isin(*rule.questions), get_split_part(cell, rule.delimiter, part - 1)
    ).otherwise(cell)


def split_answers(responses: DataFrame, rule: SplitRule = TWO_STATEMENTS) -> DataFrame:
    """Explode each split question into exactly one row per ``answer_part``; other rows pass through as part 1."""
    question = col("question_number")
    parts = responses.withColumn("answer_part", explode(answer_parts(question, rule)))
    return parts.withColumn(
        "answer", answer_in(col("answer"), question, col("answer_part"), rule)
    )


def long_responses(entries: DataFrame, rule: SplitRule = TWO_STATEMENTS) -> DataFrame:
    """Explode to one row per entry, question and part, keeping null answers. Does not shuffle."""
    id_cols = entry_columns(entries)
    # A non-outer explode makes Spark push an array size filter down to the scan, which builds the array twice.
    exploded = entries.select(
        *id_cols, posexplode_outer("answers").alias("position", "answer")
    ).dropna(subset="position")
    question = question_number(col("position")).alias("question_number")
    return split_answers(exploded.select(*id_cols, "answer", question), rule)


def select_responses(submissions: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return long responses for the hosted questions at ``positions``, pruning all other answer columns."""
    answers = (
        trim(column_of(position)).alias(number_of(position)) for position in positions
    )
    projected = submissions.select(
        "league_id", "submission_id", *trimmed_team(), *answers
    )
    question_cols = [number_of(position) for position in positions]
    id_cols = [name for name in projected.columns if name not in question_cols]
    return split_answers(
        melt(projected, id_cols, question_cols, "answer", "question_number")
    )
