"""Data quality checks on entries, before any answer key is applied."""

import unicodedata
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from leaguetally.form import (
    COUNTING_QUESTION,
    FIXED_CHOICES,
    FREE,
    PAYING,
    QUESTIONS,
    TWO_STATEMENTS,
    column_of,
)
from leaguetally.functions.text import (
    blank_to_null,
    guessed_count,
    normalise,
    split_on_literal,
)
from leaguetally.functions.times import whole_seconds_between
from leaguetally.operators.deadlines import with_timing
from leaguetally.operators.deliveries import deduplicate_submissions
from leaguetally.operators.reshape import melt, trimmed_answers
from leaguetally.sources.hosted import read_submissions
from leaguetally.sources.tables import read_table
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import materialise, new_scratch_path


def _count_invalid_choices(choices: Iterable[str], positions: Iterable[int]) -> Column:
    """Count the answers at ``positions`` that are neither blank nor in ``choices``."""
    return size(
        reduce(array_remove, ["", *choices], array_compact(trimmed_answers(positions)))
    )


def _problem_counts() -> dict[str, Column]:
    guess = col(column_of(COUNTING_QUESTION))
    counts = {
        "redelivered": when(col("count") > 1, col("count")),
        "blank_team": blank_to_null(trim("team")).isNull(),
        "bad_pay_type": col("pay_type").isNull() | ~trim("pay_type").isin(PAYING, FREE),
        "blank_answer": len(QUESTIONS) - _count_invalid_choices([], QUESTIONS),
        "bad_choice": sum(
            _count_invalid_choices(choices, positions)
            for choices, positions in FIXED_CHOICES.items()
        ),
        "bad_number": (trim(guess) != "") & guessed_count(guess).isNull(),
    }
    return {
        name: coalesce(count.cast("bigint"), lit(0)) for name, count in counts.items()
    }


def validate_submissions(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Deduplicate submissions, split them into review and clean tables, and return the problems found.

    The review table has one column per problem, holding its occurrence count.
    """
    storage = storage or new_scratch_path(spark)
    submissions = read_submissions(spark, data_dir)
    problems = _problem_counts()
    validated = materialise(
        deduplicate_submissions(submissions).withColumns(problems).drop("count")
    )
    has_problems = greatest(*problems) > 0
    save_table(
        validated.filter(~has_problems).drop(*problems), f"{storage}/clean_submissions"
    )
    review_df = save_table(
        validated.filter(has_problems), f"{storage}/submissions_for_review"
    )
    unpivoted = melt(
        review_df,
        ["submission_id", "league_id"],
        list(problems),
        "occurrences",
        "problem",
    )
    return unpivoted.filter(col("occurrences") > 0).select(
        "submission_id", "league_id", "problem", "occurrences"
    )


def submission_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's send time, delivery delay and whether it missed the deadline."""
    timestamps = read_submissions(spark, data_dir).select(
        "submission_id", "league_id", "received_at", "form_time"
    )
    delay = whole_seconds_between(col("sent_at"), col("received_at"))
    timings = with_timing(timestamps.distinct(), read_table(spark, data_dir, "leagues"))
    return timings.select(
        "submission_id",
        "league_id",
        "sent_at",
        delay.alias("delay_seconds"),
        "after_close",
    )


def split_answer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-part answers where splitting on dots awards unearned points or drops a statement.

    ``free_match``: a graded part is empty, so it is a substring of every key. ``dropped``: a statement follows
    the second part. ``same_twice``: both parts are identical. ``single``: there is no dot.
    """
    delimiter = TWO_STATEMENTS.delimiter
    num_parts = TWO_STATEMENTS.parts
    answer = col(TWO_STATEMENTS.questions[0].lower())
    answers = (
        read_submissions(spark, data_dir)
        .select("submission_id", "league_id", answer)
        .dropna()
        .distinct()
    )

    def has_content(text: Column) -> Column:
        return normalise(text) != ""

    split_df = answers.withColumn(
        "pieces",
        transform(split_on_literal(answer, delimiter), lambda text: trim(text)),
    )
    split_df = split_df.withColumns(
        {
            "graded": transform(F.slice("pieces", 1, num_parts), normalise),
            "dropped": F.filter(
                F.slice("pieces", num_parts + 1, size("pieces")), has_content
            ),
        }
    )
    problem = (
        when(array_contains("graded", ""), "free_match")
        .when(size("dropped") > 0, "dropped")
        .when(get("graded", 0) == get("graded", 1), "same_twice")
        .when(size("graded") == 1, "single")
    )
    # Use explode instead of a filter, which Spark would push below the shuffle, splitting each string again.
    return split_df.select(
        "submission_id",
        "league_id",
        explode(array_compact(array(problem))).alias("problem"),
        (size(array_remove("graded", "")) + size("dropped")).alias("statements"),
        blank_to_null(array_join("dropped", f"{delimiter} ")).alias("dropped_text"),
    )


def _normalise_nfkc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()],
        texts.type,
    )


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams entered under multiple spellings, each of which would get its own leaderboard row.

    Spellings are grouped if they differ only in case, ASCII punctuation, whitespace or NFKC-equivalent
    characters. Matching is accent-sensitive. ``usual_spelling`` is the spelling with the most submissions.
    """
    team_names = (
        read_submissions(spark, data_dir)
        .select("league_id", "submission_id", "team")
        .dropna()
        .distinct()
    )
    spellings = team_names.groupBy("league_id", "team").count()
    # Use a UDF because Spark has no built-in Unicode normalisation.
    normalised = normalise(arrow_udf(_normalise_nfkc, "string")("team"))
    team_key = trim(regexp_replace(normalised, r"[ \t\r\n]+", " ")).alias("team_key")
    teams = (
        spellings.select("*", team_key)
        .groupBy("league_id", "team_key")
        .agg(
            count_if(col("team_key") != "").alias("spellings"),
            F.sum("count").alias("entries"),
            F.min(struct(-col("count"), "team"))["team"].alias("usual_spelling"),
        )
    )
    return teams.filter(col("spellings") > 1)
