"""Grade answers against answer keys to produce the scored detail: one row per answer and key line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, get, size, transform

from leaguetally.form import (
    KEY_QUESTION,
    LEAGUE_QUESTION,
    LEAGUE_WEEK,
    TWO_STATEMENTS,
    SplitRule,
)
from leaguetally.functions.headers import (
    hosted_positions,
    question_number,
    question_position,
)
from leaguetally.functions.matching import (
    normalise_for_matching,
    is_correct,
    points_earned,
)
from leaguetally.operators.joins import (
    SHARD,
    fits_broadcast,
    in_buckets,
    join_by_league,
    lookup_join,
    salted_join,
)
from leaguetally.operators.packing import deal_responses
from leaguetally.operators.reshape import answer_in, answer_parts, entry_columns

# Lets a join reuse a partitioning on a subset of its join keys.
BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_grading_sheet(
    answer_key: DataFrame, questions: DataFrame | None = None
) -> DataFrame:
    """Return each question with its key lines, or one line of nulls, for every league and week in ``answer_key``.

    ``questions`` lists ``league_id`` and ``question_number``, and defaults to the hosted form. The
    outer join is done here, on the small side, so that the answers need only one inner join.
    """
    weeks = answer_key.select(*LEAGUE_WEEK).distinct()
    if questions is None:
        question_numbers = transform(hosted_positions(), question_number)
        weekly_questions = weeks.withColumn(
            "question_number", explode(question_numbers)
        )
    else:
        weekly_questions = weeks.join(questions.hint("merge"), "league_id")
    return weekly_questions.join(answer_key.hint("merge"), KEY_QUESTION, "left")


def with_accepted_text(key_lines: DataFrame) -> DataFrame:
    """Normalise each key line's text once, rather than once per joined answer."""
    return key_lines.withColumn(
        "accepted",
        normalise_for_matching(col("correct_answer"), col("multiple_answers")),
    )


def with_answer_slots(
    key_lines: DataFrame, rule: SplitRule = TWO_STATEMENTS
) -> DataFrame:
    """Add the ``position`` and ``answer_part`` that locate each key line's answer within an entry."""
    number = col("question_number")
    with_position = key_lines.withColumn("position", question_position(number))
    return with_position.withColumn("answer_part", explode(answer_parts(number, rule)))


def get_slot_answer(rule: SplitRule = TWO_STATEMENTS) -> Column:
    """Extract the answer that a key line refers to, from an entry joined with `with_answer_slots` output."""
    return answer_in(
        get("answers", col("position")),
        col("question_number"),
        col("answer_part"),
        rule,
    )


def grade_answers(pairs: DataFrame) -> DataFrame:
    """Add ``correct`` and ``score`` to answers joined with key lines from `with_accepted_text`."""
    allows_multiple = col("multiple_answers")
    correct = is_correct(
        normalise_for_matching(col("answer"), allows_multiple),
        col("accepted"),
        col("included"),
        allows_multiple,
    )
    graded = pairs.withColumn("correct", correct).drop("accepted")
    return graded.withColumn("score", points_earned(col("correct"), col("points")))


def grade_entries(
    entries: DataFrame,
    sheet: DataFrame,
    rule: SplitRule = TWO_STATEMENTS,
    keep_shard: bool = False,
) -> DataFrame:
    """Return the scored detail of entries for the questions on ``sheet``.

    Each entry is shuffled once, to join its league's key lines, before it expands to one row per answer. The
    task count scales with the table size. See `salted_join` for ``keep_shard``.
    """
    key_lines = with_answer_slots(with_accepted_text(sheet), rule)
    pairs = salted_join(
        entries,
        key_lines,
        ["league_id"],
        entry_columns(entries),
        deal=in_buckets,
        keep_shard=keep_shard,
    )
    valid_pairs = pairs.filter(col("position") < size("answers"))
    return grade_answers(
        valid_pairs.withColumn("answer", get_slot_answer(rule)).drop("answers")
    )


def grade_responses(responses: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return the scored detail of long-format responses for the questions on ``sheet``.

    All answers of an export record are graded in one task, so they can be summed before any further
    shuffle. With `BUCKETED_JOIN_SETTINGS` they are shuffled only once.
    """
    if "record_no" in responses.columns:
        return grade_answers(
            join_by_league(
                responses,
                with_accepted_text(sheet),
                "question_number",
                "record_no",
                deal_responses,
            )
        )
    salt_by = [name for name in responses.columns if name not in LEAGUE_QUESTION]
    return grade_answers(
        lookup_join(responses, with_accepted_text(sheet), LEAGUE_QUESTION, salt_by)
    )


def grade_sharded(responses: DataFrame, sheet: DataFrame) -> DataFrame:
    """Grade responses bucketed by league and shard. With `BUCKETED_JOIN_SETTINGS` they are not shuffled."""
    key_lines = with_accepted_text(sheet)
    if fits_broadcast(key_lines):
        return grade_answers(
            responses.drop(SHARD).join(broadcast(key_lines), LEAGUE_QUESTION)
        )
    replicated = key_lines.join(
        responses.select("league_id", SHARD).distinct().hint("merge"), "league_id"
    )
    # Repartition by an expression so that Spark cannot prefer this side's partitioning to the buckets.
    repartitioned = replicated.repartition(F.hash("league_id", SHARD))
    return grade_answers(
        responses.join(
            repartitioned.hint("merge"), ["league_id", SHARD, "question_number"]
        ).drop(SHARD)
    )


def question_total(position: int) -> Column:
    """Sum the `grade_entries` scores for one question. The result is null if it has no scores."""
    return expr(f"sum(score) FILTER (WHERE position = {position})")
