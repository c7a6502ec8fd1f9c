"""Approximate counts across all leagues, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
)

from leaguetally.functions.text import blank_to_null, plain
from leaguetally.operators.joins import repartition_if_small
from leaguetally.operators.picks import extract_statements
from leaguetally.operators.reshape import long_responses, trimmed_answers
from leaguetally.sources.hosted import read_submissions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# The count error is under 0.04% of the total, so a 0.75% threshold includes every statement with a
# share of at least 1% and none below 0.5%. Fewer than 200 statements can reach the threshold.
MAX_TRACKED_STATEMENTS = 10_000
MAX_REPORTED_STATEMENTS = 200
MIN_SHARE = 0.0075


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct answers to each question."""
    day = col("received_at").cast("date").alias("day")
    submissions = repartition_if_small(
        read_submissions(spark, data_dir), "submission_id"
    )
    answers = long_responses(
        submissions.select(day, trimmed_answers().alias("answers"))
    )
    sketch = hll_sketch_agg(blank_to_null(plain(col("answer"))), REGISTER_BITS)
    daily_sketches = answers.groupBy("question_number", "day").agg(
        sketch.alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("question_number").orderBy("day")
    )
    return daily_sketches.select(
        "question_number",
        "day",
        hll_sketch_estimate("sketch").alias("distinct_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def approx_top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free-text predictions with a share of about 1% or more, with approximate counts."""
    top_k = expr(
        f"approx_top_k(statement, {MAX_REPORTED_STATEMENTS}, {MAX_TRACKED_STATEMENTS})"
    )
    statements = extract_statements(read_submissions(spark, data_dir))
    top_by_question = statements.groupBy("question_number").agg(
        top_k.alias("top"), count("*").alias("total")
    )
    statement_counts = top_by_question.select(
        "question_number", inline("top").alias("statement", "picks"), "total"
    )
    return statement_counts.filter(col("picks") >= MIN_SHARE * col("total"))
