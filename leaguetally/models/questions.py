"""Estimate question difficulty and entry skill from the latest answer key."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    get,
    getbit,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from leaguetally.form import QUESTIONS
from leaguetally.functions.headers import hosted_positions, question_number
from leaguetally.functions.matching import rounded
from leaguetally.operators.deliveries import deduplicate_submissions
from leaguetally.operators.grading import grade_entries, question_total
from leaguetally.operators.joins import SHARD, repartition_across_cores
from leaguetally.operators.keys import merge_equivalent_lines
from leaguetally.sources.hosted import read_entries, read_latest_key
from leaguetally.storage.scratch import materialise

MAX_STEPS = 500
TOLERANCE = 1e-7


def compute_entry_marks(entries: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Return one row per distinct submission, with ``asked`` and ``hit`` bitmasks indexed by question position.

    A question is a hit if any part of the answer is correct under any key line. ``scores`` holds the
    points by position, and ``total`` is their sum.
    """
    deduplicated = deduplicate_submissions(
        entries.select("league_id", "submission_id", "answers")
    ).drop("count")
    graded = grade_entries(
        deduplicated,
        merge_equivalent_lines(answer_key.filter("included")),
        keep_shard=True,
    )
    position_bit = expr("shiftleft(1L, position)")
    # Each submission belongs to one shard, so it is graded and aggregated in the same task without a shuffle.
    marks = graded.groupBy("league_id", SHARD, "submission_id").agg(
        bit_or(position_bit).alias("asked"),
        bit_or(when(col("correct"), position_bit).otherwise(0)).alias("hit"),
        F.sum("score").alias("total"),
        array(*map(question_total, QUESTIONS)).alias("scores"),
    )
    return marks.drop(SHARD)


def _explode_by_question(marks: DataFrame) -> DataFrame:
    exploded = marks.withColumn("position", explode(hosted_positions()))
    return exploded.filter(getbit("asked", "position") == 1).withColumn(
        "hit", getbit("hit", "position")
    )


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and item-rest correlation of each scored question.

    ``discrimination`` is the Pearson correlation between a hit and the score on all other questions,
    over the league's distinct submissions. It is null if either has zero variance.
    """
    question_score, total_score = (
        coalesce(score, lit(0.0)) for score in (get("scores", col("position")), "total")
    )
    marks = compute_entry_marks(
        read_entries(spark, data_dir), read_latest_key(spark, data_dir)
    )
    has_variance = (F.min("hit") < F.max("hit")) & (F.min("rest") < F.max("rest"))
    correlation = try_divide(
        covar_pop("hit", "rest"), stddev_pop("hit") * stddev_pop("rest")
    )
    metrics = {
        "entries": count("*"),
        "hit_rate": avg("hit"),
        "discrimination": when(has_variance, F.round(correlation, 9)),
    }
    return (
        _explode_by_question(marks)
        .withColumn("rest", rounded(total_score - question_score))
        .groupBy("league_id", "position")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            "league_id",
            question_number(col("position")).alias("question_number"),
            *metrics,
        )
    )


def fit_rasch_model(marks: DataFrame) -> DataFrame:
    """Fit entry skills and question difficulties per league from the output of `compute_entry_marks`.

    The probability of a hit is ``1 / (1 + exp(difficulty - skill))``, with a standard normal prior on
    all parameters. In the Rasch model, entries with the same number of hits have the same skill, so
    Spark can aggregate a league of any size to fewer than 100 counts that are sufficient for an exact fit.
    """
    entry_hits = marks.select(
        "league_id", "submission_id", bit_count("hit").cast("bigint").alias("hits")
    )
    question_hits = (
        _explode_by_question(marks)
        .groupBy("league_id", "position")
        .agg(F.sum("hit").alias("hits"))
    )
    counts = question_hits.unionByName(
        entry_hits.groupBy("league_id", "hits").count(), allowMissingColumns=True
    )
    schema = "league_id bigint, position int, hits bigint, value double"
    fitted_params = materialise(
        repartition_across_cores(counts, "league_id")
        .groupBy("league_id")
        .applyInArrow(_fit_league, schema)
    )

    position = col("position")
    skills = entry_hits.join(
        fitted_params.filter(position.isNull()), ["league_id", "hits"], "left"
    )
    return skills.unionByName(
        fitted_params.filter(position.isNotNull()), allowMissingColumns=True
    ).select(
        "league_id",
        when(position.isNull(), "skill").otherwise("difficulty").alias("kind"),
        "submission_id",
        question_number(position).alias("question_number"),
        "hits",
        "value",
    )


def fit_skill_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entry's skill and each question's difficulty, independent of the points organisers assign."""
    marks = compute_entry_marks(
        read_entries(spark, data_dir), read_latest_key(spark, data_dir)
    )
    return fit_rasch_model(materialise(marks.drop("total", "scores")))


def _fit_league(counts: pa.Table) -> pa.Table:
    """Run Newton's method on hits per question and entry counts per hit total, capping the step size at 1."""
    counts = counts.sort_by([("position", "ascending"), ("hits", "ascending")])
    num_questions = len(counts) - counts["position"].null_count
    question_hits, entry_hits = np.split(counts["hits"].to_numpy(), [num_questions])
    entry_counts = counts["count"].slice(num_questions).to_numpy().astype(float)

    params = np.zeros(len(counts))
    for _ in range(MAX_STEPS):
        difficulty, skill = np.split(params, [num_questions])
        hit_prob = 1 / (1 + np.exp(difficulty[:, None] - skill))
        gradient = np.concatenate(
            [
                question_hits - hit_prob @ entry_counts + difficulty,
                entry_counts * (hit_prob.sum(axis=0) - entry_hits + skill),
            ]
        )
        curvature = hit_prob * (1 - hit_prob) * entry_counts
        hessian = np.block(
            [
                [np.diag(curvature.sum(axis=1) + 1), -curvature],
                [-curvature.T, np.diag(curvature.sum(axis=0) + entry_counts)],
            ]
        )
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        params -= step / max(step_norm, 1.0)
        if step_norm < TOLERANCE:
            return counts.drop_columns("count").append_column("value", pa.array(params))
    raise RuntimeError(
        f"the fit of league {counts['league_id'][0]} has not converged after {MAX_STEPS} steps"
    )
