"""Weekly distribution of team scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from leaguetally.operators.joins import join_null_safe
from leaguetally.operators.ranking import count_ties, with_row_number
from leaguetally.plans.boards.weekly import compute_weekly_totals

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def describe_scores(totals: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and exact median per week: overall, by pay type, by league and by both.

    Statistics are derived from score frequencies, so a group's scores are never collected in memory.
    """
    by_league = grouping("league_id") == 0
    by_pay_type = grouping("pay_type") == 0
    level = (
        when(by_league & by_pay_type, "league_pay_type")
        .when(by_league, "league")
        .when(by_pay_type, "pay_type")
        .otherwise("all")
    )
    grain_cols = ["week", "score", "league_id", "pay_type"]
    grouping_sets = [
        ["week", "score", *dims]
        for dims in ([], ["pay_type"], ["league_id"], ["league_id", "pay_type"])
    ]
    score_counts = (
        count_ties(totals, *grain_cols)
        .groupingSets(grouping_sets, *grain_cols)
        .agg(level.alias("level"), F.sum("ties").alias("ties"))
    )

    group_cols = ["level", "week", "league_id", "pay_type"]
    score = col("score")
    weight = when(col("score").isNotNull(), col("ties")).otherwise(0)
    numbered = with_row_number(
        score_counts, group_cols, ["score"], "first", size=weight
    )
    sizes = numbered.groupBy(*group_cols).agg(F.sum(weight).alias("in_all"))
    cumulative = join_null_safe(
        numbered.withColumn("up_to", col("first") - 1 + weight),
        sizes,
        group_cols,
        "left",
    )

    def min_score_where(condition: Column) -> Column:
        return F.min(when(condition, score))

    twice_cum_count = 2 * col("up_to")
    total_count = col("in_all")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("ties").alias("teams"),
        F.sum(weight).alias("scored_teams"),
        F.min(score).alias("min_score"),
        try_divide(F.sum(score * col("ties")), F.sum(weight)).alias("mean_score"),
        (
            (
                min_score_where(twice_cum_count >= total_count)
                + min_score_where(twice_cum_count > total_count)
            )
            / 2
        ).alias("median_score"),
        F.max(score).alias("max_score"),
    )


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly summary statistics of hosted teams' scores at four aggregation levels."""
    return describe_scores(compute_weekly_totals(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles for each week across all leagues."""
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    weekly_quantiles = (
        compute_weekly_totals(spark, data_dir)
        .groupBy("week")
        .agg(count("score").alias("teams"), quantiles.alias("scores"))
    )
    exploded = weekly_quantiles.select(
        "week", "teams", posexplode("scores").alias("index", "score")
    )
    return exploded.select(
        "week", get(lit(list(PERCENTILES)), "index").alias("percent"), "teams", "score"
    )
