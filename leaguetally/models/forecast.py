"""Forecast each team's final standing with a model trained on completed leagues."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from leaguetally.form import LEAGUE_WEEK, SEASON_WEEKS, TEAM
from leaguetally.operators.joins import join_null_safe
from leaguetally.operators.ranking import count_ties, rank_from_counts
from leaguetally.operators.standings import compute_team_totals
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.storage.scratch import materialise

NOW, FINAL = 3, SEASON_WEEKS[-1]

# Hold out every third league from training to evaluate the forecast.
HOLD_OUT_EVERY = 3
RIDGE = 1e-3

RIDGE_PENALTY = ["standing", "last_move", "move_before", "league_share"]


def build_team_features(team_totals: DataFrame) -> DataFrame:
    """Return one row per week 3 team with its current and final positions and the features in `RIDGE_PENALTY`.

    Position is the fraction of the league ranked ahead of the team. Features use the midrank for tied
    teams, because early ties are large and teams can move out of them in either direction.
    """
    team_count = F.sum("ties").over(Window.partitionBy(*LEAGUE_WEEK))
    position = (rank_from_counts(LEAGUE_WEEK, "score") - 1) / team_count
    score_positions = count_ties(team_totals, *LEAGUE_WEEK, "score").withColumns(
        {
            "teams": team_count,
            "position": position,
            "middle": position + col("ties") / team_count / 2,
        }
    )

    def get_week_value(col_name: str, week: int) -> Column:
        return F.max(when(col("week") == week, col(col_name)))

    midrank, midrank_lag1, midrank_lag2 = (
        get_week_value("middle", NOW - lag) for lag in range(3)
    )
    return (
        join_null_safe(team_totals, score_positions, [*LEAGUE_WEEK, "score"], "left")
        .groupBy(*TEAM)
        .agg(
            get_week_value("position", NOW).alias("position_now"),
            get_week_value("position", FINAL).alias("position_final"),
            midrank.alias("standing"),
            coalesce(midrank - midrank_lag1, lit(0.0)).alias("last_move"),
            coalesce(midrank_lag1 - midrank_lag2, lit(0.0)).alias("move_before"),
            (1 / get_week_value("teams", NOW)).alias("league_share"),
        )
        .filter(col("position_now").isNotNull())
    )


def with_forecast(team_features: DataFrame, is_held_out: Column) -> DataFrame:
    """Fit a ridge regression on finished teams outside the holdout set, and add a forecast for all teams.

    Falls back to each team's current position only if the training set is empty.
    """
    train_df = team_features.filter(~is_held_out & col("position_final").isNotNull())
    forecast = col("position_now")
    if not train_df.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=RIDGE_PENALTY, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(
            labelCol="position_final", regParam=RIDGE, solver="normal"
        ).fit(assembled_df)
        terms = (
            float(weight) * col(name)
            for name, weight in zip(RIDGE_PENALTY, model.coefficients)
        )
        forecast = model.intercept + sum(terms)
    return team_features.withColumns(
        {
            "held_out": is_held_out,
            "forecast": greatest(lit(0.0), least(forecast, lit(1.0))),
        }
    )


def forecast_final_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's position after week 6 from its league's first three weeks."""
    keys = read_keys(spark, data_dir).filter(
        col("week").isin(NOW - 2, NOW - 1, NOW, FINAL)
    )
    team_features = materialise(
        build_team_features(compute_team_totals(read_entries(spark, data_dir), keys))
    )
    forecasts = with_forecast(team_features, col("league_id") % HOLD_OUT_EVERY == 0)
    return forecasts.select(
        *TEAM, "held_out", "position_now", "position_final", "forecast"
    )
