"""Answer distributions per league, and how the most popular answers would have scored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when

from leaguetally.form import LEAGUE_QUESTION, LEAGUE_WEEK
from leaguetally.functions.matching import rounded
from leaguetally.functions.text import blank_to_null
from leaguetally.operators.grading import grade_answers, with_accepted_text
from leaguetally.operators.joins import join_null_safe
from leaguetally.operators.picks import count_answers, count_picks
from leaguetally.operators.ranking import first_per_group, count_ties, rank_from_counts
from leaguetally.operators.standings import compute_team_totals
from leaguetally.sources.hosted import read_entries, read_keys


def pick_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and popularity rank of each pick per league and question."""
    pick_counts = count_picks(read_entries(spark, data_dir)).withColumn(
        "blank", col("pick").isNull()
    )

    # Rank the distinct counts: free text can have as many distinct picks as entries, but few distinct counts.
    frequency_keys = [*LEAGUE_QUESTION, "blank", "picks"]
    total_picks = F.sum(col("picks") * col("ties")).over(
        Window.partitionBy(*LEAGUE_QUESTION)
    )
    popularity = when(
        ~col("blank"), rank_from_counts([*LEAGUE_QUESTION, "blank"], "picks")
    ).cast("int")
    frequency_stats = count_ties(pick_counts, *frequency_keys).withColumns(
        {"share": col("picks") / total_picks, "popularity": popularity}
    )
    return join_null_safe(pick_counts, frequency_stats, frequency_keys, "left").select(
        *LEAGUE_QUESTION, "pick", "picks", "share", "popularity"
    )


def get_most_frequent_answers(entries: DataFrame) -> DataFrame:
    """Return the most frequent answer per league, question and part; null only if all answers are blank."""
    answer_counts = count_answers(entries).withColumn(
        "answer", blank_to_null(col("answer"))
    )
    sort_order = col("answer").isNull(), desc("picks"), "answer"
    return first_per_group(
        answer_counts, [*LEAGUE_QUESTION, "answer_part"], *sort_order
    ).drop("picks")


def crowd_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly score and rank of a hypothetical extra team using its league's most popular answers."""
    entries = read_entries(spark, data_dir)
    answer_keys = read_keys(spark, data_dir)
    graded = grade_answers(
        get_most_frequent_answers(entries).join(
            with_accepted_text(answer_keys).hint("merge"), LEAGUE_QUESTION
        )
    )
    crowd_scores = graded.groupBy(*LEAGUE_WEEK).agg(
        rounded(F.sum("score")).alias("crowd_score")
    )
    score_counts = count_ties(
        compute_team_totals(entries, answer_keys), *LEAGUE_WEEK, "score"
    ).join(crowd_scores, LEAGUE_WEEK, "left")
    beats_crowd = coalesce(col("score") > col("crowd_score"), col("score").isNotNull())
    return score_counts.groupBy(*LEAGUE_WEEK, "crowd_score").agg(
        (F.sum(when(beats_crowd, col("ties")).otherwise(0)) + 1)
        .cast("int")
        .alias("crowd_rank"),
        F.sum("ties").alias("teams"),
    )
