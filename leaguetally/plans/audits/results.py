"""Data quality checks for published results, which the next run uses as is."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from leaguetally.form import TEAM, TEAM_WEEK
from leaguetally.functions.text import normalise
from leaguetally.operators.joins import join_group_summary, join_null_safe
from leaguetally.operators.ranking import with_rank
from leaguetally.operators.standings import rank_entries
from leaguetally.sources.form_exports import parse_export_entries
from leaguetally.sources.results import (
    parse_published_history,
    parse_published_standings,
)
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.scratch import materialise


def _build_finding(
    problem: str, condition: Column, published: Column, expected: Column
) -> Column:
    value_cols = published.cast("int").alias("published"), expected.try_cast(
        "int"
    ).alias("expected")
    return when(condition, struct(lit(problem).alias("problem"), *value_cols))


def audit_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate teams, and published ranks and movements inconsistent with the rest of their file."""
    records = materialise(
        parse_published_standings(read_table(spark, data_dir, "result_files"))
    )
    first_records = records.groupBy(*TEAM).agg(F.min("record_no").alias("first_record"))
    ranked = join_null_safe(
        with_rank(records, ["league_id"], "score", "due_rank"),
        first_records,
        TEAM,
        "left",
    )
    rank = col("rank")
    expected_rank = col("due_rank")
    movement = col("movement")
    expected_movement = col("previous_rank").cast("bigint") - rank
    findings = array(
        _build_finding("rank", ~rank.eqNullSafe(expected_rank), rank, expected_rank),
        _build_finding(
            "movement",
            ~movement.eqNullSafe(expected_movement),
            movement,
            expected_movement,
        ),
        _build_finding(
            "repeated_team",
            col("record_no") > col("first_record"),
            lit(None),
            lit(None),
        ),
    )
    return ranked.select(
        "league_id", "record_no", "team", inline(array_compact(findings))
    )


def compare_rosters(entries: DataFrame, published: DataFrame) -> DataFrame:
    """Return new and departed teams in leagues that have both rosters, flagging matches on normalised name."""
    combined = entries.select(*TEAM, lit(True).alias("is_new")).union(
        published.select(*TEAM, lit(False))
    )
    on_both = (bool_or("is_new") & bool_or("is_old")).alias("on_both")
    teams = materialise(
        combined.groupBy(*TEAM).agg(
            bool_or("is_new").alias("is_new"), bool_or(~col("is_new")).alias("is_old")
        )
    )
    leagues = teams.groupBy("league_id").agg(on_both).filter("on_both")
    normalised_name = regexp_replace(normalise(col("team")), r"[ \t\r\n\xA0]", "")
    unmatched = join_group_summary(
        teams.dropna().filter(col("is_new") != col("is_old")),
        leagues,
        ["league_id"],
        "left_semi",
    )
    unmatched = unmatched.withColumn("bare_name", normalised_name)
    name_matches = unmatched.groupBy("league_id", "bare_name").agg(on_both)
    return join_group_summary(
        unmatched, name_matches, ["league_id", "bare_name"]
    ).select(
        *TEAM,
        when(col("is_new"), "new").otherwise("departed").alias("change"),
        (col("on_both") & (col("bare_name") != "")).alias("likely_same_team"),
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that would lack or lose their history in the next run, flagging likely spelling changes."""
    entries = parse_export_entries(read_table(spark, data_dir, "form_exports"))
    return compare_rosters(
        entries, parse_published_standings(read_table(spark, data_dir, "result_files"))
    )


def restate_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published ranks and scores that differ when recomputed from the current exports and workbooks.

    A weekly run carries earlier weeks forward as published, so later corrections to a key are
    never backfilled. Only teams and weeks that can be regraded are compared.
    """
    entries = materialise(
        parse_export_entries(read_table(spark, data_dir, "form_exports"))
    )
    keys = materialise(
        open_workbooks(read_table(spark, data_dir, "key_workbooks")).key_lines()
    )
    rename_map = {"rank": "published_rank", "score": "published_score"}
    published = parse_published_history(
        read_table(spark, data_dir, "result_files")
    ).withColumnsRenamed(rename_map)
    compared = rank_entries(entries, keys).join(published.hint("merge"), TEAM_WEEK)
    is_match = col("rank").eqNullSafe(col("published_rank")) & col("score").eqNullSafe(
        col("published_score")
    )
    return compared.filter(~is_match).select(
        *TEAM_WEEK, "record_no", *rename_map.values(), *rename_map
    )
