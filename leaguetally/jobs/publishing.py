"""Standalone jobs that publish leaderboards and scored details and archive previous results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, lit, size

from leaguetally.form import KEY_QUESTION, LEAGUE_QUESTION, RULING_COLUMNS, SEASON_WEEKS
from leaguetally.functions.csv_text import has_records, split_records
from leaguetally.functions.times import local_date
from leaguetally.operators.catalog import build_catalog
from leaguetally.operators.detail import (
    format_detail_headers,
    format_detail_records,
    build_detail_sheet,
)
from leaguetally.operators.grading import grade_entries
from leaguetally.operators.keys import get_latest_key
from leaguetally.operators.ranking import (
    first_per_group,
    sort_into_blocks,
    with_row_number,
)
from leaguetally.operators.reports import result_order, format_season_lines
from leaguetally.operators.standings import rank_entries
from leaguetally.sources.form_exports import (
    parse_export_entries,
    parse_export_question_headers,
)
from leaguetally.sources.hosted import read_entries, read_keys
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.league_folders import LeagueFolders, archive_path
from leaguetally.storage.scratch import materialise, new_scratch_path


def publish_results_csv(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write each hosted league's season-to-date leaderboard and return its numbered lines."""
    keys = read_keys(spark, data_dir).filter(col("week").isin(*SEASON_WEEKS))
    history = materialise(rank_entries(read_entries(spark, data_dir), keys))
    # Sorting scans the input twice (first to sample range boundaries), and materialising is cheaper than reformatting.
    lines = sort_into_blocks(
        materialise(format_season_lines(history)), "league_id", *result_order()
    )
    LeagueFolders(spark, storage or new_scratch_path(spark)).write_sorted_results(lines)
    return with_row_number(lines, ["league_id"], result_order(), "line_no").select(
        "league_id", "line_no", "line"
    )


def publish_scored_detail(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write one CSV of graded answers per uploaded league, including all columns of its latest answer key.

    Organisers use this file to settle disputes. Files of other leagues in ``storage`` are left unchanged.
    """
    workbooks = open_workbooks(read_table(spark, data_dir, "key_workbooks"))
    key_lines = materialise(get_latest_key(materialise(workbooks.full_lines())))
    exports = read_table(spark, data_dir, "form_exports").filter(
        has_records(col("csv_text"))
    )
    questions = build_catalog(parse_export_question_headers(exports)).select(
        *LEAGUE_QUESTION
    )
    sheet = materialise(build_detail_sheet(key_lines, questions))
    detail = grade_entries(materialise(parse_export_entries(exports)), sheet)
    LeagueFolders(spark, storage or new_scratch_path(spark)).write_details(
        format_detail_headers(sheet), format_detail_records(detail)
    )
    response_columns = [*KEY_QUESTION, "team", "pay_type", "answer"]
    return detail.select(
        *response_columns,
        *RULING_COLUMNS,
        "extra_names",
        "extra_values",
        "correct",
        "score"
    )


def plan_archives(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the result files of leagues with a request beyond week 1, with archive paths dated by the latest one."""
    later_week_requests = requests.filter(col("week") > 1)
    latest_requests = first_per_group(
        later_week_requests, ["league_id"], desc("requested_at"), desc("run_id")
    )
    archive_dates = latest_requests.select(
        "league_id", "run_id", local_date(col("requested_at")).alias("archive_date")
    )
    path = archive_path(col("file_name"), col("archive_date"))
    return files.join(archive_dates, "league_id").withColumn("archive_path", path)


def archive_previous_results(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Copy each league's published results to its archive and return a manifest of the archived files.

    The archive date comes from the league's latest request beyond week 1 rather than the current time,
    so the job is idempotent.
    """
    archives = plan_archives(
        read_table(spark, data_dir, "result_files"),
        read_table(spark, data_dir, "run_requests"),
    )
    copies = archives.select(
        "league_id",
        col("archive_path").alias("file_name"),
        col("csv_text").alias("content"),
    )
    LeagueFolders(spark, storage or new_scratch_path(spark)).write(copies)
    record_count = greatest(size(split_records(col("csv_text"))) - 1, lit(0)).cast(
        "bigint"
    )
    return archives.select(
        "league_id",
        "run_id",
        "archive_date",
        "archive_path",
        record_count.alias("records"),
    )
