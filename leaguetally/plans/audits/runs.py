"""Readiness checks for the weekly run and an audit of past run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from leaguetally.form import LEAGUE_WEEK
from leaguetally.functions.times import local_date
from leaguetally.operators.joins import join_group_summary
from leaguetally.operators.ranking import first_per_group, with_preceding_max
from leaguetally.sources.form_exports import parse_export_records
from leaguetally.sources.results import with_published_week
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import (
    KEY_HEADERS,
    WORKBOOK_ID_COLUMNS,
    Workbooks,
    get_latest_saves,
    open_workbooks,
)
from leaguetally.storage.scratch import materialise

REQUEST_ORDER = ["requested_at", "run_id"]


def _with_seen_before(
    requests: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Flag requests whose non-null ``input_col`` value appears in an earlier request for the same league."""
    group_cols = ["league_id", input_col]
    first_requests = first_per_group(requests, group_cols, *REQUEST_ORDER).select(
        *group_cols, col("run_id").alias("first_id")
    )
    is_duplicate = coalesce(col("run_id") != col("first_id"), lit(False))
    return (
        join_group_summary(requests, first_requests, group_cols)
        .withColumn(output_col, is_duplicate)
        .drop("first_id")
    )


def audit_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each weekly run request against earlier requests, and flag any that reuse an archive date.

    The ``verdict`` is ``invalid`` if the week is null or below 1, ``repeat`` if it was already requested, and
    otherwise ``next``, ``gap`` or ``backfill`` relative to the league's highest week so far.
    """
    week = col("week")
    previous_max_week = col("highest_before")
    requests = read_table(spark, data_dir, "run_requests")
    requests = requests.withColumn(
        "archive_date", when(week > 1, local_date(col("requested_at")))
    )
    requests = _with_seen_before(
        _with_seen_before(requests, "week", "repeats"),
        "archive_date",
        "overwrites_archive",
    )
    requests = with_preceding_max(
        requests, ["league_id"], REQUEST_ORDER, when(week >= 1, week), "highest_before"
    )
    verdict = (
        when(week.isNull() | (week < 1), "invalid")
        .when(col("repeats"), "repeat")
        .when(week - previous_max_week == 1, "next")
        .when(week > previous_max_week, "gap")
        .otherwise("backfill")
    )
    return requests.fillna(0, ["highest_before"]).select(
        "run_id",
        *LEAGUE_WEEK,
        "highest_before",
        verdict.alias("verdict"),
        "archive_date",
        "overwrites_archive"
    )


def get_key_statuses(workbooks: Workbooks) -> DataFrame:
    """Return the ``key_status`` of each league and week that has a saved workbook."""
    column_counts = workbooks.key_columns().groupBy(*WORKBOOK_ID_COLUMNS).count()
    current = (
        workbooks.current_saves()
        .join(column_counts, WORKBOOK_ID_COLUMNS, "left")
        .fillna(0, ["count"])
    )
    status = (
        when(col("count").isNull(), "unreadable")
        .when(col("count") < len(KEY_HEADERS), "bad_columns")
        .when(col("error").isNotNull(), "stale")
        .otherwise("ok")
    )
    latest = get_latest_saves(workbooks.saves).join(
        current.select(*LEAGUE_WEEK, "count"), LEAGUE_WEEK, "left"
    )
    return latest.select(*LEAGUE_WEEK, status.alias("key_status"))


def get_upcoming_weeks(
    exports: DataFrame, workbooks: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the next ``week`` and an ``exported`` flag for every league with at least one upload."""
    uploads = exports.select("league_id", lit(True).alias("exported"))
    for source in (
        workbooks.select("league_id"),
        with_published_week(results).select("league_id", "published_week"),
    ):
        uploads = uploads.unionByName(source, allowMissingColumns=True)
    next_week = coalesce(F.max("published_week"), lit(0)) + 1
    return uploads.groupBy("league_id").agg(
        next_week.alias("week"), F.max("exported").alias("exported")
    )


def check_league_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file-based league has a usable export and answer key for its next week.

    A key is ``stale`` if a newer save than the one in use exists but cannot be opened.
    """
    exports = read_table(spark, data_dir, "form_exports")
    workbooks = read_table(spark, data_dir, "key_workbooks")
    leagues = materialise(
        get_upcoming_weeks(
            exports, workbooks, read_table(spark, data_dir, "result_files")
        )
    )
    key_statuses = get_key_statuses(
        open_workbooks(workbooks.join(leagues, LEAGUE_WEEK, "left_semi"))
    )
    counts = {"records": F.count("*"), "malformed_records": count_if("malformed")}
    export_stats = (
        parse_export_records(exports)
        .groupBy("league_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    export_status = (
        when(col("exported").isNull(), "missing")
        .when(col("records") == 0, "empty")
        .otherwise("ok")
    )
    return (
        leagues.join(export_stats, "league_id", "left")
        .join(key_statuses, LEAGUE_WEEK, "left")
        .fillna({"records": 0, "malformed_records": 0, "key_status": "missing"})
        .select(
            *LEAGUE_WEEK, *counts, export_status.alias("export_status"), "key_status"
        )
        .withColumnRenamed("week", "next_week")
        .withColumn(
            "ready", (col("export_status") == "ok") & (col("key_status") == "ok")
        )
    )
