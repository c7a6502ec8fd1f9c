"""File steps of the weekly run. Each writes to storage and returns the data read back from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from leaguetally.form import RULING_COLUMNS
from leaguetally.jobs.publishing import archive_previous_results, publish_results_csv
from leaguetally.jobs.season import Season
from leaguetally.operators.joins import SHARD
from leaguetally.operators.reports import TEMPLATE_HEADERS
from leaguetally.operators.reshape import long_responses
from leaguetally.plans.boards.detail import ANSWER_ID_COLUMNS, score_responses
from leaguetally.plans.ingest.catalogs import question_catalog
from leaguetally.plans.ingest.responses import read_hosted_responses
from leaguetally.sources.csv_files import parse_csv_records
from leaguetally.sources.form_exports import parse_export_entries, parse_export_records
from leaguetally.sources.results import parse_published_history
from leaguetally.sources.saved_responses import (
    EXPORT_RESPONSES_SCHEMA,
    read_responses_csv,
    write_responses_csv,
)
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.league_folders import ARCHIVE, FileNames, LeagueFolders
from leaguetally.storage.scratch import new_scratch_path


def stored_form_records(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Unpack the form exports into the league folders and return their parsed records."""
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    folders.unpack(exports=read_table(spark, data_dir, "form_exports"))
    return parse_export_records(folders.listing().form_exports())


def stored_key_lines(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Unpack the xlsx files into the league folders and return the answer key lines of all versions."""
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    folders.unpack(workbooks=read_table(spark, data_dir, "key_workbooks"))
    listing = folders.listing()
    workbooks = open_workbooks(listing.workbooks(listing.saves()), in_place=True)
    return workbooks.key_lines(workbooks.saves)


def stored_previous_results(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Unpack the uploaded results files into the league folders and return their long-format history."""
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    folders.unpack(results=read_table(spark, data_dir, "result_files"))
    return parse_published_history(folders.listing().results())


def stored_templates(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write the hosted leagues' template files and return their records, numbered in file order."""
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    question_catalog(spark, data_dir, folders.storage)
    fields = (
        get("fields", index).alias(name) for index, name in enumerate(TEMPLATE_HEADERS)
    )
    records = parse_csv_records(folders.listing().templates()).select(
        "league_id", "record_no", *fields
    )
    return records.withColumn("points", col("points").cast("int"))


def stored_hosted_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write the hosted leagues' long-format responses to CSV and read them back."""
    path = f"{storage or new_scratch_path(spark)}/{FileNames.long_responses}.csv"
    write_responses_csv(read_hosted_responses(spark, data_dir), path)
    return read_responses_csv(spark, path)


def stored_export_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write the file leagues' long-format responses to CSV and read them back as a later weekly run would."""
    path = f"{storage or new_scratch_path(spark)}/{FileNames.long_responses}.csv"
    write_responses_csv(
        long_responses(
            parse_export_entries(read_table(spark, data_dir, "form_exports"))
        ),
        path,
    )
    return read_responses_csv(spark, path, EXPORT_RESPONSES_SCHEMA)


def season_responses(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Return the stored responses that a season grades, first saving them with the templates if missing."""
    return (
        Season(spark, data_dir, storage or new_scratch_path(spark))
        .responses()
        .drop(SHARD)
    )


def stored_detail(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Save and return the full audit table, including the answer key's flags and text for each answer."""
    storage = storage or new_scratch_path(spark)
    score_responses(spark, data_dir, storage)
    detail = spark.read.parquet(f"{storage}/{FileNames.scored_detail}")
    return detail.select(
        *ANSWER_ID_COLUMNS,
        "team",
        "pay_type",
        "answer",
        *RULING_COLUMNS,
        "correct",
        "score",
    )


def stored_archives(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Archive the previous results and return the name and contents of every archived file.

    Large files are split across rows, each holding the header and the records from byte offset ``start``.
    """
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    archive_previous_results(spark, data_dir, folders.storage)
    return (
        folders.listing(ARCHIVE)
        .texts()
        .select("league_id", "file_name", "start", "csv_text")
    )


def stored_leaderboards(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Publish the hosted leagues' results and return the long-format history that the next run would read."""
    folders = LeagueFolders(spark, storage or new_scratch_path(spark))
    publish_results_csv(spark, data_dir, folders.storage)
    return parse_published_history(folders.listing().results())
