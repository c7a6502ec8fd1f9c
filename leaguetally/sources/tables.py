"""Schemas and readers for the league tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from leaguetally.form import QUESTIONS, column_of

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

RULING_SCHEMA = (
    "points double, included boolean, multiple_answers boolean, correct_answer string"
)

SCHEMAS = {
    "leagues": "league_id bigint, league_name string, closes_at timestamp_ntz",
    "submissions": (
        "submission_id bigint, league_id bigint, received_at timestamp_ntz, form_time string, "
        "player_name string, team string, pay_type string, split_type string, "
        + ", ".join(f"{column_of(position)} string" for position in QUESTIONS)
    ),
    "form_headers": "league_id bigint, column_index int, header_text string",
    "answer_keys": f"league_id bigint, week int, sheet_row int, question_number string, {RULING_SCHEMA}",
    "key_edits": (
        "edit_id bigint, league_id bigint, week int, edited_at timestamp_ntz, removed boolean, "
        f"question_number string, {RULING_SCHEMA}"
    ),
    "run_requests": "run_id bigint, league_id bigint, week int, requested_at timestamp_ntz",
    "form_exports": "league_id bigint, downloaded_at timestamp_ntz, csv_text string",
    "key_workbooks": "workbook_id bigint, league_id bigint, week int, saved_at timestamp_ntz, xlsx_bytes binary",
    "result_files": "league_id bigint, file_name string, written_at timestamp_ntz, csv_text string",
    "appeals": (
        "appeal_id bigint, league_id bigint, question_number string, answer string, correct_answer string, "
        "granted boolean, granted_as string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for league tables and inferring it for any other."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a league table as a streaming file source.

    A backlog is processed in micro-batches sized to the cluster, so an interruption loses little work.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest one. It also accepts a
    # single file as a source only through a glob pattern.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
