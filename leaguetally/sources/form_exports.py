"""Parse form exports: one CSV per league, each with its own number of questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    transform,
    trim,
    when,
)

from leaguetally.form import IDENTITY_COLUMNS, TIME_HEADER
from leaguetally.functions.csv_text import header_fields
from leaguetally.operators.reshape import trimmed_team
from leaguetally.sources.csv_files import parse_csv_records


def _time_column_count(header: Column) -> Column:
    return get(header, 0).eqNullSafe(TIME_HEADER).cast("int")


def parse_export_records(exports: DataFrame) -> DataFrame:
    """Return one row per record, with columns mapped by position and answers in an array.

    A record that is shorter or longer than its header is padded or truncated, and flagged ``malformed``.
    """
    header = col("header")
    records = parse_csv_records(
        exports,
        size(header).alias("width"),
        _time_column_count(header).alias("skipped"),
    )
    width = col("width")
    offset = col("skipped")
    field_count = size("fields")
    padding = array_repeat(lit(None).cast("string"), width - field_count)
    records = records.withColumn("cells", F.slice(concat("fields", padding), 1, width))
    return records.select(
        "league_id",
        "record_no",
        when(offset == 1, get("cells", 0)).alias("form_time"),
        *(
            get("cells", offset + index).alias(name)
            for index, name in enumerate(IDENTITY_COLUMNS)
        ),
        F.slice("cells", offset + len(IDENTITY_COLUMNS) + 1, width).alias("answers"),
        field_count.alias("field_count"),
        (field_count != width).alias("malformed"),
    )


def parse_export_entries(exports: DataFrame) -> DataFrame:
    """Return one entry per record, including malformed and duplicate records."""
    answers = transform("answers", lambda answer: trim(answer))
    return parse_export_records(exports).select(
        "league_id", "record_no", *trimmed_team(), answers.alias("answers")
    )


def parse_export_question_headers(exports: DataFrame) -> DataFrame:
    """Return each file's headers after the time and identity columns, with their ``position``."""
    header = col("header")
    questions = F.slice(
        header, _time_column_count(header) + len(IDENTITY_COLUMNS) + 1, size(header)
    )
    headers = exports.select(
        "league_id", header_fields(col("csv_text")).alias("header")
    )
    return headers.select(
        "league_id", posexplode(questions).alias("position", "header_text")
    )
