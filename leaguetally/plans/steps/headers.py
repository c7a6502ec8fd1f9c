"""Steps that build the question catalog from form headers, for both hosted and file leagues."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leaguetally.functions import headers
from leaguetally.functions.text import trim_controls
from leaguetally.operators.catalog import build_catalog, extract_question_headers
from leaguetally.sources.form_exports import parse_export_question_headers
from leaguetally.sources.tables import read_table


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per question header, with its zero-based position and raw text."""
    hosted_headers = extract_question_headers(
        read_table(spark, data_dir, "form_headers")
    )
    return hosted_headers.unionByName(
        parse_export_question_headers(read_table(spark, data_dir, "form_exports"))
    )


def numbered_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header with the question number derived from its position."""
    return header_rows(spark, data_dir).withColumn(
        "question_number", headers.question_number(col("position"))
    )


def trimmed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``question_full``, the header text trimmed of surrounding spaces and control characters."""
    return header_rows(spark, data_dir).withColumn(
        "question_full", trim_controls(col("header_text"))
    )


def grid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers that are rows of a grid question."""
    return trimmed_headers(spark, data_dir).filter(
        headers.is_grid(col("question_full"))
    )


def header_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each header's stem, the text before its point value."""
    return _with_part(trimmed_headers(spark, data_dir), "stem", headers.stem)


def header_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the point value from each header."""
    return _with_part(trimmed_headers(spark, data_dir), "points", headers.points)


def header_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each header's subject, if the header is part of a grid question."""
    return _with_part(trimmed_headers(spark, data_dir), "subject", headers.subject)


def header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's label as shown to organisers in the template, without the point value."""
    return _with_part(trimmed_headers(spark, data_dir), "question", headers.label)


def catalog_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalogs sorted by league and form position, so Q99 comes before Q100."""
    return build_catalog(header_rows(spark, data_dir)).orderBy("league_id", "position")


def _with_part(
    df: DataFrame, column_name: str, extract_part: Callable[[Column], Column]
) -> DataFrame:
    return df.select(
        "league_id",
        "position",
        "question_full",
        extract_part(col("question_full")).alias(column_name),
    )
