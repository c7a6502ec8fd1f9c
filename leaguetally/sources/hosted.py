"""Read the hosted league tables into the base DataFrames used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from leaguetally.operators.catalog import build_catalog, extract_question_headers
from leaguetally.operators.keys import get_latest_key
from leaguetally.operators.reshape import to_entries
from leaguetally.sources.tables import read_table


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw form submissions, including duplicates."""
    return read_table(spark, data_dir, "submissions")


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one entry per submission."""
    return to_entries(read_submissions(spark, data_dir))


def read_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the answer key lines for every league and week."""
    return read_table(spark, data_dir, "answer_keys")


def read_latest_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the answer key lines for each league's latest week."""
    return get_latest_key(read_keys(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each league's numbered questions with their points."""
    return build_catalog(
        extract_question_headers(read_table(spark, data_dir, "form_headers"))
    )
