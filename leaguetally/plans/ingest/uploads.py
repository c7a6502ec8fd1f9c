"""Parse the file leagues' uploads into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from leaguetally.form import LEAGUE_WEEK
from leaguetally.sources.form_exports import parse_export_records
from leaguetally.sources.results import parse_published_history
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.parquet import save_table
from leaguetally.storage.scratch import new_scratch_path


def read_form_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all form export records, naming fields by position and flagging malformed records."""
    return parse_export_records(read_table(spark, data_dir, "form_exports"))


def read_key_workbooks(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Read answer key lines from each week's latest readable workbook and record unreadable versions in storage."""
    workbooks = open_workbooks(read_table(spark, data_dir, "key_workbooks"))
    save_table(
        workbooks.unreadable(),
        f"{storage or new_scratch_path(spark)}/unreadable_workbooks",
    )
    return workbooks.key_lines()


def infer_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the types of the manually entered values in each column of every readable workbook version."""
    return (
        open_workbooks(read_table(spark, data_dir, "key_workbooks"))
        .column_types()
        .drop(*LEAGUE_WEEK)
    )


def read_previous_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all leagues' published results as one long-format history of ranks and scores."""
    return parse_published_history(read_table(spark, data_dir, "result_files"))
