"""Format the scored detail for organisers: each answer with all columns of its answer key line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from leaguetally.form import KEY_QUESTION, LEAGUE_WEEK, RULING_COLUMNS
from leaguetally.functions.csv_text import join_fields, quote

ANSWER_HEADERS = {
    "question_number": "questionNumber",
    "team": "team",
    "pay_type": "payType",
    "answer": "answer",
}
GRADE_HEADERS = ["correct", "score"]


def build_detail_sheet(key_lines: DataFrame, questions: DataFrame) -> DataFrame:
    """Like `build_grading_sheet`, but keep the key's extra columns. Takes the `full_lines` of one workbook per league.

    ``extra_names`` and ``extra_values`` hold the columns unused by grading. ``key_fields`` is every column except
    the question number as CSV, serialised once per key line rather than per answer. ``header`` is the CSV header.
    """

    def get_cell_text(column: Column) -> Column:
        return try_element_at("cells", column["column_no"])["text"]

    def get_display_value(column: Column) -> Column:
        ruling_values = (
            when(column["field"] == name, col(name).cast("string"))
            for name in RULING_COLUMNS
        )
        return when(column["field"].isNull(), get_cell_text(column)).otherwise(
            coalesce(*ruling_values)
        )

    extra_columns = F.filter("columns", lambda column: column["field"].isNull())
    key_fields = when(
        size(_display_columns()) > 0,
        join_fields(transform(_display_columns(), get_display_value)),
    )
    header_names = concat(
        lit(list(ANSWER_HEADERS.values())),
        _display_columns()["column_name"],
        lit(GRADE_HEADERS),
    )
    detail_columns = {
        "extra_names": extra_columns["column_name"],
        "extra_values": transform(extra_columns, get_cell_text),
        "key_fields": key_fields,
        "header": join_fields(header_names),
    }
    layouts = key_lines.select(*LEAGUE_WEEK, "columns").distinct()
    sheet = layouts.join(questions, "league_id").join(
        key_lines.drop("columns"), KEY_QUESTION, "left"
    )
    return sheet.withColumns(detail_columns).select(
        *KEY_QUESTION, *RULING_COLUMNS, *detail_columns
    )


def format_detail_headers(sheet: DataFrame) -> DataFrame:
    """Return each league's CSV header ``line``."""
    return sheet.select("league_id", col("header").alias("line")).distinct()


def format_detail_records(detail: DataFrame) -> DataFrame:
    """Format a CSV ``line`` for each answer graded against a sheet from `build_detail_sheet`."""
    answer_fields = (quote(col(name)) for name in ANSWER_HEADERS)
    grade_fields = (
        coalesce(col(name).cast("string"), lit("")) for name in GRADE_HEADERS
    )
    return detail.select(
        "league_id",
        concat_ws(",", *answer_fields, "key_fields", *grade_fields).alias("line"),
    )


def _display_columns() -> Column:
    return F.filter(
        "columns", lambda column: ~column["field"].eqNullSafe("question_number")
    )
