"""Generate next week's draft answer key workbook for each file-based league."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, try_add, when

from leaguetally.form import KEY_QUESTION, LEAGUE_QUESTION, RULING_COLUMNS
from leaguetally.operators.catalog import build_catalog
from leaguetally.operators.keys import get_latest_weeks
from leaguetally.operators.ranking import first_per_group
from leaguetally.sources.form_exports import parse_export_question_headers
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import KEY_HEADERS, open_workbooks
from leaguetally.storage.league_folders import LeagueFolders
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.xlsx_writer import serialise_workbook

DRAFT_HEADERS = {
    "questionNumber": "question_number",
    "question": "question",
    **KEY_HEADERS,
}


def build_draft_lines(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each catalog question with its latest ruling, for the week after its league's latest answer key.

    ``from_week`` is the week of that ruling. Questions with no prior ruling get only the points from their header.
    """
    latest_lines = first_per_group(
        keys, LEAGUE_QUESTION, desc("week"), desc("sheet_row")
    )
    rulings = latest_lines.select(
        *LEAGUE_QUESTION, *RULING_COLUMNS, col("week").alias("from_week")
    )
    questions = catalog.select(
        *LEAGUE_QUESTION, "position", "question", col("points").alias("announced")
    )
    return (
        questions.join(rulings, LEAGUE_QUESTION, "left")
        .join(get_latest_weeks(keys), "league_id", "left")
        .withColumn("week", try_add(coalesce("week", lit(0)), lit(1)))
        .withColumn(
            "points",
            when(col("from_week").isNull(), col("announced")).otherwise(col("points")),
        )
        .select(*KEY_QUESTION, "question", *RULING_COLUMNS, "from_week", "position")
    )


def draft_next_key(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Write next week's draft workbook for each file-based league from its latest rulings, and return the rows.

    File names include the week and a content checksum, e.g. ``draft_week3_1a2b3c4d.xlsx``, and existing files
    are skipped. A draft is therefore never read as an answer key and never overwrites an organiser's edits.
    """
    catalog = build_catalog(
        parse_export_question_headers(read_table(spark, data_dir, "form_exports"))
    )
    keys = materialise(
        open_workbooks(read_table(spark, data_dir, "key_workbooks")).key_lines()
    )
    lines = materialise(build_draft_lines(catalog, keys))
    drafts = lines.groupBy("league_id").applyInArrow(
        _build_draft_file, "league_id bigint, file_name string, content binary"
    )
    LeagueFolders(spark, storage or new_scratch_path(spark)).write(
        drafts.withColumn("keep", lit(True))
    )
    return lines.drop("position")


def _build_draft_file(lines: pa.Table) -> pa.Table:
    rows = lines.sort_by("position").select(list(DRAFT_HEADERS.values())).to_pylist()
    content = serialise_workbook([DRAFT_HEADERS, *(row.values() for row in rows)])
    file_name = f"draft_week{lines['week'][0]}_{zlib.crc32(content):08x}.xlsx"
    return pa.table(
        {
            "league_id": lines["league_id"][:1],
            "file_name": [file_name],
            "content": [content],
        }
    )
