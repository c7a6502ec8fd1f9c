"""Parse manually maintained answer keys from xlsx workbooks, with multiple saves per league and week."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    desc,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from leaguetally.form import LEAGUE_WEEK
from leaguetally.functions.text import is_full_match
from leaguetally.operators.joins import repartition_across_cores
from leaguetally.operators.ranking import first_per_group
from leaguetally.sources.xlsx import (
    BOOLEAN,
    NUMBER,
    TEXT,
    READ_ERRORS,
    read_first_sheet_cells,
)
from leaguetally.storage.scratch import materialise

# Maps answer key sheet headers to output column names.
KEY_HEADERS = {
    "questionNumber": "question_number",
    "points": "points",
    "include": "included",
    "multipleAnswers": "multiple_answers",
    "correctAnswer": "correct_answer",
}

WORKBOOK_ID_COLUMNS = ["league_id", "week", "workbook_id"]
CELLS_PER_BATCH = 50_000

_CELL_FIELDS = {
    "sheet_row": pa.int32(),
    "column_no": pa.int32(),
    "kind": pa.string(),
    "text": pa.string(),
}
_UNZIPPED_SCHEMA = (
    "league_id bigint, week int, workbook_id bigint, saved_at timestamp_ntz, "
    "sheet_row int, column_no int, kind string, text string"
)


@dataclass(frozen=True)
class Workbooks:
    """Parsed workbooks. ``saves`` has one row per workbook, with ``error`` set if it is unreadable."""

    saves: DataFrame
    cells: DataFrame

    def unreadable(self) -> DataFrame:
        """Return the saves that failed to parse, with their error messages."""
        return self.saves.filter(col("error").isNotNull())

    def current_saves(self) -> DataFrame:
        """Return the latest readable save for each league and week."""
        return get_latest_saves(self.saves.filter(col("error").isNull()).drop("error"))

    def headers(self) -> DataFrame:
        """Return the header cells (row 1) as ``column_no`` and ``column_name``."""
        first_row = self.cells.filter(col("sheet_row") == 1)
        return first_row.select(
            *WORKBOOK_ID_COLUMNS, "column_no", col("text").alias("column_name")
        )

    def key_columns(self) -> DataFrame:
        """Return the positions of the five key headers in each workbook, using the leftmost of any duplicates."""
        key_headers = self.headers().filter(col("column_name").isin(*KEY_HEADERS))
        return key_headers.groupBy(*WORKBOOK_ID_COLUMNS, "column_name").agg(
            F.min("column_no").alias("column_no")
        )

    def filled_saves(self) -> DataFrame:
        """Return the readable saves that have at least one key line."""
        return self._body().select(*WORKBOOK_ID_COLUMNS).distinct()

    def key_lines(self, saves: DataFrame | None = None) -> DataFrame:
        """Return one typed key line per non-empty data row of ``saves``, which defaults to the current saves."""
        return self.full_lines(saves).drop("cells", "columns")

    def full_lines(self, saves: DataFrame | None = None) -> DataFrame:
        """Return `key_lines` plus a ``cells`` map keyed by column number and the sheet's named ``columns``.

        Each column has a ``column_no``, a ``column_name``, and the key line ``field`` it maps to, if any.
        """
        saves = self.current_saves() if saves is None else saves
        row_cells = sort_array(
            collect_list(struct("column_no", struct("kind", "text").alias("value")))
        )
        header = F.max(when(col("sheet_row") == 1, col("filled"))).over(
            Window.partitionBy(*WORKBOOK_ID_COLUMNS)
        )
        rows = (
            self.cells.join(
                saves.select(*WORKBOOK_ID_COLUMNS), WORKBOOK_ID_COLUMNS, "left_semi"
            )
            .repartition(*WORKBOOK_ID_COLUMNS)
            .groupBy(*WORKBOOK_ID_COLUMNS, "sheet_row")
            .agg(row_cells.alias("filled"))
            .withColumn("header", coalesce(header, array()))
            .filter(col("sheet_row") > 1)
            .withColumns(
                {
                    "cells": map_from_entries("filled"),
                    "columns": transform("header", _named_column),
                }
            )
        )
        return rows.select(
            *WORKBOOK_ID_COLUMNS,
            "sheet_row",
            *map(_field, KEY_HEADERS.values()),
            "cells",
            "columns",
        )

    def column_types(self) -> DataFrame:
        """Return the cell counts by type and the inferred type for every column that has a header."""
        count_cols = {kind: f"{kind}_cells" for kind in (TEXT, NUMBER, BOOLEAN)}
        counts = (
            self._body()
            .groupBy(*WORKBOOK_ID_COLUMNS, "column_no")
            .agg(
                *(
                    count_if(col("kind") == kind).alias(name)
                    for kind, name in count_cols.items()
                )
            )
        )
        columns = (
            self.headers()
            .join(counts, [*WORKBOOK_ID_COLUMNS, "column_no"], "left")
            .fillna(0, list(count_cols.values()))
        )
        text_count, number_count, boolean_count = map(col, count_cols.values())
        inferred = (
            when((number_count > 0) & (text_count + boolean_count == 0), "double")
            .when((boolean_count > 0) & (text_count + number_count == 0), "boolean")
            .otherwise("string")
        )
        return columns.select(
            *WORKBOOK_ID_COLUMNS,
            "column_no",
            "column_name",
            inferred.alias("inferred_type"),
            *count_cols.values(),
        )

    def _body(self) -> DataFrame:
        return self.cells.filter(col("sheet_row") > 1)


def open_workbooks(files: DataFrame, in_place: bool = False) -> Workbooks:
    """Parse ``key_workbooks`` rows once, on the executors. A corrupt file never fails the job.

    Set ``in_place`` to skip the shuffle if the files were partitioned across all cores before being read.
    """
    saves = files.select(*WORKBOOK_ID_COLUMNS, "saved_at", "xlsx_bytes")
    partitioned = (
        saves if in_place else repartition_across_cores(saves, *WORKBOOK_ID_COLUMNS)
    )
    unzipped = materialise(partitioned.mapInArrow(_unzip_workbooks, _UNZIPPED_SCHEMA))
    is_cell = col("kind").isNotNull()
    return Workbooks(
        saves=unzipped.filter(~is_cell).select(
            *WORKBOOK_ID_COLUMNS, "saved_at", col("text").alias("error")
        ),
        cells=unzipped.filter(is_cell).drop("saved_at"),
    )


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save for each league and week, breaking ties by highest workbook ID."""
    return first_per_group(saves, LEAGUE_WEEK, desc("saved_at"), desc("workbook_id"))


def _named_column(cell: Column, index: Column) -> Column:
    name = cell["value"]["text"]
    field_by_header = create_map(
        *(lit(text) for pair in KEY_HEADERS.items() for text in pair)
    )
    field = when(
        array_position("header.value.text", name) == index + 1, field_by_header[name]
    )
    return struct(
        cell["column_no"].alias("column_no"),
        name.alias("column_name"),
        field.alias("field"),
    )


def _field(name: str) -> Column:
    column_no = get(
        "columns.column_no", array_position("columns.field", name).cast("int") - 1
    )
    cell = try_element_at("cells", column_no)
    text = cell["text"]
    if name == "points":
        is_number = (cell["kind"] == NUMBER) | is_full_match(text, r"[0-9]+(\.[0-9]+)?")
        return when(is_number, text.try_cast("double")).alias(name)
    if name in ("included", "multiple_answers"):
        return when(
            is_full_match(text, "(?i)true|false"), text.try_cast("boolean")
        ).alias(name)
    return text.alias(name)


def _unzip_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a status row per workbook (null ``kind``, any error in ``text``), followed by its cells."""
    for batch in batches:
        source_indices, rows = [], []
        for index, content in enumerate(batch["xlsx_bytes"]):
            try:
                cells_by_address = {
                    cell[:2]: cell
                    for cell in read_first_sheet_cells(content.as_py() or b"")
                }
                workbook_rows = [(None, None, None, None), *cells_by_address.values()]
            except READ_ERRORS as error:
                workbook_rows = [(None, None, None, f"{type(error).__name__}: {error}")]
            source_indices += [index] * len(workbook_rows)
            rows += workbook_rows
            if len(rows) >= CELLS_PER_BATCH or index == len(batch) - 1:
                output = batch.drop_columns("xlsx_bytes").take(source_indices)
                for (name, arrow_type), values in zip(_CELL_FIELDS.items(), zip(*rows)):
                    output = output.append_column(name, pa.array(values, arrow_type))
                yield output
                source_indices, rows = [], []
