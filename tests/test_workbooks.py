"""Test answer key workbook parsing against handwritten expected values and a naive reference reader."""

from collections import Counter
from datetime import timedelta

from leaguetally.plans.ingest.uploads import infer_workbook_columns, read_key_workbooks
from leaguetally.plans.steps.files import stored_key_lines
from leaguetally.sources.tables import SCHEMAS
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.sources.xlsx import read_first_sheet_cells
from tests import by_hand
from tests.helpers import assert_same_rows
from tests.made_up import (
    ANSWER_KEY_HEADER,
    BASE_TIMESTAMP,
    build_workbook,
    build_workbook_from_xml,
)


def test_parses_all_cell_types():
    shared_strings_xml = "<si><r><t>for</t></r><r><t>matted </t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="1">
            <c r="A1" t="s"><v>0</v></c> <c r="B1" t="s"><v>1</v></c> <c r="C1"/>
            <c r="D1" t="e"><f>NA()</f><v>#N/A</v></c> <c r="AB1"><f>3+4</f><v>7</v></c>
        </row>
        <row r="4"><c r="B4" t="b"><v>0</v></c> <c t="str"><f>T("x")</f><v>x</v></c></row>
        <row><c t="inlineStr"><is><t>a_x000D_b &amp; c</t></is></c></row>
    """
    assert list(
        read_first_sheet_cells(build_workbook_from_xml(rows_xml, shared_strings_xml))
    ) == [
        (1, 1, "text", "formatted "),
        (1, 28, "number", "7"),
        (4, 2, "boolean", "FALSE"),
        (4, 3, "text", "x"),
        (5, 1, "text", "a\rb & c"),
    ]


def test_latest_readable_workbook_is_typed_by_column_name(spark):
    sheet = [
        ["correctAnswer", "points", "include", "notes", "points", "questionNumber"],
        [7, "2.5", "tRuE", None, 9, " Q01"],
        [True, "-1", 1, None, 9, 26],
        [None, None, None, "only a note"],
        ["", None],
        ["x", True, " true"],
    ]
    contents = [
        build_workbook([ANSWER_KEY_HEADER, ["Q00"]]),
        build_workbook(sheet),
        build_workbook(sheet)[:-30],
        build_workbook_from_xml("<row><c></row>"),
        build_workbook_from_xml('<row><c t="s"><v>5</v></c></row>'),
        build_workbook_from_xml('<row r="99999999999"><c><v>1</v></c></row>'),
    ]
    uploads = [
        (i, 1, 1, BASE_TIMESTAMP + timedelta(hours=i // 2), content)
        for i, content in enumerate(contents)
    ]
    workbooks = open_workbooks(spark.createDataFrame(uploads, SCHEMAS["key_workbooks"]))
    assert_same_rows(
        workbooks.unreadable().select("workbook_id"), [(2,), (3,), (4,), (5,)]
    )
    assert_same_rows(
        workbooks.key_lines().drop("league_id", "week"),
        [
            (1, 2, " Q01", 2.5, True, None, "7"),
            (1, 3, "26", None, None, None, "TRUE"),
            (1, 4, None, None, None, None, None),
            (1, 6, None, None, None, None, "x"),
        ],
    )


def test_keys_match_reference_reader_and_unreadable_files_are_recorded(
    spark, data_dir, tables, tmp_path
):
    keys = by_hand.get_workbook_keys(tables["key_workbooks"])
    expected = [
        (*league_week, workbook_id, *row.values())
        for league_week, (workbook_id, rows) in keys.items()
        for row in rows
    ]
    assert_same_rows(read_key_workbooks(spark, data_dir, str(tmp_path)), expected)
    unreadable = [
        (upload["workbook_id"],)
        for upload in tables["key_workbooks"]
        if by_hand.sheet(upload["xlsx_bytes"]) is None
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unreadable_workbooks")).select(
            "workbook_id"
        ),
        unreadable,
    )


def test_stored_key_lines_includes_all_workbook_versions(spark, data_dir, tables):
    expected = [
        (upload["league_id"], upload["week"], upload["workbook_id"], *key_row.values())
        for upload in tables["key_workbooks"]
        for key_row in by_hand.parse_sheet_lines(
            by_hand.sheet(upload["xlsx_bytes"]) or {}
        )
    ]
    assert_same_rows(stored_key_lines(spark, data_dir), expected)


def test_inferred_column_types_match_reference_reader(spark, data_dir, tables):
    expected = []
    for upload in tables["key_workbooks"]:
        cells = by_hand.sheet(upload["xlsx_bytes"]) or {}
        for column in (column for row, column in cells if row == 1):
            type_counts = Counter(
                dtype
                for (row, col), (dtype, _) in cells.items()
                if col == column and row > 1
            )
            inferred_type = {("number",): "double", ("boolean",): "boolean"}.get(
                tuple(type_counts), "string"
            )
            counts = type_counts["text"], type_counts["number"], type_counts["boolean"]
            expected.append(
                (
                    upload["workbook_id"],
                    column,
                    cells[1, column][1],
                    inferred_type,
                    *counts,
                )
            )
    assert_same_rows(infer_workbook_columns(spark, data_dir), expected)
