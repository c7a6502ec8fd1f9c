"""Extract the cells from a workbook's first sheet. All other workbook processing is done in Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
MAX_ROWS = 1_048_576

# Exceptions raised when parsing a truncated, non-xlsx or internally inconsistent file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def read_first_sheet_cells(workbook: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Yield the row, column, kind and text of every non-empty cell. Rows and columns are 1-based.

    Formulas yield their cached result. Empty strings and error cells are skipped.
    """
    with zipfile.ZipFile(io.BytesIO(workbook)) as package:
        workbook_part = dict(_read_relationships(package, "").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        relationships = _read_relationships(package, workbook_part)
        first_sheet = _parse_part(package, workbook_part).findall("{*}sheets/{*}sheet")[
            0
        ]
        rel_id = [
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        ][0]
        strings_part = dict(relationships.values()).get("sharedStrings")
        shared_strings = (
            [_join_text_runs(item) for item in _parse_part(package, strings_part)]
            if strings_part
            else []
        )
        sheet = _parse_part(package, relationships[rel_id][1])

    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if not 1 <= row_no <= MAX_ROWS:
            raise ValueError(f"a sheet has no row {row_no}")
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(f"{namespace}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            kind, text = _parse_cell_value(cell, namespace, shared_strings)
            if text:
                yield row_no, column_no, kind, text


def _parse_part(package: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(package.read(part))


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    relationships = (
        _parse_part(package, rels_path) if rels_path in package.namelist() else ()
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.get("Type", "")),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _parse_column_number(address: str) -> int:
    match = _CELL_ADDRESS.fullmatch(address)
    letters = match[1] if match else ""
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _join_text_runs(item: ElementTree.Element) -> str:
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> tuple[str, str]:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return TEXT, "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    if not raw_value or cell_type == "e":
        return TEXT, ""
    if cell_type == "s":
        return TEXT, shared_strings[int(raw_value)]
    if cell_type == "b":
        return BOOLEAN, "TRUE" if raw_value in ("1", "true") else "FALSE"
    return (NUMBER if cell_type == "n" else TEXT), raw_value
