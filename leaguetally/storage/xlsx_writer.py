"""Serialise rows to a single-sheet xlsx workbook. The output bytes are deterministic."""

import io
import re
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape

# The fixed parts of an Office Open XML spreadsheet package.
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_XMLNS = f'xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIP_TYPE_PREFIX = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIP_TYPE_PREFIX}/{{kind}}" Target="{{target}}"/></Relationships>'
)
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="officeDocument", target="xl/workbook.xml"
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        kind="worksheet", target="worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook {_SHEET_XMLNS} xmlns:r="{_RELATIONSHIP_TYPE_PREFIX}">'
        '<sheets><sheet name="Key" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
# Characters that XML forbids or normalises, and underscores that would be parsed as the start of an _xHHHH_ escape.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")

CellValue = str | float | bool | None


def serialise_workbook(rows: Iterable[Iterable[CellValue]]) -> bytes:
    """Return xlsx bytes for up to 26 columns of strings, numbers and booleans. None leaves a cell empty."""
    sheet_data = "".join(
        _row_xml(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    sheet = f"<worksheet {_SHEET_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, text in {**_FIXED_PARTS, "xl/worksheets/sheet1.xml": sheet}.items():
            package.writestr(
                zipfile.ZipInfo(name), _XML_DECLARATION + text, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def _row_xml(row_number: int, values: Iterable[CellValue]) -> str:
    cells = (
        _cell_xml(f"{chr(letter)}{row_number}", value)
        for letter, value in enumerate(values, ord("A"))
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(address: str, value: CellValue) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        text = escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", value))
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    return f'<c r="{address}"><v>{value!r}</v></c>'
