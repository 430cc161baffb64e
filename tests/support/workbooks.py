"""Build small XLSX workbooks for tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from datetime import date
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is the built-in date format, 2 a custom one, and 3 a number followed by the word "days".
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="YYYY\\-MM\\-DD"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """Raw XML following the cell reference, for cells that a Python value cannot represent."""


def build_workbook(
    rows: Sequence[Sequence], shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build a workbook with `rows` in its first sheet (`sheet2.xml`), omitting None cells."""
    shared_strings: list[str] = []
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{value:d}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - epoch).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f't="inlineStr"><is>{text}</is>'
        shared_strings.append(f"<si>{text}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_num: int, values: Sequence) -> str:
        non_null = (
            (chr(ord("A") + i), v) for i, v in enumerate(values) if v is not None
        )
        cells = "".join(
            f'<c r="{column}{row_num}" {render_cell(value)}</c>'
            for column, value in non_null
        )
        return f'<row r="{row_num}">{cells}</row>'

    sheet_data = "".join(
        render_row(row_num, values) for row_num, values in enumerate(rows, 1)
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{from_1904:d}"/><sheets>'
            '<sheet name="Roster" r:id="rId2"/><sheet name="Notes" r:id="rId1"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
