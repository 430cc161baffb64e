"""Extract cell text from a workbook's first sheet, the only decoding step the JVM cannot do.

This module runs in Python workers and imports nothing else from the library, so it can be pickled
by value. Booleans are emitted as `true` or `false` and dates in ISO 8601, so Spark validates and
parses them with the same rules as CSV fields.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

# IDs of Excel's built-in date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_LINES_PER_BATCH = 4096
_LINE_TYPE = pa.struct(
    {
        "header": pa.list_(pa.string()),
        "position": pa.int32(),
        "fields": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)


def decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each workbook in `content` into the rows of its first sheet."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            rows = _iter_sheet_rows(content.as_py())
            while chunk := list(islice(rows, _LINES_PER_BATCH)):
                chunk_metadata = metadata.take([index] * len(chunk))
                yield chunk_metadata.append_column("line", pa.array(chunk, _LINE_TYPE))


def _iter_sheet_rows(content: bytes) -> Iterator[dict]:
    """Yield non-empty data rows, then the header. On corruption, stop with a `fault` row."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            header, position = [], 0
            for row_number, fields in _Workbook(archive).filled_rows():
                if row_number == 1:
                    header = fields
                else:
                    position += 1
                    yield {"header": header, "position": position, "fields": fields}
            yield {"header": header, "position": 0, "fields": header}
    except _CORRUPT_WORKBOOK_ERRORS as exc:
        yield {"fault": f"unreadable workbook: {exc}"}


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook = self._parse("xl/workbook.xml")
        rels = self._parse("xl/_rels/workbook.xml.rels")
        paths_by_id = {rel.get("Id"): _part_path(rel.attrib["Target"]) for rel in rels}
        paths_by_type = {
            posixpath.basename(rel.attrib["Type"]): paths_by_id[rel.get("Id")]
            for rel in rels
        }

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._sheet = paths_by_id[rel_id]

        shared_strings = (
            self._parse(paths_by_type["sharedStrings"])
            if "sharedStrings" in paths_by_type
            else []
        )
        self._strings = [_rich_text(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._parse(paths_by_type["styles"]))
            if "styles" in paths_by_type
            else ()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def filled_rows(self) -> Iterator[tuple[int, list[str]]]:
        """Yield each non-empty row's number and cell values, omitting trailing empty cells."""
        row_number = 0
        for _, element in ElementTree.iterparse(self._archive.open(self._sheet)):
            if not element.tag.endswith("}row"):
                continue
            row_number = int(element.get("r", row_number + 1))
            values, column = {}, 0
            for cell in element.iterfind("{*}c"):
                column = _column_number(cell.get("r", "")) or column + 1
                if text := self._cell_text(cell):
                    values[column] = text
            element.clear()
            if values:
                yield row_number, [
                    values.get(column, "") for column in range(1, max(values) + 1)
                ]

    def _cell_text(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_rich_text, cell.iterfind("{*}is")))
        if not value:
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "true" if value in ("1", "true") else "false"
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            days = float(value)
            # The 1900 date system includes a nonexistent 29 February 1900, so earlier dates are off by one.
            days += self._day_zero.year < 1900 and days < 60
            return (self._day_zero + timedelta(days=days)).isoformat(" ")
        return value

    def _parse(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))


def _part_path(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in re.match("[A-Z]{0,3}", cell_ref)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: ElementTree.Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: ElementTree.Element) -> set[int]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.attrib["formatCode"]
        )
        if re.search("[dy]", format_tokens, re.IGNORECASE):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if format_id in date_format_ids
    }
