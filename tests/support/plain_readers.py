"""Pure-Python delivery parsers, used as reference implementations for the Spark readers."""

from __future__ import annotations

import csv
import html
import io
import json
import re
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq

from ticket_marts.functions.parsing import NULL_MARKERS
from ticket_marts.tables import Entity

_EOF_SENTINEL = "the end of the file"


def csv_lines(content: str) -> list[list[str]]:
    """The non-empty lines. An unclosed quote shows by swallowing a line that is added."""
    text = f"{content.removeprefix(chr(0xFEFF))}\n{_EOF_SENTINEL}"
    *rows, last_row = filter(None, csv.reader(io.StringIO(text, newline="")))
    if last_row != [_EOF_SENTINEL]:
        raise ValueError("unclosed quote")
    return rows


def sheet_lines(content: bytes) -> list[list[str]]:
    """Parse the non-empty rows of a workbook's first sheet.

    Only supports simple workbooks like the samples, where every numeric cell is a date.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def parse_cell(attributes: str, xml: str) -> str:
        value = html.unescape(re.sub("<[^>]*>", "", xml))
        if 't="s"' in attributes:
            return parse_cell('t="inlineStr"', shared_strings[int(value)])
        if 't="b"' in attributes:
            return str(value == "1")
        return (
            value
            if "t=" in attributes
            else str(date(1899, 12, 30) + timedelta(int(value)))
        )

    rows = []
    for row_xml in re.findall("<row .*?</row>", parts[f"xl/{sheet_path}"], re.DOTALL):
        matches = re.findall(r'<c r="([A-Z])\d+"([^>]*)>(.*?)</c>', row_xml, re.DOTALL)
        cells = {ord(column) - ord("A"): parse_cell(*cell) for column, *cell in matches}
        if any(cells.values()):
            rows.append([cells.get(index, "") for index in range(max(cells) + 1)])
    return rows


def parse_text_records(delivery: Mapping, entity: Entity) -> list[dict]:
    """Parse a delivery into untyped records, raising if its structure is invalid."""
    if entity.file_format == "json":
        if (delivery["http_status"] or 500) >= 400:
            raise ValueError("failed request")
        records = json.loads(delivery["body"] or "", parse_int=str, parse_float=str)
        if not isinstance(records, list) or not all(
            isinstance(r, dict) for r in records
        ):
            raise ValueError("no array of objects")
        columns = {name for record in records for name in record}
    else:
        read_rows = csv_lines if entity.file_format == "csv" else sheet_lines
        columns, *rows = read_rows(delivery["content"])
        if len(set(columns)) < len(columns) or any(
            len(row) > len(columns) for row in rows
        ):
            raise ValueError("repeated column or surplus fields")
        records = [
            {c: v for c, v in zip(columns, row) if v not in NULL_MARKERS}
            for row in rows
        ]
    if not set(columns) <= set(entity.types):
        raise ValueError("unknown column")
    return records


def parse_value(text: str | None, dtype: str) -> object:
    """Cast text to the given data type, raising if the value is invalid."""
    if text is None or dtype == "string":
        return text
    if dtype == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if dtype == "int":
        number = Fraction(float(text))
        if number.denominator != 1 or not -(2**31) <= number < 2**31:
            raise ValueError("no whole 32-bit number")
        return int(number)
    timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
    return timestamp.date() if dtype == "date" else timestamp


def parse_delivery(delivery: Mapping, entity: Entity) -> list[dict] | None:
    """Return the raw table rows for a delivery, or None if it is rejected."""
    try:
        return [
            {
                **{
                    name: parse_value(record.get(name), dtype)
                    for name, dtype in entity.types.items()
                },
                "ingestion_ts": delivery["received_at"],
                "source_file": delivery.get("source_file", "survey_api"),
                "load_id": delivery["load_id"],
                "row_seq": row_seq,
            }
            for row_seq, record in enumerate(parse_text_records(delivery, entity), 1)
        ]
    except (ValueError, zipfile.BadZipFile):
        return None


def parse_all_deliveries(deliveries: Iterable[Mapping], entity: Entity) -> list[dict]:
    return [
        row for delivery in deliveries for row in parse_delivery(delivery, entity) or []
    ]


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
