"""CSV (RFC 4180) parsing with column expressions.

All quantifiers are possessive, so matching takes linear time and constant stack space for fields
of any length. A quote that does not open a field and a carriage return that does not end a line
are treated as literal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?:{_BYTE_ORDER_MARK})?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"


def extract_records(content: Column) -> Column:
    """Extract all records, including the header, skipping any byte order mark and empty lines."""
    return regexp_extract_all(content, lit(_RECORD))


def extract_first_record(content: Column) -> Column:
    """Return a file's first record, or null if it has none."""
    return nullif(regexp_extract(content, _RECORD, 1), lit(""))


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record, or its first line, ends inside a quoted field."""
    return record.contains('"') & ~record.rlike(_CLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?+'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    trailing_text = regexp_replace(field, quoted_pattern, "")
    return when(field.startswith('"'), concat(unescaped, trailing_text)).otherwise(
        field
    )
