"""Parse source strings into typed values. Every parser returns null for invalid input.

Spark's casts accept many malformed source values, such as `2025` for a timestamp or `y` for a
boolean, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, regexp_replace, when

# Strings that spreadsheets and DataFrame exports use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?"
_COMMON_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN})){_ZONE_PATTERN}\z"
)
# Also matches the basic format (no separators), hour-only times and a decimal comma.
_GENERAL_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[T ](\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?{_ZONE_PATTERN})?\z"
)
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *\z"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp. Any UTC offset is discarded, not applied."""
    common_match = regexp_extract(text, _COMMON_TIMESTAMP_PATTERN, 1)
    normalized = regexp_replace(
        text, _GENERAL_TIMESTAMP_PATTERN, "$1-$3-$4 $5:$7:$8.$9"
    )
    padded = when(
        text.rlike(_GENERAL_TIMESTAMP_PATTERN),
        regexp_replace(normalized, r"(?<=[ :.])(?!\d)", "00"),
    )
    return coalesce(
        common_match.try_cast("timestamp_ntz"), padded.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, dropping any time component."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}"), parse_timestamp(text)).cast("date")


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, case-insensitively."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text).try_cast("boolean")


def parse_number(text: Column) -> Column:
    """Parse a decimal with up to 11 integer digits, ignoring surrounding spaces."""
    return when(text.rlike(_NUMBER_PATTERN), text).try_cast("decimal(38,27)")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, accepting `8.0` but not `8.5`."""
    number = parse_number(text)
    return when(number % 1 == 0, number.try_cast("int"))


def truncate_to_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null on 32-bit overflow."""
    return parse_number(text).cast("bigint").try_cast("int")


PARSERS = {
    "timestamp_ntz": parse_timestamp,
    "date": parse_date,
    "boolean": parse_boolean,
    "int": parse_integer,
}
