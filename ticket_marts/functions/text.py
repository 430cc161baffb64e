"""Normalization of categorical values and team names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, replace, upper

UNKNOWN = "UNKNOWN"

# Expected values for each categorical column after cleaning.
ALLOWED_VALUES = {
    "priority": ("LOW", "MEDIUM", "HIGH", "URGENT"),
    "status": ("OPEN", "PENDING", "RESOLVED", "CLOSED"),
    "feedback_sentiment": ("POSITIVE", "NEUTRAL", "NEGATIVE"),
}

# All Unicode whitespace characters; U+3000 (ideographic space) has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def clean_category(text: Column | str) -> Column:
    """Trim and uppercase a priority, status or sentiment.

    Only null becomes UNKNOWN. Unexpected values are preserved so they can be found and fixed.
    """
    return coalesce(upper(lower(strip(text))), lit(UNKNOWN))


def clean_team_name(text: Column | str) -> Column:
    """Trim and uppercase a team name, replacing spaces with underscores and null with UNKNOWN."""
    return coalesce(replace(upper(strip(text)), lit(" "), lit("_")), lit(UNKNOWN))
