"""Null checks and default values."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, for counts produced by an outer join or an empty sum."""
    return coalesce(value, lit(0))
