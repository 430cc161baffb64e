"""Range queries over a set of dates, without a cross join between rows and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    datediff,
    flatten,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


class DaySet:
    """The distinct non-null dates of a single-column DataFrame, which need not be contiguous.

    A scalar subquery builds two arrays: the sorted dates, and a cumulative count of them for every
    calendar day in their range. Array sizes are bounded by that range rather than the row count,
    and each query takes only a few array lookups per row.
    """

    def __init__(self, dates: DataFrame):
        (date_col,) = dates.columns
        days = col("days")

        def forward_fill_count(day: Column, index: Column) -> Column:
            gap = datediff(get(days, index + 1), day)
            return array_repeat(index + 1, coalesce(gap, lit(1)))

        cumulative_counts = flatten(transform(days, forward_fill_count)).alias("counts")
        sorted_dates = dates.agg(sort_array(collect_set(date_col)).alias("days"))
        date_index = sorted_dates.select(struct(days, cumulative_counts)).scalar()
        self._days = date_index["days"]
        self._counts = date_index["counts"]

    def count_before(self, date: Column) -> Column:
        """Return the number of dates in the set strictly before `date`, or 0 if it is null."""
        offset = datediff(date, get(self._days, 0))
        count = try_element_at(self._counts, least(offset, size(self._counts)))
        return when(offset > 0, count).otherwise(0)

    def contains(self, date: Column) -> Column:
        """Return whether `date` is in the set."""
        return (
            get(self._days, self.count_before(date)).eqNullSafe(date) & date.isNotNull()
        )

    def between(self, start: Column, end: Column) -> Column:
        """Return the set's dates in `[start, end)`. A null bound leaves that side unbounded."""
        start_index = self.count_before(start)
        end_index = when(end.isNull(), size(self._days)).otherwise(
            self.count_before(end)
        )
        return F.slice(
            self._days, start_index + 1, greatest(end_index - start_index, lit(0))
        )
