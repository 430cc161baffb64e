"""Generate the rolling business calendar that the warehouse ingests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, lit

from ticket_marts.functions.clock import is_weekend
from ticket_marts.storage.appends import isolated_append_writer
from ticket_marts.tables import CALENDAR


def rolling_calendar(holidays: DataFrame, end: date, days: int) -> DataFrame:
    """Return one row per date from `end - days` through `end`, with weekend and holiday flags."""
    if days < 0:
        raise ValueError("days must not be negative")
    calendar_date = date_sub(lit(end), col("id").cast("int")).alias("calendar_date")
    dates = holidays.sparkSession.range(days + 1, numPartitions=1).select(calendar_date)
    return dates.join(
        holidays, col("calendar_date") == col("holiday_date"), "left"
    ).select(
        "calendar_date",
        is_weekend(col("calendar_date")).alias("is_weekend"),
        col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


def write_calendar_to_inbox(calendar: DataFrame, data_dir: str) -> None:
    """Append the calendar to the inbox in `data_dir` as one date-sorted CSV file with a header."""
    sorted_df = (
        calendar.select(*CALENDAR.columns)
        .coalesce(1)
        .sortWithinPartitions("calendar_date")
    )
    isolated_append_writer(sorted_df).csv(
        f"{data_dir}/{CALENDAR.inbox}",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
