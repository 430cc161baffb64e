"""Forecast daily ticket volume per department for staffing.

The forecast takes the overall weekday baseline, scales it to the level of the last two weeks,
applies a holiday factor and allocates it by department share. Weekly seasonality is estimated
across all departments because small departments are too noisy on their own. The full history is
used, exponentially weighted with a four-week half-life. Days with much higher volume than the same
weekday in surrounding weeks are flagged as incidents and excluded as outliers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lit,
    percentile,
    sequence,
    sqrt,
    weekday,
    when,
)

from ticket_marts.functions.measures import safe_divide, ticket_count, total
from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.learning.features import filter_valid_tickets
from ticket_marts.operators.joins import with_share
from ticket_marts.storage.scratch import materialize

HALF_LIFE_DAYS = 28
NEARBY_WEEKS = 4
LEVEL_DAYS = 14
# Incident threshold as a multiple of the weekday's median volume, before adding a noise margin.
INCIDENT_RATIO = 1.3


def forecast_volume(
    tickets: DataFrame,
    departments: DataFrame,
    calendar: DataFrame,
    start: date,
    days: int,
) -> DataFrame:
    """Return `predicted_tickets`, fitted on all days before `start`, with `actual_tickets`."""
    day = col("day")
    end = start + timedelta(days - 1)
    daily_counts = materialize(
        filter_valid_tickets(tickets)
        .filter(col("created_date") <= end)
        .groupBy("department_id", col("created_date").alias("day"))
        .agg(ticket_count()),
        "daily-volume",
    )
    history = daily_counts.filter(day < start)
    timeline = materialize(
        _build_daily_timeline(history, calendar, start, end), "timeline"
    )

    non_incident_history = history.join(timeline.filter("incident"), "day", "left_anti")
    volumes = non_incident_history.groupBy("department_id").agg(
        _recency_weighted_sum(col("tickets"), start).alias("tickets")
    )
    shares = with_share(volumes, "tickets")
    forecast_day = explode(sequence(lit(start), lit(end))).alias("day")
    return (
        departments.filter(all_not_null("department_id"))
        .select("department_id", forecast_day)
        .join(_expected_volume(timeline, start), "day")
        .join(shares.drop("tickets"), "department_id", "left")
        .join(daily_counts, ["department_id", "day"], "left")
        .select(
            "department_id",
            day.alias("forecast_date"),
            null_to_zero("tickets").alias("actual_tickets"),
            null_to_zero(F.round(col("expected") * col("share"), 6)).alias(
                "predicted_tickets"
            ),
        )
    )


def _build_daily_timeline(
    history: DataFrame, calendar: DataFrame, start: date, end: date
) -> DataFrame:
    """Build a date spine through `end` with each weekday's rolling median volume as `usual`.

    Dates before `start` also have a `tickets` count and an `incident` flag.
    """
    day, baseline = col("day"), col("usual")
    date_range = sequence(coalesce(F.min(day), lit(start)), lit(end))
    date_spine = history.agg(date_range.alias("days")).select(
        explode("days").alias("day")
    )
    holidays = calendar.select(col("calendar_date").alias("day"), "is_holiday")
    volumes = (
        date_spine.join(history.groupBy("day").agg(total("tickets")), "day", "left")
        .join(holidays, "day", "left")
        .fillna(False, subset=["is_holiday"])
        .withColumn("tickets", when(day < start, null_to_zero("tickets")))
    )
    non_holiday_volume = when(~col("is_holiday"), col("tickets"))
    weekday_window = Window.partitionBy(weekday(day)).orderBy(day)
    centered_window = weekday_window.rowsBetween(-NEARBY_WEEKS, NEARBY_WEEKS)
    weekday_median = percentile(non_holiday_volume, 0.5).over(centered_window)
    # The square root term allows for Poisson noise, which is relatively large at low volumes.
    is_incident = col("tickets") > baseline * INCIDENT_RATIO + 3 * sqrt(baseline + 1)
    return volumes.withColumn("usual", weekday_median).withColumn(
        "incident", is_incident
    )


def _expected_volume(timeline: DataFrame, start: date) -> DataFrame:
    """Return the `expected` daily ticket volume across all departments."""
    day = col("day")
    tickets = col("tickets")
    is_holiday = col("is_holiday")
    is_regular_day = ~col("incident") & ~is_holiday
    with_weekday = timeline.withColumn("weekday", weekday(day))
    weekday_baseline = (
        with_weekday.filter(is_regular_day)
        .groupBy("weekday")
        .agg(
            safe_divide(
                _recency_weighted_sum(tickets, start),
                _recency_weighted_sum(lit(1), start),
            ).alias("typical")
        )
    )
    with_baseline = with_weekday.join(weekday_baseline, "weekday", "left")

    recent_days = with_baseline.filter(
        is_regular_day & (day >= start - timedelta(LEVEL_DAYS))
    )
    level_factor = recent_days.agg(
        safe_divide(F.sum(tickets), F.sum("typical"))
    ).scalar()
    holidays = timeline.filter(~col("incident") & is_holiday)
    holiday_factor = holidays.agg(
        safe_divide(
            _recency_weighted_sum(tickets, start),
            _recency_weighted_sum(col("usual"), start),
        )
    ).scalar()
    factor = coalesce(level_factor, lit(1.0)) * coalesce(
        when(is_holiday, holiday_factor), lit(1.0)
    )
    return with_baseline.select(day, (col("typical") * factor).alias("expected"))


def _recency_weighted_sum(value: Column, start: date) -> Column:
    """Sum a daily value with exponential decay, giving recent days more weight."""
    return F.sum(value * F.pow(0.5, datediff(lit(start), "day") / HALF_LIFE_DAYS))
