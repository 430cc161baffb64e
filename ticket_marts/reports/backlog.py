"""End-of-day open backlog reports by ticket, department and age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lead, row_number, when

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.rules import enters_backlog
from ticket_marts.models.daily import (
    calendar_days,
    flow_events,
    flow_totals,
    on_calendar,
)
from ticket_marts.operators.days import DaySet
from ticket_marts.session import get_shuffle_partitions
from ticket_marts.storage.scratch import materialize

# Inclusive (min, max) age in days for each band.
AGE_BANDS = {
    "age_0_1": (0, 1),
    "age_2_7": (2, 7),
    "age_8_30": (8, 30),
    "age_over_30": (31, None),
}


def open_tickets_by_day(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per day and ticket open at end of day; days with none get a row of nulls.

    `tickets` is scanned once. Tickets that were ever open are materialized and evenly repartitioned
    before being exploded by day, so the result, which is far larger than the fact table, is never
    shuffled. Days with no open tickets are derived from the running backlog.
    """
    days = calendar_days(calendar)
    id_cols = ("ticket_id", "department_id", "agent_id")
    ever_open = materialize(
        tickets.filter(enters_backlog()).select(
            *id_cols, "created_date", "resolved_date"
        ),
        "open",
    )
    open_days = DaySet(days).between(col("created_date"), col("resolved_date"))
    ticket_days = (
        ever_open.repartition(get_shuffle_partitions(tickets.sparkSession), "ticket_id")
        .withColumn("support_date", explode(open_days))
        .withColumn("age_days", datediff("support_date", "created_date"))
        .select("support_date", *id_cols, "age_days")
    )
    totals = flow_events(ever_open).groupBy("support_date").agg(*flow_totals())
    empty_days = (
        on_calendar(totals, days)
        .filter(col("open_backlog") == 0)
        .select("support_date")
    )
    return ticket_days.unionByName(empty_days, allowMissingColumns=True)


def backlog_by(tickets: DataFrame, calendar: DataFrame, group_col: str) -> DataFrame:
    """Return created, resolved and backlog counts per calendar day and `group_col` value.

    A group's backlog only changes on dates with activity, so it is forward-filled between them.
    The window processes one row per group and activity date.
    """
    events = flow_events(tickets.filter(all_not_null("ticket_id")))
    totals = events.groupBy(group_col, col("support_date").alias("since")).agg(
        *flow_totals()
    )
    window = Window.partitionBy(group_col).orderBy("since")
    since, day = col("since"), col("support_date")
    intervals = totals.withColumns(
        {
            "level": F.sum("backlog_change").over(window),
            "start": when(row_number().over(window) > 1, since),
            "until": lead(since).over(window),
        }
    )
    days = DaySet(calendar_days(calendar)).between(col("start"), col("until"))
    return intervals.withColumn("support_date", explode(days)).select(
        day,
        group_col,
        when(day == since, col("tickets_created"))
        .otherwise(0)
        .alias("tickets_created"),
        when(day == since, col("tickets_resolved"))
        .otherwise(0)
        .alias("tickets_resolved"),
        when(day >= since, col("level")).otherwise(0).alias("open_backlog"),
    )


def backlog_aging(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the daily backlog by age band, computed from creation-date cohorts."""
    open_count = col("open_backlog")
    cohorts = backlog_by(tickets, calendar, "created_date").filter(open_count > 0)
    age = datediff("support_date", "created_date")

    def count_in_age_band(low: int, high: int | None) -> Column:
        return F.sum(
            when(age >= low if high is None else age.between(low, high), open_count)
        )

    bands = (
        count_in_age_band(*bounds).alias(name) for name, bounds in AGE_BANDS.items()
    )
    totals = cohorts.groupBy("support_date").agg(
        F.sum(open_count).alias("open_backlog"),
        *bands,
        F.max(age).alias("oldest_age_days"),
    )
    daily_totals = calendar_days(calendar).join(totals, "support_date", "left")
    return daily_totals.fillna(0, subset=["open_backlog", *AGE_BANDS])
