"""SLA compliance reports: breaches, at-risk tickets and outcomes under alternative SLA rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    make_dt_interval,
    row_number,
    trunc,
    when,
    year,
)

from ticket_marts.functions.clock import (
    hours_interval,
    interval_to_hours,
    timestamp_ntz_lit,
)
from ticket_marts.functions.measures import (
    breach_rate,
    sla_compliance_metrics,
    mean,
    mean_durations,
    ticket_count,
)
from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.functions.rules import (
    due_at,
    is_overdue,
    response_breached,
    sla_breached,
)
from ticket_marts.operators.as_of import join_as_of
from ticket_marts.operators.days import DaySet
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.versions import latest_per_key


def by_department(tickets: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the ticket count, breach count and breach rate for each department with tickets."""
    totals = tickets.groupBy("department_id").agg(*sla_compliance_metrics())
    enriched = totals.join(departments, "department_id", "left")
    return enriched.select("department_id", "department_name", *totals.columns[1:])


def by_department_day(tickets: DataFrame) -> DataFrame:
    """Return daily compliance per department, dating breaches by creation rather than deadline."""
    return tickets.groupBy("department_id", "created_date").agg(
        *sla_compliance_metrics()
    )


def by_business_day(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return compliance and mean durations by the creation date's business day flag.

    The flag is null for dates missing from the calendar.
    """
    day_flags = calendar.select(
        col("calendar_date").alias("created_date"), "business_day_flag"
    )
    enriched = lookup(tickets, day_flags, "created_date")
    return enriched.groupBy("business_day_flag").agg(
        *sla_compliance_metrics(), *mean_durations()
    )


def top_breaching_agents(tickets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each department's `top_n` agents by breach count, breaking ties by lowest ID."""
    grouped = tickets.filter(all_not_null("agent_id")).groupBy(
        "department_id", "agent_id"
    )
    breaching_agents = grouped.agg(*sla_compliance_metrics()).filter(
        col("sla_breach_count") > 0
    )
    rank_window = Window.partitionBy("department_id").orderBy(
        desc("sla_breach_count"), "agent_id"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = breaching_agents.select(
        "department_id", rank, *breaching_agents.columns[1:]
    )
    return ranked.filter(col("place") <= top_n)


def monthly_scorecard(tickets: DataFrame) -> DataFrame:
    """Rank departments by monthly breach rate and add the previous calendar month's metrics."""
    month = trunc("created_date", "month").alias("month_start")
    totals = (
        tickets.filter(all_not_null("created_date"))
        .groupBy(month, "department_id")
        .agg(ticket_count(), breach_rate(), mean("customer_rating"))
    )
    month_index = year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("department_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "previous_tickets": null_to_zero(F.max("tickets").over(prev_month_window)),
            "previous_breach_rate": F.max("breach_rate").over(prev_month_window),
            "place": F.rank().over(
                Window.partitionBy("month_start").orderBy("breach_rate")
            ),
        }
    )


def open_ticket_ages(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Return the deadline and age of tickets with a null `resolved_at`, regardless of status."""
    target = col("sla_target_hours")
    as_of_ts = timestamp_ntz_lit(as_of)
    return tickets.filter(
        col("created_at").isNotNull() & col("resolved_at").isNull()
    ).select(
        "ticket_id",
        "department_id",
        "agent_id",
        "priority",
        target,
        due_at(target).alias("due_at"),
        interval_to_hours(as_of_ts - col("created_at")).alias("ticket_age_hours"),
        is_overdue(target, as_of_ts).alias("overdue"),
    )


def first_responses(
    tickets: DataFrame, target_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Check each ticket against its department's latest response target, which defaults to 0."""
    latest_targets = latest_per_key(target_history, "department_id")
    targets = latest_targets.select("department_id", "response_target_minutes")
    target = null_to_zero("response_target_minutes")
    return lookup(tickets, targets, "department_id", nulls_match=True).select(
        "ticket_id",
        "department_id",
        "agent_id",
        "first_response_minutes",
        target.alias("response_target_minutes"),
        response_breached(target, timestamp_ntz_lit(as_of)).alias(
            "response_breached_flag"
        ),
    )


def business_time_outcomes(
    tickets: DataFrame, calendar: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each ticket's SLA outcome, excluding time on the calendar's non-business days."""
    non_business_days = DaySet(
        calendar.filter(~col("business_day_flag")).select("calendar_date")
    )

    def non_business_time_until(timestamp: Column) -> Column:
        day = timestamp.cast("date")
        partial_day = when(
            non_business_days.contains(day), timestamp - day.cast("timestamp_ntz")
        )
        full_days = make_dt_interval(days=non_business_days.count_before(day))
        return full_days + coalesce(partial_day, make_dt_interval())

    start = col("created_at")
    end = coalesce("resolved_at", timestamp_ntz_lit(as_of))
    ticket_durations = tickets.withColumns(
        {
            "elapsed": when(end >= start, end - start),
            "off": non_business_time_until(end) - non_business_time_until(start),
        }
    )
    business_time = col("elapsed") - col("off")
    target = col("sla_target_hours")
    return ticket_durations.select(
        "ticket_id",
        interval_to_hours(col("elapsed")).alias("elapsed_hours"),
        interval_to_hours(business_time).alias("business_hours"),
        target,
        when(business_time > hours_interval(target), 1)
        .otherwise(0)
        .alias("business_breached_flag"),
    )


def outcomes_at_creation(
    tickets: DataFrame, raw_departments: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate each ticket against both the SLA target known at creation and the current target.

    Tickets that predate a department's earliest record use that record's target.
    """
    joined = join_as_of(
        tickets.select("ticket_id", "department_id", "created_at", "resolved_at"),
        raw_departments,
        key="department_id",
        time="created_at",
        value="sla_hours",
    )
    target_at_creation = null_to_zero(coalesce("in_force", "earliest")["sla_hours"])
    current_target = null_to_zero("latest.sla_hours")
    return joined.select(
        "ticket_id",
        "department_id",
        target_at_creation.alias("target_at_creation"),
        sla_breached(target_at_creation, timestamp_ntz_lit(as_of)).alias(
            "breached_at_creation"
        ),
        current_target.alias("sla_target_hours"),
        sla_breached(current_target, timestamp_ntz_lit(as_of)).alias(
            "sla_breached_flag"
        ),
    )
