"""Ticket volume reports: distributions, arrival patterns, anomalies and dashboard KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    grouping,
    hour,
    lit,
    sqrt,
    unix_date,
    weekday,
    when,
)

from ticket_marts.functions.clock import trailing_window_end_dates
from ticket_marts.functions.measures import (
    breach_count,
    mean,
    mean_of_subtotals,
    safe_divide,
    subtotal,
    ticket_count,
    total,
)
from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.models.daily import calendar_days
from ticket_marts.operators.joins import with_share


def channel_issue_distribution(tickets: DataFrame) -> DataFrame:
    """Return ticket counts and shares by channel, issue type and both, without normalizing them."""
    channel = col("channel")
    issue = col("issue_type")
    breakdown = (
        when(grouping(issue) == 1, "channel")
        .when(grouping(channel) == 1, "issue_type")
        .otherwise("both")
    )
    counts = (
        tickets.groupingSets([[channel], [issue], [channel, issue]], channel, issue)
        .agg(breakdown.alias("breakdown"), ticket_count())
        .select("breakdown", "channel", "issue_type", "tickets")
    )
    return with_share(counts, "tickets", "breakdown")


def arrival_heatmap(tickets: DataFrame) -> DataFrame:
    """Return ticket arrivals and response times by channel, weekday (Monday is 1) and hour."""
    return (
        tickets.filter(all_not_null("created_at"))
        .groupBy(
            "channel",
            (weekday("created_date") + 1).alias("weekday_num"),
            hour("created_at").alias("hour_num"),
        )
        .agg(
            ticket_count(),
            count_if(col("first_response_at").isNull()).alias("unanswered"),
            mean("first_response_minutes"),
        )
    )


def anomaly_scores(tickets: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute z-scores of each department's daily volume against the preceding `baseline_days`.

    Dates without tickets add nothing to the sums, so they count as 0 without gap filling.
    The sums are exact, so a constant baseline has zero standard deviation and a null z-score.
    """
    dated_tickets = tickets.filter(all_not_null("created_date"))
    daily_counts = dated_tickets.groupBy("department_id", "created_date").agg(
        ticket_count()
    )
    baseline_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("created_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("tickets").cast("decimal(13,0)")
    sum_counts = null_to_zero(F.sum(count).over(baseline_window))
    sum_squares = null_to_zero(F.sum(count * count).over(baseline_window))
    daily_stats = daily_counts.withColumns(
        {
            "baseline_mean": sum_counts.cast("double") / baseline_days,
            "baseline_stddev": sqrt(
                sum_squares * baseline_days - sum_counts * sum_counts
            )
            / baseline_days,
        }
    )
    deviation = col("tickets") - col("baseline_mean")
    return daily_stats.withColumn(
        "z_score", safe_divide(deviation, col("baseline_stddev"))
    )


def rolling_kpis(
    tickets: DataFrame, calendar: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute volume, breach rate, resolution time and rating over each day's trailing windows."""
    mean_columns = ("resolution_minutes", "customer_rating")
    window_days = explode(lit(list(window_sizes)))
    daily_totals = (
        tickets.filter(all_not_null("created_date"))
        .groupBy("created_date")
        .agg(ticket_count(), breach_count(), *map(subtotal, mean_columns))
        .withColumn("span_days", window_days)
    )
    window_end_dates = trailing_window_end_dates(col("created_date"), col("span_days"))
    rolling_metrics = (
        daily_totals.withColumn("support_date", explode(window_end_dates))
        .groupBy("support_date", "span_days")
        .agg(
            total("tickets"),
            total("sla_breach_count"),
            safe_divide(F.sum("sla_breach_count"), F.sum("tickets")).alias(
                "breach_rate"
            ),
            *map(mean_of_subtotals, mean_columns),
        )
    )
    date_spine = calendar_days(calendar).withColumn("span_days", window_days)
    joined = date_spine.join(rolling_metrics, date_spine.columns, "left")
    return joined.fillna(0, subset=["tickets", "sla_breach_count"])


def kpi_cube(tickets: DataFrame) -> DataFrame:
    """Compute totals for every combination of department, priority and channel filters.

    The cube expands its input eightfold, so tickets are pre-aggregated by dimensions and customer.
    """
    dimensions = {
        "by_department": "department_id",
        "by_priority": "priority",
        "by_channel": "channel",
    }
    subtotals = tickets.groupBy(*dimensions.values(), "customer_id").agg(
        ticket_count(), breach_count(), subtotal("customer_rating")
    )
    totals = subtotals.cube(*dimensions.values()).agg(
        total("tickets"),
        count_distinct("customer_id").alias("customers"),
        total("sla_breach_count"),
        mean_of_subtotals("customer_rating"),
        *((grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
    )
    return totals.select(
        *dimensions, *(name for name in totals.columns if name not in dimensions)
    )
