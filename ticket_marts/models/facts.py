"""Ticket fact table: one row per current ticket, with its dates and survey feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticket_marts.tables import FACT_TICKETS

FEEDBACK_COLUMNS = ("customer_rating", "feedback_sentiment")


def with_dates(tickets: DataFrame) -> DataFrame:
    """Add the creation and resolution dates."""
    return tickets.withColumns(
        {
            "created_date": col("created_at").cast("date"),
            "resolved_date": col("resolved_at").cast("date"),
        }
    )


def feedback_per_ticket(surveys: DataFrame) -> DataFrame:
    """Return each ticket's max rating and lexicographic max sentiment, aggregated independently."""
    return surveys.groupBy("ticket_id").agg(
        *(F.max(name).alias(name) for name in FEEDBACK_COLUMNS)
    )


def with_feedback(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Add survey feedback. Surveys are aggregated per ticket first to avoid join fan-out."""
    return tickets.join(feedback_per_ticket(surveys), "ticket_id", "left")


def build_ticket_fact(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Build the fact table from the staged tickets and surveys."""
    return with_feedback(with_dates(tickets), surveys).select(*FACT_TICKETS.columns)
