"""Staging models: deduplicate to the latest version of each key, then clean it.

Deduplication runs before validation, so an invalid update never causes a fallback to an
older version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticket_marts.functions.clock import (
    date_parts,
    elapsed_minutes,
    is_business_day,
    timestamp_ntz_lit,
)
from ticket_marts.functions.nulls import null_to_zero
from ticket_marts.functions.rules import is_valid_rating, sla_breached
from ticket_marts.functions.text import clean_category, clean_team_name
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.versions import latest_per_key
from ticket_marts.tables import AGENTS, CALENDAR, DEPARTMENTS, SURVEYS, TICKETS


def clean_agents(raw: DataFrame) -> DataFrame:
    """Return each agent's latest record with a normalized team name, including inactive agents."""
    agents = latest_per_key(raw, AGENTS.key).withColumn(
        "team_name", clean_team_name("team_name")
    )
    return agents.select(*AGENTS.clean.columns)


def clean_departments(raw: DataFrame) -> DataFrame:
    """Return each department's latest record, defaulting null SLA hours to 0."""
    departments = latest_per_key(raw, DEPARTMENTS.key).withColumn(
        "sla_hours", null_to_zero("sla_hours")
    )
    return departments.select(*DEPARTMENTS.clean.columns)


def clean_calendar(raw: DataFrame) -> DataFrame:
    """Return each date's latest record with derived attributes. Source flags are not validated."""
    derived = {
        **date_parts(col("calendar_date")),
        "business_day_flag": is_business_day(col("is_weekend"), col("is_holiday")),
    }
    return (
        latest_per_key(raw, CALENDAR.key)
        .withColumns(derived)
        .select(*CALENDAR.clean.columns)
    )


def clean_surveys(raw: DataFrame) -> DataFrame:
    """Return each survey's latest version, dropping those without a valid rating."""
    return filter_valid_answers(latest_per_key(raw, SURVEYS.key)).select(
        *SURVEYS.clean.columns
    )


def clean_tickets(raw: DataFrame, departments: DataFrame, as_of: datetime) -> DataFrame:
    """Return each ticket's latest version with its durations, SLA target and breach flag."""
    tickets = with_durations(with_clean_labels(latest_per_key(raw, TICKETS.key)))
    return with_sla_outcome(tickets, departments, as_of).select(*TICKETS.clean.columns)


def filter_valid_answers(surveys: DataFrame) -> DataFrame:
    """Keep the responses with a valid rating and normalize their sentiment."""
    valid_surveys = surveys.filter(is_valid_rating(col("customer_rating")))
    return valid_surveys.withColumn(
        "feedback_sentiment", clean_category("feedback_sentiment")
    )


def with_clean_labels(tickets: DataFrame) -> DataFrame:
    """Normalize the priority and status values."""
    return tickets.withColumns(
        {name: clean_category(name) for name in ("priority", "status")}
    )


def with_durations(tickets: DataFrame) -> DataFrame:
    """Add the elapsed minutes from creation to first response and to resolution."""
    created_at = col("created_at")
    return tickets.withColumns(
        {
            "first_response_minutes": elapsed_minutes(
                created_at, col("first_response_at")
            ),
            "resolution_minutes": elapsed_minutes(created_at, col("resolved_at")),
        }
    )


def with_sla_target(tickets: DataFrame, departments: DataFrame) -> DataFrame:
    """Set `sla_target_hours` to the department's current SLA hours, or 0 if there is no match.

    The join is null-safe: a department record with a null id applies to tickets with no department.
    """
    targets = departments.select("department_id", "sla_hours")
    joined = lookup(tickets, targets, "department_id", nulls_match=True)
    return joined.withColumn("sla_target_hours", null_to_zero("sla_hours")).drop(
        "sla_hours"
    )


def with_sla_outcome(
    tickets: DataFrame, departments: DataFrame, as_of: datetime
) -> DataFrame:
    """Set the SLA target and breach flag. `as_of` determines open ticket age but filters no rows."""
    is_breached = sla_breached(col("sla_target_hours"), timestamp_ntz_lit(as_of))
    return with_sla_target(tickets, departments).withColumn(
        "sla_breached_flag", is_breached
    )
