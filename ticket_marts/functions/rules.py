"""Business rules for SLA breaches, the ticket backlog and valid survey ratings.

The expressions use the standard column names and are shared by all batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, make_dt_interval, nvl, when

from ticket_marts.functions.clock import hours_interval

VALID_RATINGS = range(1, 6)


def is_valid_rating(rating: Column) -> Column:
    """Return whether a rating is in the valid range, or null for a null rating."""
    return rating.between(min(VALID_RATINGS), max(VALID_RATINGS))


def due_at(target_hours: Column) -> Column:
    """Return the SLA deadline: `created_at` plus the target in calendar hours."""
    return col("created_at") + hours_interval(target_hours)


def is_resolved_late(target_hours: Column) -> Column:
    """Return whether resolution time exceeded the target; false if resolved before creation."""
    created_at = col("created_at")
    resolved_at = col("resolved_at")
    return (resolved_at >= created_at) & (
        resolved_at - created_at > hours_interval(target_hours)
    )


def is_overdue(target_hours: Column, as_of: Column) -> Column:
    """Return whether the ticket is unresolved and older than the target, regardless of status."""
    return col("resolved_at").isNull() & (
        as_of - col("created_at") > hours_interval(target_hours)
    )


def sla_breached(target_hours: Column, as_of: Column) -> Column:
    """Return 1 if resolved late or overdue, else 0. Exactly meeting the target is not a breach."""
    return when(
        is_resolved_late(target_hours) | is_overdue(target_hours, as_of), 1
    ).otherwise(0)


def response_breached(target_minutes: Column, as_of: Column) -> Column:
    """Return 1 if the first response time, or the wait so far, exceeds the target, else 0."""
    created_at = col("created_at")
    responded_at = col("first_response_at")
    wait_time = when(
        responded_at.isNull() | (responded_at >= created_at),
        nvl(responded_at, as_of) - created_at,
    )
    return when(wait_time > make_dt_interval(mins=target_minutes), 1).otherwise(0)


def enters_backlog() -> Column:
    """Return whether the ticket is open at the end of at least one day."""
    created_date = col("created_date")
    resolved_date = col("resolved_date")
    return (
        col("ticket_id").isNotNull()
        & created_date.isNotNull()
        & (resolved_date.isNull() | (resolved_date > created_date))
    )
