"""Aggregate expressions shared by reports, aliased to their standard column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, try_divide

DURATION_COLUMNS = ("first_response_minutes", "resolution_minutes")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator)


def total(column: str) -> Column:
    """Sum a column, keeping its name."""
    return F.sum(column).alias(column)


def mean(column: str) -> Column:
    """Compute `avg_<column>` from an exact sum, so the result is independent of row order."""
    return safe_divide(F.sum(column), count(column)).alias(f"avg_{column}")


def subtotal(column: str) -> Column:
    """Return a partial aggregate (sum and count) for `mean_of_subtotals` to roll up."""
    return struct(F.sum(column).alias("sum"), count(column).alias("count")).alias(
        column
    )


def mean_of_subtotals(column: str) -> Column:
    """Roll up subtotals into `avg_<column>` over the original rows, not a mean of group means."""
    return safe_divide(F.sum(f"{column}.sum"), F.sum(f"{column}.count")).alias(
        f"avg_{column}"
    )


def ticket_count() -> Column:
    """Return the row count as `tickets`."""
    return count("*").alias("tickets")


def breach_count() -> Column:
    """Return the number of tickets that breached their SLA as `sla_breach_count`."""
    return F.sum("sla_breached_flag").alias("sla_breach_count")


def breach_rate() -> Column:
    """Return the fraction of tickets that breached their SLA as `breach_rate`."""
    return safe_divide(F.sum("sla_breached_flag"), count("*")).alias("breach_rate")


def sla_compliance_metrics() -> list[Column]:
    """Return the ticket count, breach count and breach rate aggregates."""
    return [ticket_count(), breach_count(), breach_rate()]


def mean_durations() -> list[Column]:
    """Return the mean first response and resolution times in minutes."""
    return [mean(name) for name in DURATION_COLUMNS]
