"""Features shared by the ticket models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, hour, weekday

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.text import clean_category
from ticket_marts.operators.versions import earliest_per_key
from ticket_marts.tables import TICKETS

ARRIVAL_FEATURES = (
    "department_id",
    "agent_id",
    "priority",
    "channel",
    "issue_type",
    "weekday",
    "shift",
)
_SHIFT_HOURS = 6


def extract_arrival_features(raw_tickets: DataFrame) -> DataFrame:
    """Extract categorical features from each ticket's earliest version to avoid target leakage."""
    return earliest_per_key(raw_tickets, TICKETS.key).select(
        TICKETS.key,
        "department_id",
        "agent_id",
        clean_category("priority").alias("priority"),
        "channel",
        "issue_type",
        weekday(col("created_at").cast("date")).cast("string").alias("weekday"),
        floor(hour("created_at") / _SHIFT_HOURS).cast("string").alias("shift"),
    )


def filter_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets with a non-null ID and creation timestamp."""
    return tickets.filter(all_not_null(TICKETS.key, "created_at"))
