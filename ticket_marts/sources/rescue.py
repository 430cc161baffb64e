"""Lenient parsing for deliveries that would otherwise be rejected for a malformed value.

Structural errors, such as an unknown column or an unclosed quote, still reject the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticket_marts.functions.parsing import (
    parse_date,
    parse_number,
    parse_timestamp,
    truncate_to_integer,
)
from ticket_marts.functions.rules import is_valid_rating
from ticket_marts.sources.deliveries import Parser, validate_deliveries
from ticket_marts.tables import (
    ARRIVAL_TYPES,
    CALENDAR,
    DEPARTMENTS,
    SURVEYS,
    TICKETS,
    Entity,
)


def rescue_tickets(deliveries: DataFrame) -> DataFrame:
    """Read tickets, setting malformed timestamps to null; `bad_values` counts them per record."""
    timestamp_parsers = dict.fromkeys(
        ["created_at", "first_response_at", "resolved_at"], parse_timestamp
    )
    return _read_lenient(deliveries, TICKETS, **timestamp_parsers)


def rescue_departments(deliveries: DataFrame) -> DataFrame:
    """Read departments, truncating SLA hours to integers and using 0 if missing or malformed."""
    records = _read_lenient(deliveries, DEPARTMENTS, sla_hours=truncate_to_integer)
    return records.fillna(0, subset=["sla_hours"]).drop("bad_values")


def rescue_calendar(deliveries: DataFrame) -> DataFrame:
    """Read calendar records, setting malformed dates to null."""
    return _read_lenient(deliveries, CALENDAR, calendar_date=parse_date).drop(
        "bad_values"
    )


def rescue_surveys(deliveries: DataFrame) -> DataFrame:
    """Read surveys with an in-range rating, setting malformed timestamps to null.

    Ratings are truncated to integers after the range check.
    """
    records = _read_lenient(
        deliveries, SURVEYS, customer_rating=parse_number, submitted_at=parse_timestamp
    )
    rating = col("customer_rating")
    valid_records = records.filter(is_valid_rating(rating))
    return valid_records.withColumn("customer_rating", rating.cast("int")).drop(
        "bad_values"
    )


def _read_lenient(
    deliveries: DataFrame, entity: Entity, **lenient_parsers: Parser
) -> DataFrame:
    records = validate_deliveries(deliveries, entity, lenient_parsers).records
    return records.select(*ARRIVAL_TYPES, *entity.columns, "bad_values")
