"""Named queries that parse pending deliveries leniently to preview recoverable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticket_marts.sources import rescue
from ticket_marts.sources.inbox import read_inbox
from ticket_marts.tables import CALENDAR, DEPARTMENTS, SURVEYS, TICKETS


def lenient_ticket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending ticket records, setting malformed timestamps to null."""
    return rescue.rescue_tickets(read_inbox(spark, data_dir, TICKETS))


def lenient_survey_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending survey records with a valid rating, setting malformed timestamps to null."""
    return rescue.rescue_surveys(read_inbox(spark, data_dir, SURVEYS))


def lenient_department_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending department records, coercing the SLA to whole hours."""
    return rescue.rescue_departments(read_inbox(spark, data_dir, DEPARTMENTS))


def lenient_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending calendar records, setting malformed dates to null."""
    return rescue.rescue_calendar(read_inbox(spark, data_dir, CALENDAR))
