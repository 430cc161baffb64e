"""Entry points that build a single model from the history in `data_dir`, write it and read it back.

Models are written to a new warehouse in the shared scratch directory; `data_dir` is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticket_marts.defaults import CALENDAR_DAYS, CALENDAR_END
from ticket_marts.helpdesk import AsOf, open_helpdesk
from ticket_marts.models.calendar import write_calendar_to_inbox, rolling_calendar
from ticket_marts.models.facts import feedback_per_ticket
from ticket_marts.sources.history import read_holidays
from ticket_marts.storage.scratch import new_scratch_path
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    DIM_AGENTS,
    DIM_CALENDAR,
    DIM_DEPARTMENTS,
    FACT_TICKETS,
    SUPPORT_DAILY,
    SURVEYS,
    TICKETS,
    Table,
)


def tickets_clean(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Return the current cleaned tickets with durations, SLA target and breach flag."""
    return _stored(open_helpdesk(spark, data_dir, as_of).clean(TICKETS), TICKETS.clean)


def surveys_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current survey responses that have a valid rating."""
    return _stored(open_helpdesk(spark, data_dir).surveys, SURVEYS.clean)


def agents_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current agents, with the source roster of each record."""
    return _stored(open_helpdesk(spark, data_dir).agents, AGENTS.clean)


def departments_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current departments, with the source file of each SLA."""
    return _stored(open_helpdesk(spark, data_dir).departments, DEPARTMENTS.clean)


def calendar_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current calendar, with the source file of each date."""
    return _stored(open_helpdesk(spark, data_dir).calendar, CALENDAR.clean)


def dim_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent dimension."""
    return _stored(open_helpdesk(spark, data_dir).agents, AGENTS.clean, DIM_AGENTS)


def dim_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension."""
    return _stored(
        open_helpdesk(spark, data_dir).departments, DEPARTMENTS.clean, DIM_DEPARTMENTS
    )


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension."""
    return _stored(
        open_helpdesk(spark, data_dir).calendar, CALENDAR.clean, DIM_CALENDAR
    )


def survey_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey feedback per ticket id, including ids with no ticket in the warehouse."""
    return feedback_per_ticket(open_helpdesk(spark, data_dir).surveys)


def fact_tickets(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Return the ticket fact table with dates, durations, SLA outcome and survey feedback."""
    return _stored(open_helpdesk(spark, data_dir, as_of).fact, FACT_TICKETS)


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    end: date = CALENDAR_END,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Return the rolling calendar with weekends and holidays, and write it as CSV for ingestion."""
    calendar = rolling_calendar(read_holidays(spark, data_dir), end, days)
    write_calendar_to_inbox(calendar, new_scratch_path(spark, "deliveries"))
    return calendar


def _stored(df: DataFrame, *tables: Table) -> DataFrame:
    """Round-trip `df` through each table in order and return the contents of the last one."""
    spark = df.sparkSession
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for table in tables:
        warehouse.replace(table, df)
        df = warehouse.read(table)
    return df
