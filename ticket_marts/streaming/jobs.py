"""Factory for streaming jobs that read a warehouse's raw tables and write to its `live` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticket_marts.models.staging import clean_calendar, clean_departments
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.streaming.daily import DailyBacklog, DailySatisfaction
from ticket_marts.streaming.feedback import TicketFeedback, union_feedback_streams
from ticket_marts.streaming.live_table import LiveTable, read_raw_stream
from ticket_marts.streaming.quality import LoadQuality
from ticket_marts.streaming.tickets import CurrentTickets, SlaAlerts
from ticket_marts.tables import CALENDAR, DEPARTMENTS, SURVEYS, TICKETS

LIVE_TABLES = (
    "current_tickets",
    "daily_backlog",
    "sla_alerts",
    "ticket_surveys",
    "daily_csat",
    "quality_monitor",
)


def build_live_table(warehouse: Warehouse, name: str) -> tuple[LiveTable, DataFrame]:
    """Build the named streaming job and its input stream.

    Departments and the calendar are read from the append-only raw layer, so that a micro-batch
    never sees a partially written staging table during the nightly rebuild.
    """
    spark = warehouse.spark
    folder = f"{warehouse.location}/live/{name}"
    read_raw = warehouse.history
    warehouse.create()
    ticket_stream = read_raw_stream(
        spark, warehouse.merged_files(TICKETS.raw).pattern, TICKETS
    )
    survey_stream = read_raw_stream(
        spark, warehouse.merged_files(SURVEYS.raw).pattern, SURVEYS
    )
    match name:
        case "current_tickets":
            return CurrentTickets(spark, folder), ticket_stream
        case "daily_backlog":
            return (
                DailyBacklog(spark, folder, lambda: clean_calendar(read_raw(CALENDAR))),
                ticket_stream,
            )
        case "sla_alerts":
            return (
                SlaAlerts(
                    spark, folder, lambda: clean_departments(read_raw(DEPARTMENTS))
                ),
                ticket_stream,
            )
        case "ticket_surveys":
            return TicketFeedback(spark, folder), union_feedback_streams(
                ticket_stream, survey_stream
            )
        case "daily_csat":
            return DailySatisfaction(spark, folder), survey_stream
        case "quality_monitor":
            return LoadQuality(spark, folder, read_raw), ticket_stream
    raise ValueError(f"unknown live table: {name}")
