"""Named queries that dry-run the batch jobs and return their output.

Each runs the real job on the history and pending deliveries in `data_dir`, but writes to a new
path in the shared scratch directory. This previews the next nightly run without modifying
existing data. Failed schema tests and survey requests are logged and the result is still
returned; with `strict` they are raised instead.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ticket_marts import defaults
from ticket_marts.defaults import AS_OF, RUN_AS_OF
from ticket_marts.functions.clock import timestamp_ntz_lit
from ticket_marts.functions.measures import breach_count, ticket_count
from ticket_marts.helpdesk import open_helpdesk
from ticket_marts.operators.versions import ingested_before
from ticket_marts.plans import export, run_log
from ticket_marts.plans.daily import failures_logged, load_and_stage, run_daily
from ticket_marts.plans.rebuild import publish_marts, rebuild_staging, verify_marts
from ticket_marts.sources.survey_service import SurveyService
from ticket_marts.storage.scratch import materialize, new_scratch_path
from ticket_marts.storage.warehouse import BASE_TABLES, Warehouse
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    MART_TABLES,
    QUALITY_REPORT,
    SCHEMA_TEST_REPORT,
    SUPPORT_DAILY,
    SURVEYS,
    TICKETS,
    Entity,
    Table,
)


class _SimulatedInterruption(Exception):
    """Raised to simulate an interrupted run."""


def schema_test_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Publish the star schema, run the twelve schema tests and return their results."""
    warehouse = _build_published_warehouse(spark, data_dir, as_of)
    with failures_logged(strict):
        verify_marts(warehouse)
    return warehouse.read(SCHEMA_TEST_REPORT)


def load_stage_check(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_AS_OF,
    service: SurveyService | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load and stage pending deliveries and survey responses, then return the quality report."""
    warehouse = Warehouse.trial(spark, data_dir)
    with failures_logged(strict):
        load_and_stage(warehouse, data_dir, as_of, service)
    return warehouse.read(QUALITY_REPORT)


def export_fact_by_month(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    month: str = defaults.OPEN_MONTH,
) -> DataFrame:
    """Export the ticket fact table, re-export `month` and return monthly counts from the files."""
    fact = materialize(open_helpdesk(spark, data_dir, as_of).fact, "fact")
    export_path = new_scratch_path(spark, "export")
    export.export_months(fact, export_path)
    export.export_months(fact, export_path, [month])
    by_month = export.read_export(spark, export_path).groupBy(export.MONTH_COLUMN)
    rated_count = count("customer_rating").alias("rated_tickets")
    return by_month.agg(ticket_count(), breach_count(), rated_count)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, duration and failure message of each logged run, including killed runs."""
    return run_log.run_history(run_log.read_run_log(spark, data_dir))


def _build_published_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Warehouse:
    warehouse = Warehouse.trial(spark, data_dir)
    rebuild_staging(warehouse, as_of)
    publish_marts(warehouse)
    return warehouse
