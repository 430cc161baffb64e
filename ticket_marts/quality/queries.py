"""Named read-only queries for data quality reports and audits."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticket_marts.defaults import PUBLISHED_AS_OF, PUBLISHED_AT
from ticket_marts.helpdesk import AsOf, open_helpdesk
from ticket_marts.operators.joins import union_all
from ticket_marts.quality import loads
from ticket_marts.sources.deliveries import read_records, verdicts
from ticket_marts.sources.inbox import read_inbox
from ticket_marts.storage.scratch import materialize
from ticket_marts.tables import (
    DIMENSIONS,
    ENTITIES,
    FACT_TICKETS,
    SURVEYS,
    TICKETS,
    Entity,
)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending deliveries and report which would be rejected and why."""
    results = _union_entity_reports(
        lambda entity: verdicts(
            read_records(read_inbox(spark, data_dir, entity), entity)
        )
    )
    return results.select("entity", "load_id", "accepted", "row_count", "reason")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per load for each raw table."""
    helpdesk = open_helpdesk(spark, data_dir)
    return _union_entity_reports(lambda entity: loads.row_counts(helpdesk.raw(entity)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving ticket counts and the maximum ingestion lag per load date."""
    return loads.late_arrivals(open_helpdesk(spark, data_dir).raw(TICKETS))


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged tickets in each load."""
    return loads.change_summary(open_helpdesk(spark, data_dir).raw(TICKETS), TICKETS)


def _union_entity_reports(build_report: Callable[[Entity], DataFrame]) -> DataFrame:
    return union_all(
        build_report(entity).select(lit(entity.name).alias("entity"), "*")
        for entity in ENTITIES
    )
