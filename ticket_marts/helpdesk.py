"""Unified access to helpdesk data models, computed from raw history or read from a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticket_marts.defaults import AS_OF
from ticket_marts.functions.clock import timestamp_ntz_lit
from ticket_marts.functions.rules import sla_breached
from ticket_marts.models import staging
from ticket_marts.models.facts import build_ticket_fact, with_dates
from ticket_marts.operators.versions import ingested_before, latest_per_key
from ticket_marts.sources.history import read_history
from ticket_marts.storage import files
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    FACT_TICKETS,
    SURVEYS,
    TICKETS,
    Entity,
    Table,
)

# Reference timestamp for open ticket ages. None selects the helpdesk's default as-of timestamp.
AsOf = datetime | None

_CLEANERS = {
    AGENTS: staging.clean_agents,
    DEPARTMENTS: staging.clean_departments,
    CALENDAR: staging.clean_calendar,
    SURVEYS: staging.clean_surveys,
}


class Helpdesk:
    """Lazy data models over raw history. Nothing is persisted; queries read only what they need."""

    def __init__(self, read_raw: Callable[[Entity], DataFrame], as_of: datetime):
        self.raw = cache(read_raw)
        self.as_of = as_of

    def clean(self, entity: Entity) -> DataFrame:
        """Return the staging DataFrame for an entity."""
        if entity is TICKETS:
            return staging.clean_tickets(
                self.raw(TICKETS), self.departments, self.as_of
            )
        return _CLEANERS[entity](self.raw(entity))

    def known_before(self, cut_off: datetime, as_of: datetime) -> Helpdesk:
        """Return a point-in-time view containing only rows ingested before `cut_off`."""
        return Helpdesk(
            lambda entity: ingested_before(self.raw(entity), cut_off), as_of
        )

    @property
    def agents(self) -> DataFrame:
        return self.clean(AGENTS)

    @property
    def departments(self) -> DataFrame:
        return self.clean(DEPARTMENTS)

    @property
    def calendar(self) -> DataFrame:
        return self.clean(CALENDAR)

    @property
    def surveys(self) -> DataFrame:
        return self.clean(SURVEYS)

    @property
    def tickets(self) -> DataFrame:
        """Ticket fact columns that require no joins, excluding SLA outcomes and survey results."""
        latest_df = staging.with_clean_labels(
            latest_per_key(self.raw(TICKETS), TICKETS.key)
        )
        return with_dates(staging.with_durations(latest_df.select(*TICKETS.columns)))

    @property
    def tickets_with_sla(self) -> DataFrame:
        """Ticket fact columns, excluding survey results."""
        return with_dates(self.clean(TICKETS))

    @property
    def fact(self) -> DataFrame:
        return build_ticket_fact(self.clean(TICKETS), self.surveys)


class PublishedHelpdesk(Helpdesk):
    """Helpdesk data models read from the tables of the latest warehouse run.

    `as_of` defaults to that run's value. Ticket ages and breach flags always use the same `as_of`.
    """

    def __init__(self, warehouse: Warehouse, as_of: AsOf = None):
        super().__init__(
            warehouse.history, as_of or warehouse.as_of(FACT_TICKETS) or AS_OF
        )
        self._warehouse = warehouse

    def clean(self, entity: Entity) -> DataFrame:
        read_table = self._aged if entity is TICKETS else self._warehouse.read
        return read_table(entity.clean)

    @property
    def tickets(self) -> DataFrame:
        return self.fact

    @property
    def fact(self) -> DataFrame:
        return self._aged(FACT_TICKETS)

    def _aged(self, table: Table) -> DataFrame:
        tickets = self._warehouse.read(table)
        if self._warehouse.as_of(table) == self.as_of:
            return tickets
        breach_flag = sla_breached(
            col("sla_target_hours"), timestamp_ntz_lit(self.as_of)
        )
        return tickets.withColumn("sla_breached_flag", breach_flag)


def open_helpdesk(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> Helpdesk:
    """Open a published warehouse or a directory of `raw_<entity>.parquet` tables."""
    if files.exists(spark, f"{data_dir}/{FACT_TICKETS.layer}/{FACT_TICKETS.name}"):
        return PublishedHelpdesk(Warehouse(spark, data_dir), as_of)
    return Helpdesk(partial(read_history, spark, data_dir), as_of or AS_OF)
