"""Full rebuilds and validation of the staging and mart layers.

Each step reads only its upstream layer, so any step can be run independently or rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from ticket_marts.helpdesk import Helpdesk
from ticket_marts.models.daily import support_daily
from ticket_marts.models.facts import build_ticket_fact
from ticket_marts.models.staging import clean_tickets
from ticket_marts.plans.parallel import run_in_parallel
from ticket_marts.quality.checks import CHECKED, check_staging
from ticket_marts.quality.schema_tests import require_passed, run_schema_tests
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import (
    DEPARTMENTS,
    DIM_CALENDAR,
    DIMENSIONS,
    ENTITIES,
    FACT_TICKETS,
    MART_TABLES,
    QUALITY_REPORT,
    SCHEMA_TEST_REPORT,
    SUPPORT_DAILY,
    SURVEYS,
    TICKETS,
    Entity,
)

log = logging.getLogger(__name__)


def rebuild_staging(
    warehouse: Warehouse, as_of: datetime, entities: Collection[Entity] = ENTITIES
) -> None:
    """Rebuild staging tables from the full raw history, so late-arriving rows restate past data.

    Dimensions are built first because tickets get their SLA targets from the staged departments.
    """
    helpdesk = Helpdesk(warehouse.history, as_of)

    def stage_entity(entity: Entity) -> None:
        if entity is TICKETS:
            df = clean_tickets(
                helpdesk.raw(TICKETS), warehouse.read(DEPARTMENTS.clean), as_of
            )
        else:
            df = helpdesk.clean(entity)
        warehouse.replace(entity.clean, df, as_of)

    run_in_parallel(
        warehouse.spark, stage_entity, [e for e in entities if e in DIMENSIONS]
    )
    run_in_parallel(
        warehouse.spark, stage_entity, [e for e in entities if e not in DIMENSIONS]
    )


def report_quality(warehouse: Warehouse) -> dict[str, int]:
    """Run quality checks on the staging tables, then write, log and return the violation counts."""
    staged = (warehouse.read(entity.clean) for entity in CHECKED)
    warehouse.replace(QUALITY_REPORT, check_staging(*staged))
    violations = dict(warehouse.read(QUALITY_REPORT).collect())
    for name, count in sorted(violations.items()):
        log.info("quality check %s: %d", name, count)
    return violations


def publish_marts(warehouse: Warehouse) -> None:
    """Rebuild the views, dimension tables and fact tables from the stored staging tables."""
    for entity in ENTITIES:
        warehouse.create_view(entity)
    models = {
        FACT_TICKETS: build_ticket_fact(
            warehouse.read_view(TICKETS), warehouse.read_view(SURVEYS)
        ),
        **{table: warehouse.read_view(entity) for entity, table in DIMENSIONS.items()},
    }
    as_of = warehouse.as_of(TICKETS.clean)
    run_in_parallel(
        warehouse.spark, lambda model: warehouse.replace(*model, as_of), models.items()
    )
    daily = support_daily(warehouse.read(FACT_TICKETS), warehouse.read(DIM_CALENDAR))
    warehouse.replace(SUPPORT_DAILY, daily, as_of)


def read_published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the mart layer's views and tables, keyed by name."""
    return {
        **{entity.view: warehouse.read_view(entity) for entity in ENTITIES},
        **{table.name: warehouse.read(table) for table in MART_TABLES},
    }


def verify_marts(warehouse: Warehouse) -> None:
    """Run the schema tests and write the report, then raise `SchemaTestsFailed` if any failed."""
    warehouse.replace(
        SCHEMA_TEST_REPORT, run_schema_tests(read_published_models(warehouse))
    )
    require_passed(warehouse.read(SCHEMA_TEST_REPORT).collect())
