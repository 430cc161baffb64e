"""The daily pipeline, from ingesting pending deliveries to validating the marts."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from ticket_marts.plans.ingest import LoadReport, ingest_all
from ticket_marts.plans.rebuild import (
    publish_marts,
    rebuild_staging,
    report_quality,
    verify_marts,
)
from ticket_marts.plans.run_log import logged_run
from ticket_marts.plans.survey_sync import (
    FetchFailed,
    SyncReport,
    raise_on_failures,
    sync_surveys,
)
from ticket_marts.quality.schema_tests import SchemaTestsFailed
from ticket_marts.sources.survey_service import SurveyService
from ticket_marts.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Results of the inbox loads and survey sync, plus violation counts per quality check."""

    loads: list[LoadReport]
    surveys: SyncReport | None
    violations: dict[str, int]

    def require_all_replies(self) -> None:
        """Raise `FetchFailed` if a survey request failed or its response was rejected."""
        if self.surveys:
            raise_on_failures(self.surveys.failures)


def load_and_stage(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    service: SurveyService | None = None,
) -> RunReport:
    """Ingest inbox files and survey responses, rebuild staging and run the quality checks.

    Marts are not modified. Failed survey requests raise `FetchFailed` after all steps complete.
    """
    with logged_run(warehouse, "load_stage_check"):
        report = _load_and_stage(warehouse, data_dir, as_of, service)
        report.require_all_replies()
    return report


def run_daily(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    service: SurveyService | None = None,
) -> RunReport:
    """Load, stage and check the data, then publish and test the marts. Rerun if interrupted.

    Rejected files and quality violations never fail the run. Failed schema tests and survey
    requests raise `SchemaTestsFailed` or `FetchFailed` after all steps complete, with no rollback.
    """
    with logged_run(warehouse, "daily_run"):
        report = _load_and_stage(warehouse, data_dir, as_of, service)
        publish_marts(warehouse)
        try:
            verify_marts(warehouse)
        except SchemaTestsFailed:
            with failures_logged():
                report.require_all_replies()
            raise
        report.require_all_replies()
    return report


@contextmanager
def failures_logged(strict: bool = False) -> Iterator[None]:
    """Log and suppress failures that leave a job's tables complete, or re-raise if `strict`."""
    try:
        yield
    except (SchemaTestsFailed, FetchFailed) as error:
        if strict:
            raise
        log.error("%s: %s", type(error).__name__, error)


def _load_and_stage(
    warehouse: Warehouse, data_dir: str, as_of: datetime, service: SurveyService | None
) -> RunReport:
    warehouse.create()
    loads = ingest_all(warehouse, data_dir)
    surveys = service and sync_surveys(warehouse, service)
    rebuild_staging(warehouse, as_of)
    return RunReport(loads, surveys, report_quality(warehouse))
