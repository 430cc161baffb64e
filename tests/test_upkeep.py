"""Tests for raw file compaction, the run log and the warehouse's as-of timestamp."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.frames import assert_same_rows, collect_rows, write_table
from ticket_marts.defaults import AS_OF, RUN_AS_OF
from ticket_marts.helpdesk import open_helpdesk
from ticket_marts.plans.compaction import compact_raw_layer, list_replaced_files
from ticket_marts.plans.queries import run_history, schema_test_report
from ticket_marts.plans.rebuild import publish_marts, rebuild_staging
from ticket_marts.plans.run_log import logged_run
from ticket_marts.reports import queries as reports
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import FACT_TICKETS

TARGET_BYTES = 20_000


def test_run_history_marks_killed_run_as_interrupted(spark, tmp_path):
    def get_statuses():
        return [
            row.status
            for row in run_history(spark, str(tmp_path)).orderBy("run_id").collect()
        ]

    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(SystemExit), logged_run(warehouse, "nightly"):
        raise SystemExit
    assert get_statuses() == ["RUNNING"]
    with logged_run(warehouse, "nightly"):
        assert get_statuses() == ["INTERRUPTED", "RUNNING"]
    assert get_statuses() == ["INTERRUPTED", "SUCCESS"]


def test_ticket_ages_and_breach_flags_use_same_as_of(spark, odd_data, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), archive=odd_data)
    location = str(tmp_path)
    rebuild_staging(warehouse, RUN_AS_OF)
    publish_marts(warehouse)
    assert open_helpdesk(spark, location).as_of == RUN_AS_OF != AS_OF
    breach_flags = dict(
        collect_rows(warehouse.read(FACT_TICKETS), "ticket_id", "sla_breached_flag")
    )
    overdue_flags = collect_rows(
        reports.open_ticket_ages(spark, location), "ticket_id", "overdue"
    )
    assert overdue_flags and all(
        is_overdue == breach_flags[ticket_id] for ticket_id, is_overdue in overdue_flags
    )

    earlier_report = reports.sla_by_department(
        spark, location, datetime(2024, 10, 1)
    ).collect()
    assert_same_rows(
        earlier_report,
        reports.sla_by_department(spark, odd_data, datetime(2024, 10, 1)),
    )
    assert sum(row.sla_breach_count for row in earlier_report) < sum(
        breach_flags.values()
    )
