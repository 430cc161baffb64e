"""Tests that streaming tables match batch SQL over the full history, regardless of arrival order."""

import os
from pathlib import Path

import pytest

from tests.support.frames import (
    assert_same_rows,
    create_df,
    create_raw_df,
    collect_rows,
    prefetch_results,
    write_table,
)
from tests.support.odd_helpdesk import generate_edge_case_history
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.streaming.daily import DailySatisfaction
from ticket_marts.streaming.ingest import LiveIngest
from ticket_marts.streaming.jobs import build_live_table
from ticket_marts.streaming.tickets import SlaAlerts
from ticket_marts.tables import DEPARTMENTS, SURVEYS, TICKETS


def simulate_crash_before_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(job.folder.removeprefix("file:")) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(request, spark, tmp_path_factory):
    """Stream the shuffled edge-case rows in three batches, replaying the second batch."""
    history = generate_edge_case_history()
    base_dir = tmp_path_factory.mktemp("streams")

    def run_stream(name):
        warehouse = Warehouse(spark, str(base_dir / name))
        for batch_id in range(3):
            for entity, rows in history.items():
                is_streaming = entity in (TICKETS, SURVEYS)
                if is_streaming or batch_id == 0:
                    path = base_dir / name / "raw" / entity.name / f"{batch_id}.parquet"
                    write_table(
                        path,
                        entity.raw.types,
                        rows[batch_id::3] if is_streaming else rows,
                    )
            job, stream = build_live_table(warehouse, name)
            job.catch_up(stream)
            if batch_id == 1:
                simulate_crash_before_commit(job)
        return job.read()

    return prefetch_results(request, run_stream)


def test_sla_alerts_fire_as_ingestion_time_advances_and_reflect_corrections(
    spark, tmp_path
):
    departments = [("D", "", 24)]
    job = SlaAlerts(
        spark, str(tmp_path), lambda: create_df(spark, DEPARTMENTS.types, departments)
    )

    def process_batch(batch_id, ingestion_ts, *rows):
        job.apply(
            create_raw_df(spark, TICKETS, rows, load_id=batch_id, at=ingestion_ts),
            batch_id,
        )
        return dict(collect_rows(job.read(), "ticket_id", "alert"))

    ticket_1 = ("T1", "", "D", "A", "2025-01-01")
    ticket_2 = ("T2", "", "D", "A", "2025-01-01")
    assert process_batch(0, "2025-01-02 23:00", ticket_1, ticket_2) == {}
    assert process_batch(1, "2025-01-03", (None,)) == {"T1": "overdue", "T2": "overdue"}
    resolved_on_time = (*ticket_1, None, "2025-01-02")
    resolved_late = (*ticket_2, None, "2025-01-03")
    assert process_batch(2, "2025-01-01", resolved_on_time, resolved_late) == {
        "T2": "resolved_late"
    }
    departments[0] = ("D", "", 48)
    assert process_batch(3, "2025-01-04", (None,)) == {}


def test_daily_satisfaction_removes_day_when_all_surveys_become_invalid(
    spark, tmp_path
):
    job = DailySatisfaction(spark, str(tmp_path))
    for batch_id, rating in enumerate([4, 6]):
        survey = ("S", "T", rating, "negative", "2025-01-01")
        job.apply(create_raw_df(spark, SURVEYS, [survey], load_id=batch_id), batch_id)
    assert collect_rows(job.read()) == []


def test_files_with_same_mtime_are_ingested_exactly_once_across_restarts(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(**files):
        for name, content in files.items():
            (landing_dir / f"{name}.csv").write_text(content)
            os.utime(landing_dir / f"{name}.csv", (1_750_000_000, 1_750_000_000))
        job = LiveIngest(warehouse, TICKETS, str(landing_dir))
        job.catch_up(job.arrivals())
        return job

    simulate_crash_before_commit(
        write_and_ingest(first="ticket_id\nT1\nT2", faulty="ticket\nT9")
    )
    job = write_and_ingest(second="ticket_id\nT1", empty="", _hidden="ticket_id\nT3")
    assert_same_rows(
        job.read().select("source_file", "row_seq", "ticket_id"),
        [("first.csv", 1, "T1"), ("first.csv", 2, "T2"), ("second.csv", 1, "T1")],
    )
    assert_same_rows(
        warehouse.read(TICKETS.ledger).select("source_file", "accepted"),
        [
            *((f"{name}.csv", True) for name in ("first", "second")),
            *((f"{name}.csv", False) for name in ("faulty", "empty", "_hidden")),
        ],
    )
