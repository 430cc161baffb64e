"""Tests that incrementally updated tables always match a full rebuild."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support.frames import create_df, add_load_metadata, collect_rows
from ticket_marts.helpdesk import Helpdesk
from ticket_marts.plans.export import export_months, read_export
from ticket_marts.tables import CALENDAR, DEPARTMENTS, FACT_TICKETS, SURVEYS, TICKETS

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


def resolved(ticket, department="D1"):
    return ticket, "", department, "A", "2024-01-01 00:00", None, "2024-01-01 10:00"


FIRST_LOAD = {
    DEPARTMENTS: [("D1", "", 24), ("D2", "", 24)],
    CALENDAR: [("2024-01-01",)],
    TICKETS: [
        *map(
            resolved,
            ["quiet", "loses survey", "gains survey", "turns invalid", "reopened"],
        ),
        resolved(None),
        resolved("tighter target", "D2"),
        ("ages", "", "D1", "A", "2024-01-01 12:00"),
    ],
    SURVEYS: [
        ("S1", "loses survey", 5),
        ("S2", "turns invalid", 4),
        ("S3", "comes late", 2),
    ],
}
SECOND_LOAD = {
    DEPARTMENTS: [("D2", "", 8)],
    CALENDAR: [("2024-01-05",)],
    TICKETS: [resolved("comes late"), ("reopened", "", "D1", "A", "2024-01-01")],
    SURVEYS: [("S1", "gains survey", 5), ("S2", "turns invalid", 6)],
}


def build_helpdesk(spark, as_of_day, **loads):
    def read_raw(entity):
        batches = ((int(name[-1]), rows[entity]) for name, rows in loads.items())
        rows = [
            row
            for load_id, batch in batches
            for row in add_load_metadata(entity, batch, load_id)
        ]
        return create_df(spark, entity.raw.types, rows)

    return Helpdesk(read_raw, datetime(2024, 1, as_of_day))


def test_export_overwrites_only_selected_months_and_clears_stale_partitions(
    spark, tmp_path
):
    def export_and_read(created_dates, months=None):
        rows = [
            {"ticket_id": ticket_id, "created_date": day}
            for ticket_id, day in created_dates.items()
        ]
        export_months(create_df(spark, FACT_TICKETS.types, rows), str(tmp_path), months)
        return sorted(
            collect_rows(
                read_export(spark, str(tmp_path)), "ticket_id", "created_month"
            )
        )

    (tmp_path / "_notes.txt").write_text("not ours")
    export_and_read({"a": "2025-01-31", "b": "2025-02-01", "c": None})
    assert export_and_read({"d": "2025-02-02", "e": "2025-03-01"}, ["2025-02"]) == [
        ("a", "2025-01"),
        ("c", "unknown"),
        ("d", "2025-02"),
    ]
    assert export_and_read({"a": "2025-02-01", "c": "2025-02-01"}) == [
        ("a", "2025-02"),
        ("c", "2025-02"),
    ]
    assert (tmp_path / "_notes.txt").exists()
