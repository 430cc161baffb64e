"""Tests for warehouse ingestion from folders and tables, including recovery from interrupted loads."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.frames import (
    add_load_metadata,
    create_raw_df,
    collect_rows,
    write_table,
)
from ticket_marts.models.staging import clean_departments
from ticket_marts.quality.queries import delivery_audit
from ticket_marts.sources.inbox import DELIVERY_TYPES, read_folder, with_contents
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import DEPARTMENTS

HEADER = "department_id,sla_hours\n"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's a warehouse"))


def write_landing_file(path, content, mtime=1_750_000_000):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    os.utime(path, (mtime, mtime))


def test_delivery_metadata_is_parsed_from_partition_path(spark, tmp_path):
    write_landing_file(
        tmp_path / "load_id=7/received_at=2025-03-09 02%3A30%3A00.25/a+b.csv", HEADER
    )
    deliveries_df = with_contents(read_folder(spark, str(tmp_path), DEPARTMENTS))
    assert collect_rows(deliveries_df, *DELIVERY_TYPES["csv"]) == [
        (7, datetime(2025, 3, 9, 2, 30, 0, 250_000), "a+b.csv", HEADER)
    ]


def test_leftover_files_from_interrupted_append_are_not_committed(spark, warehouse):
    rows = [("D1", None, 1)]
    table_dir = Path(warehouse.folder(DEPARTMENTS.raw).removeprefix("file:"))
    leftover_file = (
        table_dir / "_temporary/0/task_202501010000_0001_m_000000/part-0.parquet"
    )
    write_table(
        leftover_file, DEPARTMENTS.raw.types, add_load_metadata(DEPARTMENTS, rows)
    )
    warehouse.append(DEPARTMENTS.raw, create_raw_df(spark, DEPARTMENTS, rows))
    assert warehouse.history(DEPARTMENTS).count() == 1


def test_warehouse_name_cannot_be_reused_for_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one 100%"), name="taken").create()
    with pytest.raises(ValueError, match="taken_raw"):
        Warehouse(spark, str(tmp_path / "other"), name="taken").create()


def test_raw_tables_cannot_be_replaced(spark, warehouse):
    with pytest.raises(ValueError, match="append-only"):
        warehouse.replace(DEPARTMENTS.raw, create_raw_df(spark, DEPARTMENTS, []))
