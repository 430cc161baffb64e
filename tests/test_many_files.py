"""Directory ingestion cost scales linearly with the number of new files."""

import pytest

from tests.support.frames import assert_same_rows, max_tasks_per_stage, settings
from ticket_marts.storage import listing
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.streaming import ingest as live
from ticket_marts.tables import TICKETS


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write_landing_files(landing_dir, *file_names):
    for file_name in file_names:
        (landing_dir / file_name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / file_name).write_text("ticket_id\nT1")
    return str(landing_dir)


def spy_on(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_stream_does_not_launch_one_task_per_file(spark, warehouse, tmp_path):
    names = [f"{i}.csv" for i in range(40 * spark.sparkContext.defaultParallelism)]
    job = live.LiveIngest(
        warehouse, TICKETS, write_landing_files(tmp_path / "landing", *names)
    )
    with settings(spark, {listing.LISTING_TASKS_SETTING: "10000"}):
        query = job.start(job.arrivals())
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.awaitTermination()
        assert spark.conf.get(listing.LISTING_TASKS_SETTING) == "10000"
    assert max_tasks_per_stage(spark, query.runId) < len(names) / 2
    assert_same_rows(job.read().select("source_file"), [(name,) for name in names])


def test_catch_up_scans_for_skipped_files_once_per_run(
    warehouse, tmp_path, monkeypatch
):
    scan_calls = spy_on(monkeypatch, live, "overlooked_files")
    landing_dir = tmp_path / "landing"
    job = live.LiveIngest(warehouse, TICKETS, str(landing_dir))
    for run_count, names in enumerate(
        [("a.csv", "b.csv", "_c.csv"), ("d.csv", "_e.csv")], 1
    ):
        write_landing_files(landing_dir, *names)
        job.catch_up(job.arrivals(files_per_batch=1))
        assert len(scan_calls) == run_count
    assert_same_rows(
        warehouse.read(TICKETS.ledger).select("source_file", "accepted"),
        [
            ("a.csv", True),
            ("b.csv", True),
            ("_c.csv", False),
            ("d.csv", True),
            ("_e.csv", False),
        ],
    )


def test_list_hidden_entries_visits_each_path_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_PATHS_PER_CALL", 2)
    listing_calls = spy_on(monkeypatch, listing, "_look_into")
    root = write_landing_files(
        tmp_path / "_in[b]ox", "a/b/c/.x", "a/b/c/y", "d/_e/_f", "g", "_h"
    )
    hidden = [
        entry.uri.rpartition("ox/")[2]
        for entry in listing.list_hidden_entries(spark, root)
    ]
    assert sorted(hidden) == ["_h", "a/b/c/.x", "d/_e"]
    visited_names = [
        path.rpartition("/")[2] for _, paths in listing_calls for path in paths
    ]
    assert sorted(visited_names) == ["_in[b]ox", "a", "b", "c", "d", "g", "y"]
    assert not list(listing.list_hidden_entries(spark, f"{root}/absent"))
