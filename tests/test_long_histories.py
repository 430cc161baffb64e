"""Tests that longer histories use more tasks rather than larger ones, regardless of shuffle partitions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support.frames import (
    assert_same_rows,
    job_group,
    max_tasks_per_stage,
    rows_per_shuffle_partition,
    settings,
)
from ticket_marts.operators.sequences import SequencePartitioning, running_sum
from ticket_marts.reports import lifecycle

MAX_ROWS_PER_TASK = 300


@pytest.fixture(autouse=True)
def small_tasks(spark, small_keys_are_hot):
    with settings(
        spark, {"spark.ticketMarts.sequenceRowsPerTask": str(MAX_ROWS_PER_TASK)}
    ):
        yield


@pytest.fixture
def uncut_plans(monkeypatch):
    """Disable materialization so a report's shuffles stay in its query plan and can be measured."""
    monkeypatch.setattr(lifecycle, "materialize", lambda df, _purpose: df)


def history(spark, num_tickets):
    """Build three versions per ticket: open, resolved by another agent and department, then reverted."""
    return spark.range(3 * num_tickets, numPartitions=2).selectExpr(
        "concat('T', id DIV 3) AS ticket_id",
        "id % 3 AS load_id",
        "id AS row_seq",
        "make_timestamp_ntz(2025, 1, 1 + id % 3, 0, 0, 0) AS ingestion_ts",
        "IF(id % 3 = 1, 'resolved', 'open') AS status",
        "IF(id % 3 = 1, 'A2', 'A1') AS agent_id",
        "IF(id % 3 = 1, 'D2', 'D1') AS department_id",
        "IF(id % 3 = 1, TIMESTAMP_NTZ '2025-01-02', NULL) AS resolved_at",
    )


def make_hot_ticket(spark, num_cycles):
    """Build a single hot-key ticket that repeats the three versions from `history` `num_cycles` times."""
    return history(spark, num_cycles).withColumns(
        {"ticket_id": lit("hot"), "load_id": lit(3)}
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("tickets", [1000, 4000])
def test_status_history_partition_size_is_bounded(spark, tickets):
    periods_df = lifecycle.status_history(history(spark, tickets))
    assert (
        max_partition_rows(periods_df.filter("valid_from IS NOT NULL"))
        < 1.5 * MAX_ROWS_PER_TASK
    )
    jan_1, jan_2, jan_3 = (datetime(2025, 1, day) for day in (1, 2, 3))
    assert_same_rows(
        periods_df.groupBy(periods_df.columns[1:]).count(),
        [
            (1, "OPEN", jan_1, jan_2, 1, tickets),
            (2, "RESOLVED", jan_2, jan_3, 1, tickets),
            (3, "OPEN", jan_3, None, 1, tickets),
        ],
    )


def test_key_exceeding_task_size_is_split_despite_small_share_of_rows(spark):
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "id", "IF(id < 1200, 0, id) AS key"
    )
    partitioning = SequencePartitioning.of(df, "key")
    assert len(partitioning.hot_hashes) == 1
    numbered_df = partitioning.scan(df, ["id"], number=running_sum(lit(1)))
    expected = [
        (row_id, row_id + 1 if row_id < 1200 else 1) for row_id in range(12_000)
    ]
    assert_same_rows(numbered_df.select("id", "number"), expected)


def test_department_transfers_task_count_scales_with_both_exports(spark):
    history_df = history(spark, 4000)
    with job_group(spark) as group_id:
        transfers_df = lifecycle.department_transfers(
            history_df.filter("load_id = 0"), history_df.filter("load_id > 0")
        )
        assert_same_rows(
            transfers_df, [("D1", "D2", 4000, 4000, 1.0), ("D2", "D1", 4000, 4000, 1.0)]
        )
    assert max_tasks_per_stage(spark, group_id) >= history_df.count() / (
        1.5 * MAX_ROWS_PER_TASK
    )


def test_reopen_handoff_rates_task_count_scales_with_version_count(spark):
    history_df = history(spark, 4000)
    with job_group(spark) as group_id:
        rates_df = lifecycle.reopen_handoff_rates(history_df)
        assert_same_rows(rates_df, [("D1", 4000, 4000, 4000, 8000, 1.0, 1.0)])
    assert max_tasks_per_stage(spark, group_id) >= history_df.count() / (
        1.5 * MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize(("trips", "tickets"), [(0, 6000), (400, 6001)])
def test_department_transfers_partition_size_is_bounded(
    spark, uncut_plans, trips, tickets
):
    transfers_df = lifecycle.department_transfers(
        history(spark, 6000), make_hot_ticket(spark, trips)
    )
    assert rows_per_shuffle_partition(transfers_df) < 1.5 * MAX_ROWS_PER_TASK
    metrics = 6000 + trips, tickets, 1.0
    assert_same_rows(
        transfers_df.collect(), [("D1", "D2", *metrics), ("D2", "D1", *metrics)]
    )


def test_status_transitions_partition_size_is_bounded_with_hot_key(spark, uncut_plans):
    transitions_df = lifecycle.status_transitions(
        history(spark, 6000).unionByName(make_hot_ticket(spark, 400))
    )
    assert rows_per_shuffle_partition(transitions_df) < 1.5 * MAX_ROWS_PER_TASK
    expected = [
        ("OPEN", "RESOLVED", 6400, 6001, 1.0),
        ("RESOLVED", "OPEN", 6400, 6001, 1.0),
    ]
    assert_same_rows(transitions_df.collect(), expected)


def test_reopen_handoff_rates_partition_size_is_bounded_with_hot_key(spark):
    rates_df = lifecycle.reopen_handoff_rates(
        history(spark, 6000).unionByName(make_hot_ticket(spark, 400))
    )
    assert rows_per_shuffle_partition(rates_df) < 1.5 * MAX_ROWS_PER_TASK
    assert_same_rows(rates_df.collect(), [("D1", 6001, 6001, 6001, 12_800, 1.0, 1.0)])
