"""Test that shards are balanced, complete and independent of input order and partitioning."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    add_conflicting_columns,
)
from tests.support.frames import settings
from ticket_marts.llm import queries
from ticket_marts.llm.sharding import find_splitters, shard_documents, write_shards


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one third share a single text and the rest are duplicate pairs."""
    return [
        (n, f"{n // 3}" * (n // 3 % 17 + 1) if n % 3 else "hot" * 9)
        for n in range(30_000)
    ]


def test_shard_sizes_stay_within_tolerance_with_hot_key(spark, rows):
    sharded_rows = shard_documents(
        create_documents_df(spark, rows), shards=7, tolerance=0.002
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    assert_contiguous_slots(sharded_rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size
        shards_by_text[row.text].add(row.shard)
    assert all(
        shard_sizes[shard] == pytest.approx(shard_sizes.total() / 7, rel=0.004)
        for shard in range(7)
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 9
    ]


def test_assignments_are_independent_of_row_order_and_partition_count(spark, rows):
    def get_assignments(input_rows, n_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            sharded_df = shard_documents(create_documents_df(spark, input_rows), 3)
            return sort_rows(sharded_df.select("doc_id", "shard", "slot").collect())

    assert get_assignments(rows[:3000], 2) == get_assignments(rows[2999::-1], 14)


def test_splitters_have_exact_byte_and_row_counts(spark):
    rng = random.Random(3)
    key_sizes = [
        (int(2 ** rng.uniform(0, 61)), rng.randint(1, 50)) for _ in range(2000)
    ]
    total_bytes = sum(size for _, size in key_sizes)
    sizes_df = spark.createDataFrame(key_sizes, "key bigint, size bigint").coalesce(2)
    for shard, splitter in enumerate(find_splitters(sizes_df, 4, 1, 0.05)):
        sizes_below = [size for key, size in key_sizes if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert (
            abs(sum(sizes_below) - total_bytes * shard / 4)
            <= 0.05 * total_bytes / 4 + 1
        )


def test_handles_edge_cases_and_conflicting_columns(spark, tmp_path):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "piece", "sort_key", "key", "slot"
    )
    write_shards(shard_documents(docs_df, 40), str(tmp_path / "shards"))
    sharded_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = [
        (doc_id, len((text or "").encode()) + 16, "own", "own")
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.size, row.piece, row.sort_key) for row in sharded_rows
    ) == sort_rows(expected)
    assert all(0 <= row.shard < 40 for row in sharded_rows)
    assert_contiguous_slots(sharded_rows)
    assert shard_documents(create_documents_df(spark, []), 4).collect() == []


def test_plan_has_single_shuffle_and_no_python_udfs(spark, sample_data):
    sharded_df = queries.shard_assignments(spark, str(sample_data / "sf0.001"))
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert_contiguous_slots(sharded_df.collect())
