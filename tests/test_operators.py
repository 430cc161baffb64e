"""Tests that compare the DataFrame operators to brute-force results, with and without hot keys."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.frames import assert_same_rows, create_df, add_load_metadata
from ticket_marts.operators.as_of import join_as_of
from ticket_marts.operators.components import connected_components
from ticket_marts.operators.days import DaySet
from ticket_marts.operators.hierarchy import roll_up
from ticket_marts.operators.joins import semi_join, anti_join, find_orphans
from ticket_marts.operators.percentiles import exact_percentiles
from ticket_marts.operators.sequences import (
    SequencePartitioning,
    previous,
    running_max,
    running_sum,
)
from ticket_marts.tables import DEPARTMENTS


def test_joins_distinguish_null_and_empty_keys(spark):
    left_df = create_df(spark, {"id": "string"}, [("a",), ("",), (None,)])
    right_df = create_df(spark, {"id": "string"}, [("a",), ("a",), (None,)])
    assert_same_rows(semi_join(left_df, right_df, "id"), [("a",), (None,)])
    assert_same_rows(anti_join(left_df, right_df, "id"), [("",)])
    assert_same_rows(find_orphans(left_df, right_df, "id"), [("",), (None,)])


@pytest.mark.usefixtures("small_keys_are_hot")
def test_scan_with_hot_keys_matches_sequential_loop(spark):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 20 + [f"k{n}" for n in range(15)]
    rows = [
        (rng.choice(keys), seq, rng.randint(-5, 5), rng.choice([None, None, seq % 97]))
        for seq in range(3000)
    ]
    seen, expected = defaultdict(list), []
    for key, seq, amount, mark in rows:
        is_first = not seen[key]
        previous_mark = seen[key][-1][1] if seen[key] else None
        seen[key].append((amount, mark))
        max_mark = max((m for _, m in seen[key] if m is not None), default=None)
        expected.append(
            (seq, sum(a for a, _ in seen[key]), max_mark, is_first, previous_mark)
        )

    df = create_df(
        spark, {"key": "string", "at": "int", "amount": "int", "mark": "int"}, rows
    )
    partitioning = SequencePartitioning.of(df, "key")
    assert len(partitioning.hot_hashes) == 2
    scanned_df = partitioning.scan(
        df,
        ["at"],
        total=running_sum(col("amount")),
        best=running_max(col("mark")),
        before=previous("mark"),
    )
    actual_df = scanned_df.selectExpr(
        "at", "total", "best", "before IS NULL AS first", "before.mark"
    )
    assert_same_rows(actual_df, expected)


def test_default_threshold_detects_hot_key_and_ignores_uniform_keys(spark):
    df = spark.range(150_000, numPartitions=8)
    assert (
        len(
            SequencePartitioning.of(
                df.selectExpr("IF(id % 3 = 0, -1, id) AS key"), "key"
            ).hot_hashes
        )
        == 1
    )
    assert not SequencePartitioning.of(df.selectExpr("id % 6 AS key"), "key").hot_hashes


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("short_history_loads", [1000, 0], ids=["periods", "merged"])
def test_as_of_join(spark, short_history_loads):
    rng = random.Random(2)
    timestamps = [datetime(2025, 1, 1) + timedelta(days=n) for n in range(12)]
    keys = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        {
            "department_id": rng.choice(keys),
            "sla_hours": rng.choice([None, 1, 2]),
            "ingestion_ts": rng.choice(timestamps[2:]),
        }
        for _ in range(40)
    ]
    history = add_load_metadata(DEPARTMENTS, rows)
    lookups = [
        (key, as_of) for key in [*keys, "unknown"] for as_of in [*timestamps, None]
    ]

    def build_expected_row(key, as_of):
        versions = [row for row in history if row["department_id"] == key]
        known_versions = [
            row for row in versions if as_of and row["ingestion_ts"] <= as_of
        ]
        sla_hours = [
            subset[0]["sla_hours"] if subset else None
            for subset in (known_versions[-1:], versions)
        ]
        return (
            key,
            as_of,
            bool(known_versions),
            *sla_hours,
            versions[-1]["sla_hours"] if versions else None,
        )

    joined_df = join_as_of(
        create_df(spark, {"department_id": "string", "at": "timestamp_ntz"}, lookups),
        create_df(spark, DEPARTMENTS.raw.types, history),
        "department_id",
        "at",
        "sla_hours",
        short_history_loads,
    )
    version_exprs = (
        f"{name}.sla_hours AS {name}" for name in ("in_force", "earliest", "latest")
    )
    assert_same_rows(
        joined_df.selectExpr(
            "department_id", "at", "in_force IS NOT NULL AS known", *version_exprs
        ),
        [build_expected_row(*lookup) for lookup in lookups],
    )


@pytest.mark.parametrize("offsets", [[], [4], [2, 3, 3, 7, 9, None], [2, 3, 900_000]])
def test_day_set(spark, offsets):
    def to_date(offset):
        return None if offset is None else date(2025, 1, 1) + timedelta(offset)

    day_set = DaySet(
        create_df(spark, {"day": "date"}, [(to_date(offset),) for offset in offsets])
    )
    members = sorted({to_date(offset) for offset in offsets} - {None})
    bounds = [to_date(offset) for offset in [*range(12), None]]
    date_ranges = [(start, end) for start in bounds for end in bounds]
    start, end = col("start"), col("end")
    actual_df = create_df(spark, {"start": "date", "end": "date"}, date_ranges).select(
        "*",
        day_set.count_before(start).alias("before"),
        day_set.contains(start).alias("contained"),
        day_set.between(start, end).alias("between"),
    )
    assert_same_rows(
        actual_df,
        [
            (
                low,
                high,
                sum(member < (low or date.min) for member in members),
                low in members,
                [
                    member
                    for member in members
                    if (low or date.min) <= member < (high or date.max)
                ],
            )
            for low, high in date_ranges
        ],
    )


def test_exact_percentiles(spark):
    rng = random.Random(3)
    groups = {
        "wide": [Decimal(rng.randrange(10**6)) / 100 for _ in range(1000)],
        "tied": [Decimal(7)] * 99 + [Decimal(5000)],
        None: [Decimal("0.01")],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(
        spark, {"key": "string", "value": "decimal(12,2)"}, [*rows, ("empty", None)]
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    def compute_percentiles(values):
        return [
            sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles.values()
        ]

    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, bin_width=60),
        [
            (key, len(values), *compute_percentiles(values))
            for key, values in groups.items()
        ],
    )


def test_connected_components_of_path_star_and_ring_graphs(spark):
    nodes = list(range(700))
    random.Random(4).shuffle(nodes)
    path = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:699]
    isolated = nodes[699]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *[(ring[1], ring[0]), (isolated, isolated), (isolated, None)],
    ]
    assert_same_rows(
        connected_components(
            create_df(spark, {"a": "int", "b": "int"}, edges), "a", "b"
        ),
        [
            (node, min(component))
            for component in (path, star, ring)
            for node in component
        ],
    )


def test_roll_up_handles_deep_hierarchies_and_cycles(spark):
    rng = random.Random(5)
    parents = {n: n - 1 if n else None for n in range(70)}
    parents |= {100 + n: 100 + (n + 1) % 37 for n in range(37)}
    parents |= {200 + n: 200 + (n + 1) % 8 for n in range(8)} | {300: 300, 301: None}
    for node in range(-1, -150, -1):
        parents[node] = rng.choice([300, list(parents)[-1], rng.choice(list(parents))])
    amounts = {node: rng.randrange(10) for node in parents}

    totals, depths = defaultdict(int), {}
    for node in parents:
        visited, ancestor = set(), node
        while ancestor is not None and ancestor not in visited:
            visited.add(ancestor)
            totals[ancestor] += amounts[node]
            ancestor = parents[ancestor]
        depths[node] = len(visited) - 1 if ancestor is None else None

    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    nodes_df = create_df(spark, {"id": "int", "boss": "int", "amount": "bigint"}, rows)
    assert_same_rows(
        roll_up(nodes_df, "id", "boss", ["amount"]),
        [
            (node, parent, depths[node], totals[node])
            for node, parent in parents.items()
        ],
    )
