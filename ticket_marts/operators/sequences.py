"""Per-key running aggregates over ordered rows, with skew handling for hot keys.

A window function processes all rows of a key in one task. That is the cheapest plan for most
keys, but a bottleneck for a key that holds a large share of the table. Hot keys are instead
range-partitioned into slices; each slice is scanned independently and then merged with the
aggregate of the preceding slices. Both strategies give the same result.

Each task sorts and groups its rows several times, and adaptive query execution (AQE) never splits
such a task. The number of tasks therefore scales with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from ticket_marts.functions.nulls import null_to_zero
from ticket_marts.operators.joins import lookup
from ticket_marts.session import get_shuffle_partitions
from ticket_marts.storage.scratch import materialize

HOT_KEY_SETTING = "spark.ticketMarts.hotKeyMinRows"
_HOT_KEY_MIN_ROWS = 20_000
# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 100
# Only this many of the largest keys are checked for skew; the rest are never sliced.
_MAX_HOT_KEY_CANDIDATES = 10_000
TASK_ROWS_SETTING = "spark.ticketMarts.sequenceRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Running:
    """A running aggregate: its window expression and how to merge it across slices."""

    along: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    combine_slices: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]


Order = Sequence[Column | str]


class Scan(Protocol):
    """Adds running aggregate columns. `order` is ascending and must be unique within each key."""

    def __call__(
        self, rows: DataFrame, order: Order, **values: Running
    ) -> DataFrame: ...


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column) -> Running:
    """Return the cumulative sum up to and including the current row. `value` must not be null."""
    return Running(
        along=lambda window: F.sum(value).over(_cumulative_window(window)),
        summarise_slice=lambda _sort_key: F.sum(value),
        combine_slices=F.sum,
        resume=lambda current, prefix: current + null_to_zero(prefix),
    )


def running_max(value: Column) -> Running:
    """Return the cumulative maximum up to and including the current row, ignoring nulls."""
    return Running(
        along=lambda window: F.max(value).over(_cumulative_window(window)),
        summarise_slice=lambda _sort_key: F.max(value),
        combine_slices=F.max,
        resume=greatest,
    )


def previous(*columns: str) -> Running:
    """Return the previous row's `columns` as a struct, or null for a key's first row."""
    value = struct(*columns)
    return Running(
        along=lambda window: lag(value).over(window),
        summarise_slice=lambda sort_key: max_by(value, sort_key),
        combine_slices=last,
        resume=coalesce,
    )


@dataclass(frozen=True)
class SequencePartitioning:
    """Partition keys for running aggregates, and the hashes of any hot keys.

    `tasks` is the partition count. It is None if the rows fit in one task, so that Spark decides.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> SequencePartitioning:
        """Choose the partition count and detect hot keys.

        A hot key fills two tasks or holds a fifth of the rows, so there can only be a few.
        Detection uses a sample, which affects the query plan but never the result.
        """
        spark = rows.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_SETTING, str(_HOT_KEY_MIN_ROWS)))
        rows_per_task = int(
            spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK))
        )
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max(min_rows, 1))
        sample = rows.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
        # The rollup's grand total row (null hash) gives the sample size.
        candidates = (
            sample.rollup("hash").count().filter(col("count") > min_rows * fraction)
        )
        key_counts = dict(
            candidates.orderBy(desc("count")).take(_MAX_HOT_KEY_CANDIDATES + 1)
        )
        sample_size = key_counts.pop(None, 0)
        required_tasks = math.ceil(sample_size / fraction / rows_per_task)
        tasks = max(required_tasks, get_shuffle_partitions(spark))
        threshold = sample_size / max(5, tasks // 2)
        hot_hashes = tuple(
            sorted(key for key, count in key_counts.items() if count > threshold)
        )
        return cls(keys, hot_hashes, tasks if required_tasks > 1 else None)

    def compute(
        self, rows: DataFrame, func: Callable[[DataFrame, Scan], DataFrame]
    ) -> DataFrame:
        """Apply `func` to regular and hot keys separately, passing the matching `Scan`.

        `func` must process each key independently. Regular keys are shuffled only once,
        regardless of how many scans and aggregations it performs.
        """
        unsliced = partial(_scan_unsliced, self.keys)
        if not self.hot_hashes:
            return func(_repartition_by_keys(rows, self.keys, self.tasks), unsliced)
        is_hot = xxhash64(*self.keys).isin(*self.hot_hashes)
        regular = func(
            _repartition_by_keys(rows.filter(~is_hot), self.keys, self.tasks), unsliced
        )
        sliced = partial(_scan_slices, self.keys, self.tasks)
        return regular.unionByName(func(rows.filter(is_hot), sliced))

    def scan(self, rows: DataFrame, order: Order, **values: Running) -> DataFrame:
        """Add running aggregate columns in a single scan."""
        return self.compute(rows, lambda df, scan: scan(df, order, **values))


def with_row_number(rows: DataFrame, name: str, order: Order, *keys: str) -> DataFrame:
    """Add a 1-based row number in the given order, per key or globally if no keys are given."""
    keyed = rows.withColumn("_all", lit(0))
    values = {name: running_sum(lit(1))}
    return (
        SequencePartitioning.of(keyed, "_all", *keys)
        .scan(keyed, order, **values)
        .drop("_all")
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _scan_unsliced(
    keys: Sequence[str], rows: DataFrame, order: Order, **values: Running
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: value.along(window) for name, value in values.items()}
    )


def _scan_slices(
    keys: Sequence[str],
    tasks: int | None,
    rows: DataFrame,
    order: Order,
    **values: Running,
) -> DataFrame:
    # Range partition bounds are nondeterministic, so materialize the slices before reusing them.
    ranges = rows.repartitionByRange(
        tasks or get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    sliced = materialize(ranges.withColumn("_slice", spark_partition_id()), "slices")

    # The summaries are small enough to broadcast: at most (slices + hot keys) rows.
    sort_key = struct(*order)
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(value.summarise_slice(sort_key).alias(name) for name, value in values.items())
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = struct(
        *(
            value.combine_slices(col(name)).over(window).alias(name)
            for name, value in values.items()
        )
    )
    prefixes = broadcast(summaries.select(*keys, "_slice", prefix.alias("_earlier")))

    slice_keys = [*keys, "_slice"]
    scanned = _scan_unsliced(
        slice_keys, _repartition_by_keys(sliced, slice_keys, tasks), order, **values
    )
    merged_columns = {
        name: value.resume(col(name), col("_earlier")[name])
        for name, value in values.items()
    }
    return (
        lookup(scanned, prefixes, *keys, "_slice", nulls_match=True)
        .withColumns(merged_columns)
        .drop("_slice", "_earlier")
    )
