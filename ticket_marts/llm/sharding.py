"""Size-balanced sharding by histogram sort (Kale and Krishnan, 1993), using DataFrame operations.

Each pass computes exact byte and row counts between probe keys across all partitions, and adds
probes only where a splitter is not yet within tolerance. The passes read a materialized table of
keys and sizes; the documents themselves are shuffled only once.

A shard may be too large for one task to sort, so extra splitters divide it into partitions. The
histogram gives each partition's row offset, which yields consecutive slots without a second sort.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ticket_marts.llm.columns import constant_array, text_or_empty, unique_column_name
from ticket_marts.session import get_shuffle_partitions
from ticket_marts.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16

_TEXT_BITS, _ID_BITS = 38, 24
_KEY_END = 1 << _TEXT_BITS + _ID_BITS
_FIRST_PROBES, _LATER_PROBES = 4096, 32


class SplitPoint(NamedTuple):
    """A sort key with the exact cumulative byte and row counts of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class _KeyRange(NamedTuple):
    """A non-empty, half-open key range: [min key, max key + 1)."""

    low: SplitPoint
    high: SplitPoint


def shard_documents(
    documents: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 16), `shard` (from 0) and `slot` (consecutive from 0 per shard).

    The order is pseudo-random and depends only on the rows and the seed. Each boundary is within
    `tolerance` times the mean shard size of its ideal offset, or as close as whole rows allow.
    Identical texts are adjacent and are split across shards only when needed to meet the tolerance.

    A null text has size 16, and a null id is treated like any other id. Rows with the same id and
    text share a shard and get consecutive slots. Small inputs may leave some shards empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(documents, "sort_key")
    partition_col = unique_column_name(documents, "piece")
    size = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    keyed_df = documents.withColumns({key_col: _sort_key(seed), "size": size})
    partitions_per_shard = math.ceil(
        get_shuffle_partitions(documents.sparkSession) / shards
    )
    key_sizes = materialize(
        keyed_df.select(col(key_col).alias("key"), "size"), "shard-keys"
    )
    splitters = find_splitters(key_sizes, shards, partitions_per_shard, tolerance)

    slot_offsets = [
        splitter.rows_below - splitters[i - i % partitions_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    ]
    assigned_df = _with_range_index(
        keyed_df, key_col, [splitter.key for splitter in splitters], partition_col
    )
    local_slot = (
        row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "size")
        )
        - 1
    )
    return (
        assigned_df.repartitionById(len(splitters), col(partition_col))
        .withColumn(
            "shard", floor(col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn("slot", local_slot)
        .withColumn(
            "slot", constant_array(slot_offsets)[col(partition_col)] + col("slot")
        )
        .drop(key_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `shard_documents` as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    key_sizes: DataFrame, shards: int, partitions_per_shard: int, tolerance: float
) -> list[SplitPoint]:
    """Return the lower bounds of `shards * partitions_per_shard` ranges over (`key`, `size`) rows.

    Partitions within a shard only add parallelism, so their inner boundaries may be off by a quarter
    of a partition. The data collected to the driver is bounded by the number of probes, regardless
    of row count.
    """
    full_range = _KeyRange(SplitPoint(0, 0, 0), SplitPoint(_KEY_END, 0, 0))
    cells = _refine_cells(key_sizes, [full_range], _FIRST_PROBES)
    n_partitions = shards * partitions_per_shard
    splitters = [full_range.low] * n_partitions
    total_bytes = cells[-1].high.bytes_below if cells else 0
    pending = range(1, n_partitions) if cells else ()
    while pending:
        byte_offsets = [cell.low.bytes_below for cell in cells]
        cells_to_refine = {}
        for i in pending:
            target_offset = total_bytes * i // n_partitions
            max_error = (
                total_bytes / n_partitions / 4
                if i % partitions_per_shard
                else total_bytes / shards * tolerance
            )
            cell = cells[bisect_right(byte_offsets, target_offset) - 1]
            error, splitters[i] = min(
                (abs(bound.bytes_below - target_offset), bound) for bound in cell
            )
            if error > max_error and cell.high.key - cell.low.key > 1:
                cells_to_refine[i] = cell
        if pending := list(cells_to_refine):
            cells = _refine_cells(
                key_sizes, sorted(set(cells_to_refine.values())), _LATER_PROBES
            )
    return _clamp_to_shard_bounds(splitters, partitions_per_shard)


def _clamp_to_shard_bounds(
    splitters: list[SplitPoint], partitions_per_shard: int
) -> list[SplitPoint]:
    """Sort the splitters, clamping each partition boundary to the bounds of its shard."""
    bounds = [*sorted(splitters[::partitions_per_shard]), max(splitters)]
    clamped = []
    for shard, (low, high) in enumerate(zip(bounds, bounds[1:])):
        inner = splitters[
            shard * partitions_per_shard + 1 : (shard + 1) * partitions_per_shard
        ]
        clamped += [low, *sorted(min(max(splitter, low), high) for splitter in inner)]
    return clamped


def _refine_cells(
    key_sizes: DataFrame, cells: Sequence[_KeyRange], n_probes: int
) -> list[_KeyRange]:
    """Split each histogram cell evenly and return the non-empty subranges with their counts."""
    lows = [cell.low.key for cell in cells]
    highs = [cell.high.key for cell in cells]
    steps = [-((low - high) // n_probes) for low, high in zip(lows, highs)]
    low, high, step = (
        constant_array(values)[col("cell")] for values in (lows, highs, steps)
    )
    key = col("key")
    bin_index = when((key >= low) & (key < high), call_function("div", key - low, step))
    histogram = (
        _with_range_index(key_sizes, "key", lows, "cell")
        .groupBy("cell", bin_index.alias("part"))
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    subranges = []
    cursors = [cell.low for cell in cells]
    bins = sorted(row for row in histogram.collect() if row["part"] is not None)
    for i, _, min_key, max_key, n_bytes, n_rows in bins:
        start = cursors[i]._replace(key=min_key)
        cursors[i] = SplitPoint(
            max_key + 1, start.bytes_below + n_bytes, start.rows_below + n_rows
        )
        subranges.append(_KeyRange(start, cursors[i]))
    return subranges


def _sort_key(seed: int) -> Column:
    """Build a key from the text hash, salted with an id hash so large duplicate groups can split."""
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text_or_empty()), 64 - _TEXT_BITS
    )
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS) + id_hash


def _with_range_index(
    df: DataFrame, key_col: str, starts: Sequence[int], output_col: str
) -> DataFrame:
    """Add the index of the last range start <= the key (or 0), using an unrolled binary search."""
    depth = (len(starts) - 1).bit_length()
    padded_starts = constant_array(
        [*starts, *[_KEY_END] * ((1 << depth) - len(starts))]
    )
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(depth)):
        mid = col(output_col) + (1 << bit)
        in_upper_half = padded_starts[mid] <= col(key_col)
        df = df.withColumn(
            output_col, when(in_upper_half, mid).otherwise(col(output_col))
        )
    return df
