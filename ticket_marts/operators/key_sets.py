"""Look up a batch's keys in a large stored table, at a cost that scales with the batch size."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    left,
    lit,
    octet_length,
)

from ticket_marts.operators.joins import lookup
from ticket_marts.storage.scratch import materialize

BROADCAST_SETTING = "spark.ticketMarts.keyBroadcastBytes"
_BROADCAST_BYTES = 2**27
_BYTES_PER_ENTRY = 64
_MAX_PREFIXES = 64
_PREFIX_LENGTHS = (*range(17), 20, 24, 32, 48)


class KeySet:
    """The distinct values of a batch's string key column, including null.

    The keys are materialized and sized first, because the optimizer estimates a batch filtered
    from a large table at the full table size. A set within the broadcast threshold is broadcast to
    avoid shuffling the other side of the join; a larger set falls back to a shuffle join.

    Scans get a pushdown filter on the longest prefixes that cover all keys with a few dozen values.
    Ids increase over time and most updates affect recent ids, so Parquet can skip nearly all pages
    in files sorted by key.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._batch, self._key = batch, key

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = df.filter(self._covering_prefixes)
        return lookup(
            candidates, self._sized_keys, self._key, how="left_semi", nulls_match=True
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return lookup(
            df, self._sized_keys, self._key, how="left_anti", nulls_match=True
        )

    @cached_property
    def _keys(self) -> DataFrame:
        return materialize(self._batch.select(self._key).distinct(), "keys")

    @cached_property
    def _measures(self) -> tuple[int, int]:
        """Estimated size in bytes and max prefix length with at most `_MAX_PREFIXES` prefixes."""
        key = col(self._key)
        prefix_length = col("length")
        entry_bytes = coalesce(octet_length(key), lit(0)) + _BYTES_PER_ENTRY
        prefix_stats = (
            self._keys.withColumn("length", explode(lit(list(_PREFIX_LENGTHS))))
            .groupBy(prefix_length)
            .agg(
                F.sum(entry_bytes).alias("size"),
                approx_count_distinct(left(key, prefix_length), 0.1).alias("n"),
            )
            .filter(col("n") <= _MAX_PREFIXES)
        )
        return max(prefix_stats.select("size", prefix_length).collect(), default=(0, 0))

    @property
    def _sized_keys(self) -> DataFrame:
        threshold = int(
            self._batch.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
        )
        return broadcast(self._keys) if self._measures[0] <= threshold else self._keys

    @cached_property
    def _covering_prefixes(self) -> Column:
        key = col(self._key)
        prefixes = (
            self._keys.select(left(key, lit(self._measures[1]))).distinct().collect()
        )
        return _any_of(
            [key.isNull() if p is None else key.startswith(p) for (p,) in prefixes]
        )


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR, balancing the expression tree to limit its depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
