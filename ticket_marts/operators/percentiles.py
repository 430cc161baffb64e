"""Exact percentiles without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.joins import lookup


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute the non-null `count` and each named nearest-rank percentile per group.

    A histogram with bins of `bin_width` locates the bins containing the target ranks, and only
    the distinct values in those bins are sorted. For a fixed-point column, both steps are
    bounded by the value range rather than the group size.
    """
    binned = df.filter(all_not_null(column)).withColumn(
        "_bin", floor(col(column) / float(bin_width))
    )
    window = Window.partitionBy(*keys)
    cum_count = F.sum("_size").over(window.orderBy("_bin"))
    bins = (
        binned.groupBy(*keys, "_bin")
        .agg(count("*").alias("_size"))
        .withColumns(
            {"_below": cum_count - col("_size"), "count": F.sum("_size").over(window)}
        )
    )

    def reaches_percentile(rank: Column, percent: int) -> Column:
        return rank * 100 >= col("count") * percent

    offset = col("_below")
    is_target_bin = reduce(
        or_,
        (
            reaches_percentile(offset + col("_size"), p)
            & ~reaches_percentile(offset, p)
            for p in percents.values()
        ),
    )
    candidates = (
        lookup(
            binned,
            bins.filter(is_target_bin),
            *keys,
            "_bin",
            how="inner",
            nulls_match=True,
        )
        .groupBy(*keys, "_bin", "_below", "count", column)
        .agg(count("*").alias("_times"))
    )
    rank = offset + F.sum("_times").over(
        Window.partitionBy(*keys, "_bin").orderBy(column)
    )
    percentiles = (
        F.min(when(reaches_percentile(col("_rank"), percent), col(column))).alias(name)
        for name, percent in percents.items()
    )
    return (
        candidates.withColumn("_rank", rank).groupBy(*keys, "count").agg(*percentiles)
    )
