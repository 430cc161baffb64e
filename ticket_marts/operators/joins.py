"""DataFrame unions and skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ticket_marts.functions.measures import safe_divide
from ticket_marts.functions.nulls import all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has at most one match per row.

    No broadcast hint is applied: Spark broadcasts the table if it is under the session's threshold
    and shuffles otherwise. Adaptive query execution then splits skewed partitions, but only if
    both sides come directly from a shuffle, which is not the case for a table just deduplicated
    on the join key. Null-safe equality produces its own shuffle keys, so it is used even when
    `nulls_match` is false; null keys are filtered out of the lookup table instead.

    Materialize a small lookup table derived from large inputs first, so that Spark knows its size.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        condition.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join key exists in `other_df`, using null-safe equality."""
    return lookup(
        df, other_df.select(*keys).distinct(), *keys, how="left_semi", nulls_match=True
    )


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join key does not exist in `other_df`, using null-safe equality."""
    return lookup(
        df, other_df.select(*keys).distinct(), *keys, how="left_anti", nulls_match=True
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent. Rows with a null key are always orphans."""
    return lookup(children, parents.select(key).distinct(), key, how="left_anti")


def flag_orphans(
    children: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that flags child rows with no matching parent."""
    parent_keys = parents.select(key, lit(False).alias(flag_col)).distinct()
    return lookup(children, parent_keys, key).fillna(True, subset=[flag_col])


def with_share(counts: DataFrame, column: str, *group_keys: str) -> DataFrame:
    """Add `share`: each row's fraction of the column total, overall or within its group.

    The totals are aggregated and joined back, which scans `counts` twice; a window function would
    process an entire group in a single task.
    """
    totals = counts.groupBy(*group_keys).agg(F.sum(column).alias("_total"))
    if not group_keys:
        return counts.withColumn("share", safe_divide(col(column), totals.scalar()))
    with_totals = lookup(counts, totals, *group_keys, nulls_match=True)
    return with_totals.withColumn(
        "share", safe_divide(col(column), col("_total"))
    ).drop("_total")
