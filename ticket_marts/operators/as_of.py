"""As-of (point-in-time) join to the latest version of a key ingested by each row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.sequences import SequencePartitioning, running_max
from ticket_marts.tables import ARRIVAL_TYPES

SHORT_HISTORY_LOADS = 512


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    value: str,
    short_history_loads: int = SHORT_HISTORY_LOADS,
) -> DataFrame:
    """Add the as-of, earliest and latest versions of each row's key, as structs containing `value`.

    `in_force` is the latest version ingested at or before the row's timestamp, or null if there is
    none or the timestamp is null. `earliest` and `latest` are taken over the key's full history.
    The join is null-safe; filter null keys out of `history` if they should not match.

    If no key has more than `short_history_loads` loads, rows are range-joined to validity periods,
    with no shuffle of `df` if the periods are small enough to broadcast. Otherwise rows and
    versions are merged in timestamp order, which takes linear time for any history length.
    """
    version = struct(*ARRIVAL_TYPES, value)
    loads = history.groupBy(key, col("ingestion_ts").alias("_since")).agg(
        F.min(version).alias("_oldest"), F.max(version).alias("_newest")
    )
    if loads.groupBy(key).count().filter(col("count") > short_history_loads).isEmpty():
        return _join_periods(df, loads, key, time, value)
    return _merge_in_time_order(df, loads, key, time)


def _join_periods(
    df: DataFrame, loads: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy("_since")
    versions = loads.select(
        key,
        "_since",
        F.max("_newest").over(ordered_window).alias("in_force"),
        F.min("_oldest").over(key_window).alias("earliest"),
        F.max("_newest").over(key_window).alias("latest"),
        (row_number().over(ordered_window) == 1).alias("_first"),
    )
    current = col("in_force")[value]
    periods = (
        versions.withColumn(
            "_same", current.eqNullSafe(lag(current).over(ordered_window))
        )
        .filter(col("_first") | ~col("_same"))
        .withColumn("_until", lead("_since").over(ordered_window))
    )
    # Earlier and null timestamps match the first period, as they still need `earliest` and `latest`.
    has_started = col(time) >= col("_since")
    not_ended = coalesce(col(time) < col("_until"), lit(True))
    in_period = (col("_first") | has_started) & not_ended
    return lookup(df, periods, key, nulls_match=True, where=in_period).select(
        *df.columns,
        when(has_started, col("in_force")).alias("in_force"),
        "earliest",
        "latest",
    )


def _merge_in_time_order(
    df: DataFrame, loads: DataFrame, key: str, time: str
) -> DataFrame:
    # The `_turn` tiebreaker is null for versions, so they sort before rows with the same timestamp.
    events = df.withColumn("_turn", xxhash64(*df.columns)).unionByName(
        loads.select(key, col("_since").alias(time), "_newest"),
        allowMissingColumns=True,
    )
    merged = SequencePartitioning.of(events, key).scan(
        events, [time, "_turn"], in_force=running_max(col("_newest"))
    )
    history_bounds = loads.groupBy(key).agg(
        F.min("_oldest").alias("earliest"), F.max("_newest").alias("latest")
    )
    as_of_df = merged.filter(all_not_null("_turn")).select(*df.columns, "in_force")
    return lookup(as_of_df, history_bounds, key, nulls_match=True)
