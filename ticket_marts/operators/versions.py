"""Deduplication and filtering of record versions by ingestion order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number, struct

from ticket_marts.functions.clock import timestamp_ntz_lit
from ticket_marts.operators.joins import lookup
from ticket_marts.tables import ARRIVAL_TYPES


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order, treating null as a regular key value.

    Spark also applies the rank filter before the shuffle, so each input partition emits at most
    one row per key, even for skewed keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_per_key(raw: DataFrame, key: str) -> DataFrame:
    """Return the last ingested version of each key. Nulls are not filled from older versions."""
    return first_per_key(raw, [key], [desc(column) for column in ARRIVAL_TYPES])


def earliest_per_key(raw: DataFrame, key: str) -> DataFrame:
    """Return the first ingested version of each key."""
    return first_per_key(raw, [key], [asc(column) for column in ARRIVAL_TYPES])


def ingested_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the versions ingested before `cutoff`."""
    return raw.filter(col("ingestion_ts") < timestamp_ntz_lit(cutoff))


def filter_newer_versions(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the batch's latest version of each key, unless the stored one is at least as recent.

    `stored` is shuffled, so filter a large table to the batch's keys first.
    """
    stored_versions = stored.select(key, struct(*ARRIVAL_TYPES).alias("_stored"))
    joined = lookup(latest_per_key(batch, key), stored_versions, key, nulls_match=True)
    is_newer = col("_stored").isNull() | (struct(*ARRIVAL_TYPES) > col("_stored"))
    return joined.filter(is_newer).drop("_stored")
