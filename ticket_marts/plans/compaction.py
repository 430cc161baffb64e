"""Compaction of the small files that nightly appends create in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ticket_marts.functions.nulls import null_to_zero
from ticket_marts.operators.joins import union_all
from ticket_marts.plans.parallel import run_in_parallel
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import ARRIVAL_TYPES, ENTITIES, Entity

TARGET_FILE_BYTES = 2**28


def compact_raw_layer(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each raw table's small files, keeping every row, and return per-table statistics.

    Replaced files are not deleted automatically; use `list_replaced_files` to find them.
    """
    warehouse.create()

    def count_active_files(entity: Entity) -> int:
        return (
            warehouse.merged_files(entity.raw)
            .listing()
            .filter(~col("replaced"))
            .count()
        )

    def compact(entity: Entity) -> DataFrame:
        files_before = count_active_files(entity)
        if warehouse.merged_files(entity.raw).merge(target_bytes):
            warehouse.declare_merged(entity.raw)
        return (
            warehouse.read(entity.raw)
            .groupBy(*ARRIVAL_TYPES)
            .count()
            .agg(
                lit(entity.name).alias("entity"),
                null_to_zero(F.sum("count")).alias("row_count"),
                count_distinct("load_id").alias("loads"),
                count("*").alias("distinct_rows"),
                lit(files_before).cast("bigint").alias("files_before"),
                lit(count_active_files(entity)).cast("bigint").alias("files_after"),
            )
        )

    return union_all(run_in_parallel(warehouse.spark, compact, ENTITIES))


def list_replaced_files(warehouse: Warehouse) -> DataFrame:
    """Return the `uri` of each raw file that has been replaced by a compacted file."""
    warehouse.create()
    listings = (warehouse.merged_files(entity.raw).listing() for entity in ENTITIES)
    return union_all(listings).filter("replaced").select("uri")
