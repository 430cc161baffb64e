"""Streaming data quality metrics per load, to detect bad exports before the nightly run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    lit,
    when,
)

from ticket_marts.operators.joins import semi_join
from ticket_marts.quality.checks import (
    MISSING_PARENTS,
    flag_missing_parents,
    raw_ticket_faults,
)
from ticket_marts.streaming.live_table import LiveTable
from ticket_marts.tables import AGENTS, ARRIVAL_TYPES, DEPARTMENTS, Entity


class LoadQuality(LiveTable):
    """Counts total and invalid rows per load from the raw ticket stream.

    Rows from a retried write must count once, however late the duplicates arrive. Each load keeps
    a bitmap of row numbers per metric, which is exact, mergeable and uses one bit per row.

    `read_raw` reads the agents and departments used for referential integrity checks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, read_raw: Callable[[Entity], DataFrame]
    ):
        super().__init__(spark, folder)
        self._raw = read_raw
        self._counted = {
            "row_count": lit(True),
            **raw_ticket_faults(),
            **{name: col(name) for name in MISSING_PARENTS},
        }
        key_types = {"load_id": "bigint", "block": "bigint"}
        self._seen = self._table(
            "seen", key_types | dict.fromkeys(self._counted, "binary"), *key_types
        )
        self._report = self._table(
            "report", dict.fromkeys(["load_id", *self._counted], "bigint"), "load_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamp_cols = ("created_at", "first_response_at", "resolved_at")
        return stream.select(
            "ticket_id", "agent_id", "department_id", *timestamp_cols, *ARRIVAL_TYPES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_missing_parents(
            batch_df, self._raw(AGENTS), self._raw(DEPARTMENTS)
        )
        bit_position = bitmap_bit_position("row_seq")
        batch_bitmaps_df = flagged_df.groupBy(
            "load_id", bitmap_bucket_number("row_seq").alias("block")
        ).agg(
            *(
                bitmap_construct_agg(when(condition, bit_position)).alias(name)
                for name, condition in self._counted.items()
            )
        )
        merged_bitmaps_df = (
            semi_join(self._seen.read(batch_id), batch_df, "load_id")
            .unionByName(batch_bitmaps_df)
            .groupBy("load_id", "block")
            .agg(*(bitmap_or_agg(name).alias(name) for name in self._counted))
        )
        count_exprs = (F.sum(bitmap_count(name)).alias(name) for name in self._counted)
        bitmaps_by_load = self._seen.upsert(merged_bitmaps_df, batch_id).groupBy(
            "load_id"
        )
        self._report.upsert(bitmaps_by_load.agg(*count_exprs), batch_id)

    def read(self) -> DataFrame:
        return self._report.read()
