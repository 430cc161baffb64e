"""Streaming ingestion from a landing directory into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticket_marts.plans.ingest import ingest
from ticket_marts.sources.inbox import as_deliveries, overlooked_files, watch_folder
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.streaming.live_table import LiveTable
from ticket_marts.tables import Entity


class LiveIngest(LiveTable):
    """Ingests files from a landing directory and its subdirectories into a raw table.

    Each micro-batch is a regular idempotent load, and rejected files go to the same ledger. The
    file source skips empty and hidden files, so each micro-batch scans for those separately. An
    `availableNow` run fixes its input at startup and scans only once. Files must land atomically
    and under new names. Do not run this job and the nightly load concurrently for the same entity.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entity: Entity,
        landing_dir: str,
        suffix: str | None = None,
    ):
        super().__init__(
            warehouse.spark, f"{warehouse.location}/live/ingest_{entity.name}"
        )
        self._warehouse, self._entity = warehouse, entity
        self._landing, self._suffix = landing_dir, suffix
        self._looks_once = self._has_looked = False

    def arrivals(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return the job's input stream of new files in the landing directory."""
        return watch_folder(self.spark, self._landing, files_per_batch)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        self._looks_once, self._has_looked = not every, False
        return super().start(stream, every)

    def apply(self, batch_df: DataFrame, number: int) -> None:
        if not (self._looks_once and self._has_looked):
            batch_df = batch_df.union(overlooked_files(self.spark, self._landing))
        ingest(
            self._warehouse,
            self._entity,
            as_deliveries(batch_df, self._entity, self._suffix),
        )
        self._has_looked = True

    def read(self) -> DataFrame:
        return self._warehouse.read(self._entity.raw)
