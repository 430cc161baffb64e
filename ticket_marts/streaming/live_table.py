"""Raw stream reader and base class for resumable streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticket_marts.sources.inbox import file_stream_options
from ticket_marts.storage.versioned import VersionedTable
from ticket_marts.tables import ColumnTypes, Entity, to_ddl


def read_raw_stream(
    spark: SparkSession, folder: str, entity: Entity, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the rows appended to a directory of raw Parquet files, such as a raw table."""
    reader = spark.readStream.schema(to_ddl(entity.raw.types))
    return reader.options(**file_stream_options(files_per_batch)).parquet(folder)


class LiveTable(ABC):
    """A table maintained by a streaming query, with its checkpoint and state stored in `folder`.

    Each micro-batch reads the table versions that precede it and writes new versions under its
    batch ID. Retries are therefore idempotent: a replayed micro-batch overwrites its earlier
    attempt, with no data loss or double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `foreachBatch`. The source scan can only be pruned here."""
        return stream

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, it stops once it has caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/progress")
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def _table(
        self, name: str, types: ColumnTypes, *keys: str, **table_options
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", types, keys, **table_options
        )
