"""Atomic small-file compaction for an append-only Parquet directory.

A compaction writes its output to a new directory next to the table, followed by a manifest of all
replaced files. It commits when the manifest is complete. No files are moved or deleted, so
concurrent reads and appends are unaffected, and an interrupted compaction has no effect.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from ticket_marts.storage import files
from ticket_marts.tables import ARRIVAL_TYPES, ColumnTypes, to_ddl

_MERGED_SUFFIX = "_merged"


class MergedFiles:
    """Tracks the active files in `folder` and in committed compactions (`folders` under `home`)."""

    def __init__(self, spark: SparkSession, folder: str, types: ColumnTypes):
        self._spark = spark
        self._folder = folder
        self._types = types
        self.home = folder + _MERGED_SUFFIX
        self._attempts = [
            f"{self.home}/{name}" for name in files.list_names(spark, self.home)
        ]
        self.folders = [
            path
            for path in self._attempts
            if files.exists(spark, f"{path}/replaced/_SUCCESS")
        ]

    @property
    def pattern(self) -> str:
        """Glob matching all appended and compacted files. Readers must tolerate duplicate rows."""
        return f"{files.literal(self._folder)}{{,{_MERGED_SUFFIX}/*/rows}}"

    def read(self) -> DataFrame:
        """Read the active files. Replaced files are pruned at planning time and never opened."""
        df = self._spark.read.schema(to_ddl(self._types)).parquet(*self._sources())
        if self.folders:
            replaced_names = [row.name for row in self._replaced().collect()]
            df = df.filter(~col("_metadata.file_name").isin(replaced_names))
        return df.select(*self._types)

    def as_sql(self, appended_table: str) -> str:
        """Build a SQL query over the active files. `appended_table` names a table over `folder`."""
        tables = [appended_table, *(f"parquet.`{path}/rows`" for path in self.folders)]
        union_sql = " UNION ALL ".join(
            f"SELECT *, _metadata.file_name AS name FROM {t}" for t in tables
        )
        manifest = f"parquet.`{self.folders[-1]}/replaced`"
        return f"SELECT {', '.join(self._types)} FROM ({union_sql}) ANTI JOIN {manifest} USING (name)"

    def listing(self) -> DataFrame:
        """Return the `uri`, `name`, `bytes` and `replaced` flag of each data file."""
        binary_df = self._spark.read.format("binaryFile").load(self._sources())
        files_df = binary_df.select(
            "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
        )
        files_df = files_df.toDF("uri", "name", "bytes")
        if not self.folders:
            return files_df.withColumn("replaced", lit(False))
        replaced_df = self._replaced().withColumn("replaced", lit(True))
        return files_df.join(replaced_df, "name", "left").fillna(
            False, subset=["replaced"]
        )

    def merge(self, target_bytes: int) -> bool:
        """Compact files small enough to combine within `target_bytes`; return False if none are."""
        files_df = self.listing()
        small_files = files_df.filter(
            ~col("replaced") & (col("bytes") < target_bytes)
        ).collect()
        min_bytes = min((file.bytes for file in small_files), default=0)
        # Rewriting a file close to the target size only pays off if nothing else can be compacted.
        for max_bytes in (target_bytes // 2, target_bytes - min_bytes):
            if (
                len(
                    input_files := [
                        file for file in small_files if file.bytes <= max_bytes
                    ]
                )
                > 1
            ):
                break
        else:
            return False
        num_partitions = min(
            math.ceil(sum(file.bytes for file in input_files) / target_bytes),
            len(input_files) - 1,
        )
        paths = files.reader_paths(file.uri for file in input_files)
        source_df = self._spark.read.schema(to_ddl(self._types)).parquet(*paths)
        attempt_id = (
            int(self._attempts[-1].rpartition("/")[2]) + 1 if self._attempts else 0
        )
        output_dir = f"{self.home}/{attempt_id:06d}"
        _repartition_by_arrival(source_df, num_partitions).write.parquet(
            f"{output_dir}/rows"
        )
        if _checksum(source_df) != _checksum(
            self._spark.read.parquet(files.literal(f"{output_dir}/rows"))
        ):
            raise RuntimeError(
                f"the files in {output_dir} do not hold the rows they were made from"
            )

        input_names_df = self._spark.createDataFrame(
            [(file.name,) for file in input_files], "name string"
        )
        writer = (
            input_names_df.union(files_df.filter("replaced").select("name"))
            .coalesce(1)
            .write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{output_dir}/replaced")
        return True

    def _sources(self) -> list[str]:
        return [
            *map(
                files.literal,
                [self._folder, *(f"{path}/rows" for path in self.folders)],
            )
        ]

    def _replaced(self) -> DataFrame:
        path = files.literal(f"{self.folders[-1]}/replaced")
        return self._spark.read.schema("name string").parquet(path)


def _repartition_by_arrival(df: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort by arrival order so that scans for recent loads can skip files."""
    return df.repartitionByRange(num_partitions, *ARRIVAL_TYPES).sortWithinPartitions(
        *ARRIVAL_TYPES
    )


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, accounting for null positions."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
