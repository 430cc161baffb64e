"""Warehouse of Parquet tables under a single root location, with one catalog database per layer."""

from __future__ import annotations

import hashlib
import logging
import math
import re
from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticket_marts.session import get_shuffle_partitions
from ticket_marts.sources.history import history_path, read_history
from ticket_marts.storage import files
from ticket_marts.storage.appends import isolated_append_writer
from ticket_marts.storage.merged import MergedFiles
from ticket_marts.storage.scratch import new_scratch_path
from ticket_marts.tables import ENTITIES, TICKETS, Entity, Table, to_ddl

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "mart", "meta")
BASE_TABLES = (
    *(entity.raw for entity in ENTITIES),
    *(entity.clean for entity in ENTITIES),
)
_BUCKET_MARKER_PREFIX = "_buckets-"
_AS_OF_MARKER_PREFIX = "_as_of-"
_RAW_BYTES_PER_BUCKET = 2**29


class Warehouse:
    """Reads and writes the tables at `<location>/<layer>/<table>`.

    Tables are registered as `<name>_<layer>.<table>`. The default name is derived from the
    location to avoid collisions between warehouses in the same catalog. The tables are external,
    so a new session with an empty catalog can still find the data.

    The ticket tables are bucketed, so the shuffle that selects each ticket's latest version is
    reused by the survey join and the uniqueness checks. Each rebuild recomputes the bucket count:
    `buckets` if given, otherwise enough for the raw ticket volume and the session's shuffle
    partitions. Marker files next to the data record it and the as-of time used for ticket ages.

    `archive` is a directory of historical raw data. It is treated as part of the raw layer, but is
    read in place and never written to. `on_write` is called after each completed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        buckets: int | None = None,
        archive: str | None = None,
        on_write: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name
            or f"helpdesk_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"not a usable warehouse name: {self.name!r}")
        self._is_named = name is not None
        self._buckets = buckets
        self._archive = archive
        self._on_write = on_write
        self._known_layers: set[str] = set()
        self._declared_buckets: dict[str, int] = {}

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        data_dir: str,
        on_write: Callable[[Table], None] | None = None,
    ) -> Warehouse:
        """Create a warehouse in the shared scratch directory, with `data_dir` as its archive."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            archive=data_dir,
            on_write=on_write,
        )

    def create(self) -> None:
        """Create the layer databases and the raw and staging tables if they do not exist."""
        for layer in LAYERS:
            self._database(layer)
        for table in BASE_TABLES:
            self._identifier(table)

    def folder(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table.layer}/{table.name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""
        identifier = self._identifier(table)
        if table.layer == "raw" and (merged_files := self.merged_files(table)).folders:
            return merged_files.read()
        self.spark.catalog.refreshTable(identifier)
        return self.spark.table(identifier)

    def merged_files(self, table: Table) -> MergedFiles:
        """Return a raw table's file set, accounting for any compactions."""
        return MergedFiles(self.spark, self.folder(table), table.types)

    def as_of(self, table: Table) -> datetime | None:
        """Return the as-of timestamp of a derived table's last build, if recorded."""
        timestamp = self._note(table, _AS_OF_MARKER_PREFIX)
        return datetime.fromisoformat(timestamp) if timestamp else None

    def history(self, entity: Entity) -> DataFrame:
        """Read all raw rows of an entity, including archived rows."""
        raw_df = self.read(entity.raw)
        if self._archive is None:
            return raw_df
        return read_history(self.spark, self._archive, entity).unionByName(raw_df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        identifier = self._identifier(table)
        typed_df = df.select(*table.columns).to(self.spark.table(identifier).schema)
        isolated_append_writer(typed_df).parquet(self.folder(table))
        self.spark.catalog.refreshTable(identifier)
        self._announce("appended to", table)

    def replace(
        self, table: Table, df: DataFrame, as_of: datetime | None = None
    ) -> None:
        """Overwrite a derived table. This is not atomic, so rerun it if interrupted."""
        if table.layer == "raw":
            raise ValueError("raw tables are append-only")
        if table.bucketed_by:
            self._replace_buckets(table, df)
        else:
            df.select(*table.columns).write.insertInto(
                self._identifier(table), overwrite=True
            )
        if as_of:
            self._add_note(table, f"{_AS_OF_MARKER_PREFIX}{as_of:%Y%m%dT%H%M%S.%f}")
        self._announce("replaced", table)

    def declare_merged(self, table: Table) -> None:
        """Register a raw table as a view over its compacted and newly appended files."""
        identifier = f"{self._database(table.layer)}.{table.name}"
        catalog = self.spark.catalog
        self._declare(f"{identifier}_appended", table, buckets=0)
        if (
            catalog.tableExists(identifier)
            and catalog.getTable(identifier).tableType != "VIEW"
        ):
            self.spark.sql(f"DROP TABLE {identifier}")
        query = self.merged_files(table).as_sql(f"{identifier}_appended")
        self.spark.sql(f"CREATE OR REPLACE VIEW {identifier} AS {query}")

    def create_view(self, entity: Entity) -> None:
        """Expose an entity's staging table as a view in the mart layer."""
        source = self._identifier(entity.clean)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._view(entity)} AS SELECT * FROM {source}"
        )

    def read_view(self, entity: Entity) -> DataFrame:
        """Read the mart view of an entity's staging table, creating the view if it is missing."""
        if not self.spark.catalog.tableExists(self._view(entity)):
            self.create_view(entity)
        return self.spark.table(self._view(entity))

    def _replace_buckets(self, table: Table, df: DataFrame) -> None:
        """Overwrite a bucketed table, registering it last so that its metadata matches the files."""
        identifier = f"{self._database(table.layer)}.{table.name}"
        num_buckets = self._bucket_count()
        # Write one file per bucket. Spark skips the shuffle if the partitioning already matches.
        typed_df = df.to(StructType.fromDDL(to_ddl(table.types)))
        partitioned_df = typed_df.repartition(num_buckets, table.bucketed_by)
        writer = partitioned_df.write.bucketBy(num_buckets, table.bucketed_by)
        writer.saveAsTable(identifier, "parquet", "overwrite", path=self.folder(table))
        self._add_note(table, f"{_BUCKET_MARKER_PREFIX}{num_buckets}")
        self._declared_buckets[identifier] = num_buckets

    def _bucket_count(self) -> int:
        if self._buckets:
            return self._buckets
        raw_bytes = files.size_in_bytes(self.spark, self.folder(TICKETS.raw))
        raw_bytes += files.size_in_bytes(
            self.spark, self.merged_files(TICKETS.raw).home
        )
        if self._archive:
            raw_bytes += files.size_in_bytes(
                self.spark, history_path(self._archive, TICKETS)
            )
        return max(
            get_shuffle_partitions(self.spark),
            math.ceil(raw_bytes / _RAW_BYTES_PER_BUCKET),
        )

    def _add_note(self, table: Table, marker_name: str) -> None:
        """Write an empty marker file to the table directory. Overwriting the table removes it."""
        files.make_empty_file(self.spark, f"{self.folder(table)}/{marker_name}")

    def _note(self, table: Table, prefix: str) -> str | None:
        markers = files.matching(
            self.spark, f"{files.literal(self.folder(table))}/{prefix}*"
        )
        return next((marker.uri.rpartition(prefix)[2] for marker in markers), None)

    def _announce(self, action: str, table: Table) -> None:
        log.info("%s %s", action, self._identifier(table))
        if self._on_write:
            self._on_write(table)

    def _view(self, entity: Entity) -> str:
        return f"{self._database('mart')}.{entity.view}"

    def _database(self, layer: str) -> str:
        database = f"{self.name}_{layer}"
        if layer not in self._known_layers:
            folder = f"{self.location}/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(folder)}"
            )
            if self._is_named:
                self._require_at(database, folder)
            self._known_layers.add(layer)
        return database

    def _require_at(self, database: str, expected_location: str) -> None:
        """Validate the database location so a name collision cannot write to another warehouse."""
        actual_location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(self.spark, actual_location) != expected_location:
            raise ValueError(
                f"the database {database} belongs to {actual_location}, not to {expected_location}"
            )

    def _identifier(self, table: Table) -> str:
        """Return the qualified table name, syncing its catalog entry with the current file layout."""
        identifier = f"{self._database(table.layer)}.{table.name}"
        buckets = int(
            table.bucketed_by and self._note(table, _BUCKET_MARKER_PREFIX) or 0
        )
        if self._declared_buckets.get(identifier) != buckets:
            if table.bucketed_by and self._buckets_in_catalog(identifier) not in (
                None,
                buckets,
            ):
                self.spark.sql(f"DROP TABLE {identifier}")
            if table.layer == "raw" and self.merged_files(table).folders:
                self.declare_merged(table)
            else:
                self._declare(identifier, table, buckets)
            self._declared_buckets[identifier] = buckets
        return identifier

    def _buckets_in_catalog(self, identifier: str) -> int | None:
        if not self.spark.catalog.tableExists(identifier):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {identifier}").collect()
        return next(
            (int(row.data_type) for row in details if row.col_name == "Num Buckets"), 0
        )

    def _declare(self, identifier: str, table: Table, buckets: int) -> None:
        folder = self.folder(table)
        files.make_folder(self.spark, folder)
        bucket_clause = (
            f"CLUSTERED BY ({table.bucketed_by}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier} ({to_ddl(table.types)}) "
            f"USING parquet {bucket_clause} LOCATION {_quote_sql_string(folder)}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
