"""Discover deliveries that are pending ingestion.

A delivery is one file or one survey service response. It is a row with a unique `load_id`,
its `received_at`, and either `source_file` and `content` or `url`, `http_status` and `body`.
An inbox is a Parquet table of such rows, or a landing directory of source files.

A file's row has no content, so listing does not open any files. It has the file's `uri` and an
`identity` made of its full path, modification time and size, so a rewritten file counts as a new
delivery. `load_ids` maps identities to load IDs. Files that cannot be read as deliveries are
still listed, with an error in `fault`, so that every inbox entry gets a validation result.

A sender can add partition-style labels to a file's path, as in
`load_id=7/received_at=2025-04-02/tickets.csv`. An unlabelled file uses its modification time as
`received_at` and gets an ID greater than all labelled IDs, so label either all of an entity's
deliveries or none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    timestamp_millis,
    try_url_decode,
    unix_millis,
    when,
)

from ticket_marts.storage import files
from ticket_marts.storage.listing import list_hidden_entries, read_with_bounded_listing
from ticket_marts.storage.scratch import materialize
from ticket_marts.tables import Entity, to_ddl

_DELIVERY_METADATA_TYPES = {"load_id": "bigint", "received_at": "timestamp_ntz"}
DELIVERY_TYPES = {
    "csv": {**_DELIVERY_METADATA_TYPES, "source_file": "string", "content": "string"},
    "xlsx": {**_DELIVERY_METADATA_TYPES, "source_file": "string", "content": "binary"},
    "json": {
        **_DELIVERY_METADATA_TYPES,
        "url": "string",
        "http_status": "int",
        "body": "string",
    },
}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "modified_millis": pa.int64(), "bytes": pa.int64()}
)
# Markers, metadata, staging directories and checksums that Spark and Hadoop write with their output.
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging.*|\..*\.crc"
)


def read_inbox(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Return all of an entity's deliveries in a data directory.

    For tickets, these are the rows of `ticket_files.parquet`, the files under `ticket_files/`,
    and top-level files such as `tickets.csv` or `Tickets_0402.CSV`.
    """
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"no data folder at {data_dir}")
    schema = to_ddl(DELIVERY_TYPES[entity.file_format])
    inbox_path = f"{data_dir}/{entity.inbox}"
    top_level_glob = f"{files.literal(data_dir)}/{_case_insensitive_glob(entity.name)}*.{_case_insensitive_glob(entity.file_format)}"
    sources = []
    if files.exists(spark, f"{inbox_path}.parquet"):
        sources.append(spark.read.schema(schema).parquet(f"{inbox_path}.parquet"))
    if files.exists(spark, inbox_path):
        sources.append(read_folder(spark, inbox_path, entity))
    if files.count_matching(spark, top_level_glob):
        scan = _scan_binary_files(spark, top_level_glob)
        sources.append(
            as_deliveries(
                _select_file_metadata(scan).union(
                    _entries_to_df(spark, _find_empty_files(scan))
                ),
                entity,
            )
        )
    if not sources:
        return spark.createDataFrame([], schema).limit(0)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def read_folder(
    spark: SparkSession, directory: str, entity: Entity, suffix: str | None = None
) -> DataFrame:
    """List a directory recursively and return its entries as deliveries."""
    scan = _scan_binary_files(spark, files.literal(directory))
    entries = _select_file_metadata(scan).union(
        overlooked_files(spark, directory, scan)
    )
    return as_deliveries(entries, entity, suffix)


def watch_folder(
    spark: SparkSession, directory: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream metadata of new files under a directory for `as_deliveries`, without opening them."""
    options = {"recursiveFileLookup": "true", **file_stream_options(files_per_batch)}

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return _select_file_metadata(
            reader.options(**options).load(files.literal(directory))
        )

    return read_with_bounded_listing(spark, read_stream)


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options, raising `maxFileAge` so Spark does not skip week-old files."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def overlooked_files(
    spark: SparkSession, directory: str, scan: DataFrame | None = None
) -> DataFrame:
    """List the empty files and hidden entries that Spark's readers silently skip."""
    scan = _scan_binary_files(spark, files.literal(directory)) if scan is None else scan
    return _entries_to_df(
        spark, [*_find_empty_files(scan), *_find_hidden_entries(spark, directory)]
    )


def as_deliveries(
    entries: DataFrame, entity: Entity, suffix: str | None = None
) -> DataFrame:
    """Add delivery metadata to listed files.

    File names must end in `suffix`, which defaults to the entity's file format.
    """
    suffix = f".{suffix or entity.file_format}"
    path = _url_decode(col("uri"))
    file_name = substring_index(path, "/", -1)
    modified_at = timestamp_millis("modified_millis")

    def extract_label(key: str) -> Column:
        pattern = f".*/{key}=([^/]+)/"
        return when(
            path.contains(f"/{key}="), _url_decode(regexp_extract(path, pattern, 1))
        )

    labels = {
        key: extract_label(key).try_cast(dtype)
        for key, dtype in _DELIVERY_METADATA_TYPES.items()
    }
    error = coalesce(
        when(file_name.rlike("^[_.]"), "a name that starts with _ or . cannot be read"),
        when(~file_name.rlike(rf"(?i)\Q{suffix}\E\z"), f"not a {suffix} file"),
        when(col("bytes") == 0, "empty file"),
        *(
            when(
                extract_label(key).isNotNull() & value.isNull(),
                f"malformed label {key}",
            )
            for key, value in labels.items()
        ),
    )
    values = {
        "load_id": labels["load_id"],
        "received_at": coalesce(
            labels["received_at"], modified_at.cast("timestamp_ntz")
        ),
        "source_file": coalesce(extract_label("source_file"), file_name),
        "url": path,
        "http_status": lit(200),
    }
    types = DELIVERY_TYPES[entity.file_format]
    deliveries = entries.select(
        *(
            values.get(key, lit(None)).cast(dtype).alias(key)
            for key, dtype in types.items()
        ),
        "uri",
        concat_ws(" ", "uri", "modified_millis", "bytes").alias("identity"),
        error.alias("fault"),
    )
    return materialize(deliveries, "inbox")


def collect_paths(deliveries: DataFrame) -> list[str]:
    """Collect file paths to the driver, since Spark's readers need them as a list."""
    return files.reader_paths(row.uri for row in deliveries.select("uri").collect())


def with_contents(deliveries: DataFrame) -> DataFrame:
    """Populate `content` or `body` for files that must be read in full."""

    def read_contents(session: SparkSession) -> DataFrame:
        scan = session.read.format("binaryFile").load(collect_paths(deliveries))
        return scan.select("_metadata.file_path", "content").toDF("uri", "read")

    file_contents = read_with_bounded_listing(deliveries.sparkSession, read_contents)
    column = "body" if "body" in deliveries.columns else "content"
    content = col("read").cast(deliveries.schema[column].dataType)
    return (
        file_contents.join(deliveries, "uri")
        .withColumn(column, content)
        .drop("uri", "read")
    )


def _case_insensitive_glob(text: str) -> str:
    return "".join(f"[{letter.lower()}{letter.upper()}]" for letter in text)


def _scan_binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(pattern)
    )


def _select_file_metadata(scan: DataFrame) -> DataFrame:
    return scan.select(
        col("_metadata.file_path").alias("uri"),
        unix_millis("_metadata.file_modification_time").alias("modified_millis"),
        col("_metadata.file_size").alias("bytes"),
    )


def _entries_to_df(
    spark: SparkSession, entries: Iterable[files.FileEntry]
) -> DataFrame:
    rows = [entry._asdict() for entry in entries]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _ENTRY_SCHEMA))


def _find_empty_files(scan: DataFrame) -> Iterator[files.FileEntry]:
    empty_files = files.listed_uris(scan).join(
        _select_file_metadata(scan), "uri", "left_anti"
    )
    for path in collect_paths(empty_files):
        yield from files.matching(scan.sparkSession, path)


def _find_hidden_entries(
    spark: SparkSession, directory: str
) -> Iterator[files.FileEntry]:
    for entry in list_hidden_entries(spark, directory):
        name = entry.uri.rpartition("/")[2]
        is_listed_by_spark = name.startswith("_") and "=" in name
        if not is_listed_by_spark and not _WRITER_ARTIFACT_PATTERN.fullmatch(name):
            yield entry


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
