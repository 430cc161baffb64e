"""Read CSV files with a header row into string-typed records.

Spark's CSV reader assumes one column order for all files, does not number records, and can only
fail the whole job or handle malformed rows individually. Ingestion needs a header, record numbers
and a validation result per file, so parsing uses column expressions instead, entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    posexplode_outer,
    when,
)

from ticket_marts.operators.joins import lookup
from ticket_marts.sources import csv_syntax
from ticket_marts.sources.csv_blocks import read_file_records
from ticket_marts.sources.inbox import collect_paths
from ticket_marts.sources.layout import (
    DELIVERY_METADATA_COLUMNS,
    map_fields_to_columns,
    header_layout,
    repartition_records,
)
from ticket_marts.storage.scratch import materialize


def read_csv(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each delivery into records and map their fields to named columns."""
    record = col("record")
    error = when(~is_valid_utf8(record), "not UTF-8 text").when(
        csv_syntax.has_unclosed_quote(record), "unclosed quote"
    )
    records = _split_deliveries(
        deliveries.withColumn("ingestion_ts", col("received_at")), columns
    )
    parsed_columns = {
        "fields": csv_syntax.split_fields(record),
        "fault": coalesce("fault", error),
    }
    return map_fields_to_columns(records.withColumns(parsed_columns), columns)


def _split_deliveries(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split deliveries into records: inline content directly, and files of any size in blocks."""
    if "uri" not in deliveries.columns:
        return _split_inline_contents(deliveries, columns)
    metadata = deliveries.select(*DELIVERY_METADATA_COLUMNS, "uri")
    records = read_file_records(deliveries.sparkSession, collect_paths(metadata))
    first_records = metadata.join(records.filter(col("position") == 0), "uri", "left")
    headers = materialize(
        _with_layout(first_records, col("record"), columns), "headers"
    )
    data_rows = lookup(
        records.filter(col("position") > 0), headers.drop("position", "record"), "uri"
    )
    return headers.unionByName(data_rows).withColumn("fault", lit(None).cast("string"))


def _split_inline_contents(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    content = col("content")
    validated = deliveries.withColumn(
        "fault", when(~is_valid_utf8(content), "not UTF-8 text")
    )
    records = _with_layout(
        validated, csv_syntax.extract_first_record(content), columns
    ).select(
        *DELIVERY_METADATA_COLUMNS,
        "layout",
        "fault",
        posexplode_outer(csv_syntax.extract_records(content)).alias(
            "position", "record"
        ),
    )
    return repartition_records(records)


def _with_layout(df: DataFrame, header: Column, columns: Sequence[str]) -> DataFrame:
    with_names = df.withColumn("names", csv_syntax.split_fields(header))
    return with_names.withColumn("layout", header_layout(col("names"), columns)).drop(
        "names"
    )
