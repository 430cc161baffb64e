"""Read Excel workbooks into string-typed records.

Each workbook is decoded by a single task, and its rows are then parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticket_marts.sources import sheet_cells
from ticket_marts.sources.layout import (
    DELIVERY_METADATA_COLUMNS,
    map_fields_to_columns,
    header_layout,
    repartition_records,
)

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sheet_cells)

_DECODED_SCHEMA = (
    "load_id bigint, ingestion_ts timestamp_ntz, source_file string, "
    "line struct<header: array<string>, position: int, fields: array<string>, fault: string>"
)


def read_workbooks(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each workbook's first sheet. Row 1 is the header; later non-empty rows are records."""
    with_ingestion_ts = deliveries.withColumn("ingestion_ts", col("received_at"))
    sheet_rows = (
        with_ingestion_ts.select(*DELIVERY_METADATA_COLUMNS, "content")
        .repartition("load_id")
        .mapInArrow(sheet_cells.decode_workbooks, _DECODED_SCHEMA)
        .select(*DELIVERY_METADATA_COLUMNS, "line.*")
    )
    layout = header_layout(col("header"), columns)
    return map_fields_to_columns(
        repartition_records(sheet_rows).withColumn("layout", layout), columns
    )
