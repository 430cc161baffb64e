"""Shared helpers for the CSV, workbook and survey response readers.

Each reader converts deliveries to *text records*: the delivery's `load_id`, `ingestion_ts` and
`source_file`, the record's `row_seq`, one string column per field, and a `fault` that is null when
the structure is valid. A row with a null `row_seq` represents the delivery as a whole, so a
delivery without records still gets a validation result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    floor,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ticket_marts.functions.parsing import null_if_missing

DELIVERY_METADATA_COLUMNS = ("load_id", "ingestion_ts", "source_file")
_RECORDS_PER_BLOCK = 1024


def repartition_records(records: DataFrame) -> DataFrame:
    """Repartition records in blocks so that a large delivery is parsed and written in parallel."""
    return records.repartition("load_id", floor(col("position") / _RECORDS_PER_BLOCK))


def unknown_names_error(names: Column, expected_names: Column) -> Column:
    """Return an error message listing unknown column names, or null if there are none."""
    unknown_names = array_except(names, expected_names)
    return when(
        size(unknown_names) > 0, concat(lit("unknown columns "), to_json(unknown_names))
    )


def header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Return a struct of the header's `width`, the indices of `columns` (`places`), and `fault`."""
    width = size(header)
    expected_names = lit(list(columns))
    error = coalesce(
        when(header.isNull() | (width == 0), "no header"),
        unknown_names_error(header, expected_names),
        when(size(array_distinct(header)) < width, "repeated column"),
    )
    indices = transform(
        expected_names, lambda name: (array_position(header, name) - 1).cast("int")
    )
    return struct(width.alias("width"), indices.alias("places"), error.alias("fault"))


def map_fields_to_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert rows with `layout`, `position`, `fields` and `fault` to text records.

    Position 0 is the header.
    """
    is_data_row = col("position") > 0
    fields = col("fields")
    extra_fields_error = when(
        size(fields) > col("layout.width"), "more fields than the header has"
    )
    validated = df.withColumns(
        {
            "row_seq": when(is_data_row, col("position")).cast("bigint"),
            "texts": when(is_data_row, transform(fields, null_if_missing)),
            "fault": coalesce("fault", "layout.fault", extra_fields_error),
        }
    )
    column_exprs = (
        f"get(texts, layout.places[{index}]) AS {name}"
        for index, name in enumerate(columns)
    )
    return validated.selectExpr(
        *DELIVERY_METADATA_COLUMNS, "row_seq", *column_exprs, "fault"
    )
