"""Parse delivery records into typed columns and accept or reject each delivery as a whole."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    struct,
    when,
)

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.parsing import PARSERS
from ticket_marts.operators.joins import lookup, union_all
from ticket_marts.sources.csv_files import read_csv
from ticket_marts.sources.inbox import with_contents
from ticket_marts.sources.layout import DELIVERY_METADATA_COLUMNS
from ticket_marts.sources.load_ids import with_provisional_ids
from ticket_marts.sources.survey_replies import SOURCE_NAME, read_replies
from ticket_marts.sources.workbooks import read_workbooks
from ticket_marts.storage.scratch import materialize
from ticket_marts.tables import Entity

Parser = Callable[[Column], Column]

_READERS = {"csv": read_csv, "xlsx": read_workbooks, "json": read_replies}


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Validation results for all deliveries, and the records of the accepted ones."""

    verdicts: DataFrame
    records: DataFrame


def read_records(
    deliveries: DataFrame,
    entity: Entity,
    lenient_parsers: Mapping[str, Parser] | None = None,
) -> DataFrame:
    """Parse deliveries into raw-table rows, with any validation error in `fault`.

    A value that cannot be parsed as its column's type is an error. Columns in `lenient_parsers`
    are exempt: they use the given parsers, and `bad_values` counts their parse failures.
    """
    lenient_parsers = lenient_parsers or {}
    strict_parsers = {
        name: PARSERS[dtype] for name, dtype in entity.types.items() if dtype in PARSERS
    }
    parsers = {**strict_parsers, **lenient_parsers}
    text_records = _read_text_records(with_provisional_ids(deliveries), entity)
    parsed = text_records.select(
        "*", *(parse(col(name)).alias(f"_{name}") for name, parse in parsers.items())
    )
    parse_failed = {
        name: all_not_null(name) & ~all_not_null(f"_{name}") for name in parsers
    }
    parse_errors = (
        when(parse_failed[name], f"malformed {name}")
        for name in strict_parsers
        if name not in lenient_parsers
    )
    return parsed.select(
        *(
            col(f"_{name}").alias(name) if name in parsers else name
            for name in entity.raw.types
        ),
        coalesce("fault", *parse_errors).alias("fault"),
        sum((parse_failed[name].cast("int") for name in lenient_parsers), lit(0)).alias(
            "bad_values"
        ),
    )


def _read_text_records(deliveries: DataFrame, entity: Entity) -> DataFrame:
    """Read inline and file-based deliveries. Those that already have a `fault` are not opened."""
    read = partial(_READERS[entity.file_format], columns=entity.columns)
    if "fault" not in deliveries.columns:
        return read(deliveries)
    valid = deliveries.filter(isnull("fault")).drop("fault")
    sources = [valid]
    if "uri" in valid.columns:
        inline = valid.filter(isnull("uri")).drop("uri")
        file_based = valid.filter(all_not_null("uri"))
        sources = [inline]
        if not file_based.isEmpty():
            file_source = (
                file_based if entity.file_format == "csv" else with_contents(file_based)
            )
            sources = [file_source] if inline.isEmpty() else [file_source, inline]
    invalid = deliveries.filter(all_not_null("fault")).select(
        "load_id",
        col("received_at").alias("ingestion_ts"),
        (
            lit(SOURCE_NAME).alias("source_file")
            if entity.file_format == "json"
            else "source_file"
        ),
        "fault",
    )
    return union_all(map(read, sources)).unionByName(invalid, allowMissingColumns=True)


def verdicts(records: DataFrame) -> DataFrame:
    """Return each delivery's `accepted` flag, accepted `row_count`, and first error as `reason`."""
    row_error = when(col("fault").isNotNull(), struct("row_seq", "fault"))
    totals = records.groupBy(*DELIVERY_METADATA_COLUMNS).agg(
        count("row_seq").alias("records"), F.min(row_error).alias("first")
    )
    is_accepted = col("first").isNull()
    error_location = concat(lit(" in record "), col("first.row_seq"))
    return totals.select(
        *DELIVERY_METADATA_COLUMNS,
        is_accepted.alias("accepted"),
        when(is_accepted, col("records")).otherwise(0).alias("row_count"),
        concat("first.fault", coalesce(error_location, lit(""))).alias("reason"),
    )


def validate_deliveries(
    deliveries: DataFrame,
    entity: Entity,
    lenient_parsers: Mapping[str, Parser] | None = None,
) -> ValidatedDeliveries:
    """Validate deliveries and return the results with the records of error-free deliveries.

    Only the validation results are materialized. The records are parsed again when consumed.
    """
    records = read_records(deliveries, entity, lenient_parsers)
    results = materialize(verdicts(records), "verdicts")
    accepted_ids = results.filter("accepted").select("load_id")
    accepted_records = lookup(
        records.filter(all_not_null("row_seq")),
        accepted_ids,
        "load_id",
        how="left_semi",
    )
    return ValidatedDeliveries(results, accepted_records.drop("fault"))
