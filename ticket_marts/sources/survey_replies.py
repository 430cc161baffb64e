"""Read the survey service's JSON responses into string-typed records.

Spark's JSON reader accepts input that must be rejected here: a top-level object, nested values,
or text after the array. An array of flat objects is a regular language, so a regex validates the
body and extracts its objects, and the JSON reader only decodes those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from ticket_marts.sources.layout import (
    DELIVERY_METADATA_COLUMNS,
    repartition_records,
    unknown_names_error,
)
from ticket_marts.tables import to_ddl

SOURCE_NAME = "survey_api"
FIRST_ERROR_STATUS = 400

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_MEMBER = (
    rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null)"
)


def _comma_separated(pattern: str) -> str:
    return rf"{_WHITESPACE}(?:{pattern}{_WHITESPACE}(?:,{_WHITESPACE}{pattern}{_WHITESPACE})*+)?+"


_OBJECT = rf"\{{{_comma_separated(_MEMBER)}\}}"
_BODY = rf"\A{_WHITESPACE}\[{_comma_separated(_OBJECT)}\]{_WHITESPACE}\z"


def read_replies(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One record for each object in a `body`; a failed request is a fault of its delivery."""
    status = col("http_status")
    body = col("body")
    record_json = col("answer")
    error = (
        when(status.isNull(), "no reply")
        .when(status >= FIRST_ERROR_STATUS, format_string("HTTP status %d", status))
        .when(body.isNull() | ~body.rlike(_BODY), "not a JSON array of flat objects")
    )
    json_objects = when(
        col("fault").isNull(), regexp_extract_all(body, lit(_OBJECT), 0)
    )
    records = deliveries.withColumn("fault", error).select(
        "load_id",
        col("received_at").alias("ingestion_ts"),
        lit(SOURCE_NAME).alias("source_file"),
        "fault",
        posexplode_outer(json_objects).alias("position", "answer"),
    )
    decoded = from_json(record_json, to_ddl(dict.fromkeys(columns, "string")))
    unknown_keys_error = unknown_names_error(
        json_object_keys(record_json), lit(list(columns))
    )
    return (
        repartition_records(records)
        .withColumn("decoded", decoded)
        .select(
            *DELIVERY_METADATA_COLUMNS,
            (col("position") + 1).cast("bigint").alias("row_seq"),
            "decoded.*",
            coalesce("fault", unknown_keys_error).alias("fault"),
        )
    )
