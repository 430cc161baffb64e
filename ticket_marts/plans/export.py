"""Parquet export of the ticket fact table for external consumers, partitioned by creation month."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from ticket_marts.storage import files
from ticket_marts.tables import FACT_TICKETS, to_ddl

MONTH_COLUMN = "created_month"
UNKNOWN_MONTH = "unknown"
_PARTITION_DIR_PATTERN = re.compile(rf"{MONTH_COLUMN}=(\d{{4}}-\d\d|{UNKNOWN_MONTH})")


def export_months(
    fact: DataFrame, path: str, months: Collection[str] | None = None
) -> None:
    """Overwrite the given YYYY-MM partitions (default: all), leaving the rest of `path` intact."""
    spark = fact.sparkSession
    month = coalesce(date_format("created_date", "yyyy-MM"), lit(UNKNOWN_MONTH))
    df = fact.select(*FACT_TICKETS.columns, month.alias(MONTH_COLUMN))
    existing = {
        m[1]
        for m in map(_PARTITION_DIR_PATTERN.fullmatch, files.list_names(spark, path))
        if m
    }
    if months is not None:
        df = df.filter(col(MONTH_COLUMN).isin(*months))
        existing &= set(months)

    # Rebalancing splits large partitions across tasks and writes each small one as a single file.
    writer = df.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")

    # Corrections can leave a month with no tickets. Dynamic overwrite skips it, so clear it here.
    if existing:
        for stale_month in existing - {
            row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()
        }:
            df.drop(MONTH_COLUMN).limit(0).write.parquet(
                f"{path}/{MONTH_COLUMN}={stale_month}", mode="overwrite"
            )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported fact table, including its `created_month` partition column."""
    return spark.read.schema(
        to_ddl({**FACT_TICKETS.types, MONTH_COLUMN: "string"})
    ).parquet(path)
