"""The job run log, with one entry when a run starts and another when it ends."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_add, when

from ticket_marts.functions.clock import interval_to_seconds
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.text import clean_category
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.versions import first_per_key
from ticket_marts.storage import files
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import RUN_LOG, to_ddl


@contextmanager
def logged_run(warehouse: Warehouse, name: str) -> Iterator[None]:
    """Log a run's start and outcome. The start is written up front so killed runs appear too.

    IDs are entry creation times in epoch microseconds, and timestamps are in UTC.
    """
    run_id = time.time_ns() // 1000

    def append_entry(entry_id: int, status: str, message: str | None = None) -> None:
        entry = {
            "entry_id": lit(entry_id),
            "run_id": lit(run_id),
            "pipeline_name": lit(name),
            "status": lit(status),
            "started_at": _micros_to_utc(run_id),
            "finished_at": when(lit(entry_id > run_id), _micros_to_utc(entry_id)),
            "message": lit(message).cast("string"),
        }
        warehouse.append(
            RUN_LOG, warehouse.spark.range(1, numPartitions=1).withColumns(entry)
        )

    def finish_run(status: str, message: str | None = None) -> None:
        append_entry(max(time.time_ns() // 1000, run_id + 1), status, message)

    append_entry(run_id, "running")
    try:
        yield
    except Exception as error:
        finish_run("failed", f"{type(error).__name__}: {error}")
        raise
    finish_run("success")


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of the warehouse at this location, or else a data folder's `run_log.parquet`."""
    path = f"{data_dir}/{RUN_LOG.layer}/{RUN_LOG.name}"
    if not files.exists(spark, path):
        path = f"{data_dir}/{RUN_LOG.name}.parquet"
    return spark.read.schema(to_ddl(RUN_LOG.types)).parquet(path)


def run_history(entries: DataFrame) -> DataFrame:
    """Return one row per run, based on its latest log entry.

    A run still marked as running is reported as interrupted if its pipeline has started again.
    """
    runs = first_per_key(
        entries.filter(all_not_null("run_id")), ["run_id"], [desc("entry_id")]
    )
    last_starts = runs.groupBy("pipeline_name").agg(
        F.max("started_at").alias("last_start")
    )
    status = clean_category("status")
    start = col("started_at")
    end = col("finished_at")
    is_interrupted = (status == "RUNNING") & (col("last_start") > start)
    return lookup(runs, last_starts, "pipeline_name").select(
        "run_id",
        "pipeline_name",
        when(is_interrupted, "INTERRUPTED").otherwise(status).alias("status"),
        start,
        end,
        when(end >= start, interval_to_seconds(end - start)).alias("duration_seconds"),
        when(status == "FAILED", col("message")).alias("failure_message"),
    )


def _micros_to_utc(microseconds: int) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", lit(microseconds), epoch)
