"""Read the raw history and its auxiliary tables from Parquet files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticket_marts.tables import (
    HOLIDAYS_SCHEMA,
    RESPONSE_TARGETS_SCHEMA,
    TICKETS,
    Entity,
    to_ddl,
)


def history_path(data_dir: str, entity: Entity) -> str:
    """Return the path of an entity's raw table in a data directory."""
    return f"{data_dir}/raw_{entity.name}.parquet"


def read_history(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all stored versions of an entity's records."""
    return spark.read.schema(to_ddl(entity.raw.types)).parquet(
        history_path(data_dir, entity)
    )


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates and names in `holidays.parquet`."""
    return spark.read.schema(to_ddl(HOLIDAYS_SCHEMA)).parquet(
        f"{data_dir}/holidays.parquet"
    )


def read_response_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the departments' first-response targets."""
    return spark.read.schema(to_ddl(RESPONSE_TARGETS_SCHEMA)).parquet(
        f"{data_dir}/response_targets.parquet"
    )


def read_rerouted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intraday ticket versions exported when a ticket entered a department."""
    return spark.read.schema(to_ddl(TICKETS.raw.types)).parquet(
        f"{data_dir}/rerouted_tickets.parquet"
    )
