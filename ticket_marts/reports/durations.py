"""Median and tail percentiles of ticket durations, which averages do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, trunc

from ticket_marts.functions.measures import ticket_count
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.percentiles import exact_percentiles

PERCENTS = {"p50_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}


def duration_percentiles(tickets: DataFrame) -> DataFrame:
    """Return exact percentiles of response and resolution minutes per department and priority."""
    measures = [
        col(f"{name}_minutes").alias(name) for name in ("first_response", "resolution")
    ]
    durations = tickets.unpivot(
        ["department_id", "priority"], measures, "measure", "minutes"
    )
    group_cols = ["department_id", "priority", "measure"]
    percentiles = exact_percentiles(
        durations, group_cols, "minutes", PERCENTS, bin_width=60
    )
    return percentiles.withColumnRenamed("count", "tickets")


def approx_resolution_percentiles(
    tickets: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Return approximate resolution time percentiles per department and month.

    The relative rank error is at most 1/accuracy.
    """
    quantiles = [percent / 100 for percent in PERCENTS.values()]
    estimates = percentile_approx("resolution_minutes", quantiles, accuracy)
    return (
        tickets.filter(all_not_null("resolution_minutes"))
        .groupBy("department_id", trunc("created_date", "month").alias("month_start"))
        .agg(
            ticket_count(),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTS)),
        )
    )
