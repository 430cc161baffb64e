"""Approximate customer counts using mergeable sketches, which avoid shuffling customer IDs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from ticket_marts.functions.clock import trailing_window_end_dates
from ticket_marts.functions.measures import ticket_count, total
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.models.daily import calendar_days

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a maximum error of 0.035% of the total row count.
_MAX_TRACKED_CUSTOMERS = 10_000
_MERGE_TASKS = 256


def active_customers(
    tickets: DataFrame, calendar: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count tickets and estimate distinct customers in a trailing window per day and department."""
    # Hash the IDs first because the sketch ignores empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias(
        "customers"
    )
    daily_sketches = (
        tickets.filter(all_not_null("customer_id", "created_date"))
        .groupBy("department_id", "created_date")
        .agg(ticket_count(), customer_sketch)
    )
    window_end_dates = trailing_window_end_dates(col("created_date"), lit(window_days))
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        daily_sketches.withColumn("support_date", explode(window_end_dates))
        .join(calendar_days(calendar), "support_date", "left_semi")
        .groupBy("support_date", "department_id")
        .agg(
            total("tickets"),
            least(estimate, F.sum("tickets")).alias("active_customers"),
        )
    )


def heavy_customers(raw_tickets: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Return customers whose estimated share of the raw rows is at least `min_share`.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    max_tracked = lit(_MAX_TRACKED_CUSTOMERS)
    sketch = call_function("approx_top_k_accumulate", col("customer_id"), max_tracked)
    partial_sketches = (
        raw_tickets.filter(all_not_null("customer_id"))
        .withColumn("part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("part")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    # At most 1/min_share customers can reach that share; double it to allow for overestimates.
    k = min(math.ceil(2 / min_share), _MAX_TRACKED_CUSTOMERS)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    # Group by a constant so that empty input returns no rows instead of failing the merge.
    summary = partial_sketches.groupBy(lit("all")).agg(
        top_k.alias("leaders"), total("rows")
    )
    return (
        summary.select("rows", inline("leaders"))
        .filter(col("count") >= col("rows") * min_share)
        .select(col("item").alias("customer_id"), col("count").alias("estimated_rows"))
    )
