"""Assign load IDs to files and requests, which have an `identity` and an optional ID label.

Generated IDs are sequential rather than hashed, so they cannot collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.joins import flag_orphans, lookup
from ticket_marts.operators.sequences import with_row_number
from ticket_marts.storage.scratch import materialize

# Generated IDs start here, well above the IDs that senders supply as labels.
FIRST_GENERATED_ID = 2**62


def assign_load_ids(new_deliveries: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Return `identity`, `load_id` and `fault` for new deliveries, given the IDs already in use.

    A readable delivery keeps its labelled ID if it is available, and gets an error on a conflict.
    All deliveries that do not keep a label get sequential IDs above the current maximum, ordered
    by `received_at` and then `identity`.
    """
    order_by = ["received_at", "identity"]
    requested_id = when(isnull("fault"), col("load_id")).alias("load_id")
    candidates = flag_orphans(
        new_deliveries.select(*order_by, requested_id),
        existing_ids,
        "load_id",
        "is_free",
    )
    id_window = Window.partitionBy(coalesce(col("load_id").cast("string"), "identity"))
    is_first = row_number().over(id_window.orderBy(*order_by)) == 1
    keeps_requested_id = all_not_null("load_id") & col("is_free") & is_first
    candidates = materialize(
        candidates.withColumn("wins", keeps_requested_id), "claims"
    )

    (max_id,) = (
        existing_ids.union(candidates.select("load_id")).agg(F.max("load_id")).first()
    )
    generated_ids = with_row_number(
        candidates.filter(~col("wins")), "number", order_by
    ).select(
        "identity",
        (col("number") + max(max_id or 0, FIRST_GENERATED_ID - 1)).alias("load_id"),
        concat(lit("another delivery has the load id "), "load_id").alias("fault"),
    )
    labelled_ids = candidates.filter("wins").select("identity", "load_id")
    return generated_ids.unionByName(labelled_ids, allowMissingColumns=True)


def with_load_ids(deliveries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply the assigned load ID, and any assignment error, to each delivery with an `identity`."""
    id_lookup = assignments.select(
        "identity", struct("load_id", "fault").alias("given")
    )
    updates = {name: coalesce(f"given.{name}", name) for name in ("load_id", "fault")}
    assigned = (
        lookup(deliveries, id_lookup, "identity", how="inner")
        .withColumns(updates)
        .drop("given")
    )
    without_identity = deliveries.filter(isnull("identity"))
    return (
        materialize(assigned, "load-ids").unionByName(without_identity).drop("identity")
    )


def with_provisional_ids(deliveries: DataFrame) -> DataFrame:
    """Assign load IDs as if the warehouse were empty, for reads that persist nothing."""
    if "identity" not in deliveries.columns:
        return deliveries
    inline_ids = deliveries.filter(isnull("identity")).select("load_id")
    assignments = assign_load_ids(
        deliveries.filter(all_not_null("identity")), inline_ids
    )
    return with_load_ids(deliveries, assignments)
