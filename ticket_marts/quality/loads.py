"""Load audits: row counts, late arrivals, record changes and restatements of published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    struct,
)

from ticket_marts.functions.nulls import null_to_zero, all_not_null
from ticket_marts.models.daily import FLOW_COUNTS, flow_events, on_calendar
from ticket_marts.operators.sequences import Scan, SequencePartitioning, previous
from ticket_marts.operators.versions import earliest_per_key
from ticket_marts.tables import TICKETS, Entity


def row_counts(raw: DataFrame) -> DataFrame:
    """Count rows per load. Rows in excess of `distinct_rows` are duplicates from retried writes."""
    return raw.groupBy("load_id", "source_file", "ingestion_ts").agg(
        count("*").alias("row_count"), count_distinct("row_seq").alias("distinct_rows")
    )


def late_arrivals(raw_tickets: DataFrame) -> DataFrame:
    """Count new tickets per load date by creation-to-ingestion lag. A lag of one day is normal."""
    first_seen = earliest_per_key(
        raw_tickets.filter(all_not_null(TICKETS.key)), TICKETS.key
    )
    load_date = col("ingestion_ts").cast("date")
    lag_days = datediff(load_date, col("created_at").cast("date"))
    return first_seen.groupBy(load_date.alias("load_date")).agg(
        count("*").alias("new_tickets"),
        count_if(lag_days > 1).alias("late_tickets"),
        count_if(lag_days < 0).alias("future_tickets"),
        count_if(lag_days.isNull()).alias("undated_tickets"),
        F.max(lag_days).alias("max_lag_days"),
    )


def change_summary(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count the new, changed and unchanged keys in each load, plus extra rows for duplicate keys.

    A key's state is its last row in the load. States are compared on raw, uncleaned values.
    """

    def add_previous_state(df: DataFrame, scan: Scan) -> DataFrame:
        states = df.groupBy(entity.key, "load_id").agg(
            max_by(struct(*entity.columns), "row_seq").alias("state"),
            (count("*") - 1).alias("surplus"),
        )
        return scan(states, ["load_id"], before=previous("state"))

    keyed = raw.filter(all_not_null(entity.key))
    with_previous = SequencePartitioning.of(keyed, entity.key).compute(
        keyed, add_previous_state
    )
    is_unchanged = col("state") == col("before.state")
    return with_previous.groupBy("load_id").agg(
        count_if(col("before").isNull()).alias(f"new_{entity.name}"),
        count_if(~is_unchanged).alias(f"changed_{entity.name}"),
        count_if(is_unchanged).alias(f"unchanged_{entity.name}"),
        F.sum("surplus").alias("surplus_rows"),
    )


def restatements(
    old_tickets: DataFrame, new_tickets: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the deltas (new minus old) for days whose counts differ between two ticket snapshots.

    All four counts are additive, so the deltas are sums with the old tickets weighted by -1.
    """
    signed = new_tickets.withColumn("sign", lit(1)).unionByName(
        old_tickets.withColumn("sign", lit(-1))
    )
    count_columns = (*FLOW_COUNTS, "sla_breached_flag")
    deltas = (F.sum(col(name) * col("sign")).alias(name) for name in count_columns)
    totals = (
        flow_events(signed, "sla_breached_flag").groupBy("support_date").agg(*deltas)
    )
    changes = {
        "created_change": col("tickets_created"),
        "resolved_change": col("tickets_resolved"),
        "backlog_change": col("open_backlog"),
        "breach_change": null_to_zero("sla_breached_flag"),
    }
    return (
        on_calendar(totals, days)
        .filter(greatest(*map(F.abs, changes.values())) > 0)
        .select(
            "support_date", *(change.alias(name) for name, change in changes.items())
        )
    )
