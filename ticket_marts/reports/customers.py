"""Customer-level reports. Data may be skewed, as one customer can own a large share of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, struct, when

from ticket_marts.functions.clock import hours_interval, interval_to_hours
from ticket_marts.functions.measures import (
    breach_count,
    mean_of_subtotals,
    subtotal,
    ticket_count,
    total,
)
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.sequences import (
    Scan,
    SequencePartitioning,
    previous,
    running_sum,
)


def customer_summary(tickets: DataFrame) -> DataFrame:
    """Return one summary row per customer. Ties for top issue type are broken lexicographically."""
    per_issue = (
        tickets.filter(all_not_null("customer_id"))
        .groupBy("customer_id", "issue_type")
        .agg(
            ticket_count(),
            count_if(col("resolved_at").isNull()).alias("unresolved"),
            breach_count(),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            subtotal("customer_rating"),
        )
    )
    issue_rank = when(
        col("issue_type").isNotNull(), struct(-col("tickets"), "issue_type")
    )
    return per_issue.groupBy("customer_id").agg(
        total("tickets"),
        total("unresolved"),
        total("sla_breach_count"),
        F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"),
        mean_of_subtotals("customer_rating"),
        F.min(issue_rank)["issue_type"].alias("top_issue_type"),
    )


def repeat_contacts(
    tickets: DataFrame, within_hours: int = 168, skew_like: DataFrame | None = None
) -> DataFrame:
    """Return tickets that repeat a customer's recent issue, with the count of recent contacts.

    Each ticket increments a running count at creation and decrements it `within_hours` later.
    This takes linear time, whereas a sliding window would be quadratic. Pass `skew_like` to detect
    hot keys from a DataFrame that is cheaper to scan than `tickets`.
    """
    keys = ["customer_id", "issue_type"]
    created_at = col("created_at")

    def add_history(contacts: DataFrame, scan: Scan) -> DataFrame:
        event_times = array(created_at, created_at + hours_interval(lit(within_hours)))
        events = contacts.select(
            "*", posexplode(event_times).alias("is_expiry", "instant")
        )
        recent_count = running_sum(when(col("is_expiry") == 0, 1).otherwise(-1))
        with_counts = scan(
            events, ["instant", "is_expiry", "ticket_id"], recent=recent_count
        )
        order = ["created_at", "ticket_id"]
        return scan(
            with_counts.filter(col("is_expiry") == 0), order, before=previous(*order)
        )

    required_cols = ["ticket_id", *keys, "created_at"]
    valid_df = tickets.select(*required_cols).filter(all_not_null(*required_cols))
    history = SequencePartitioning.of(skew_like or valid_df, *keys).compute(
        valid_df, add_history
    )
    return history.filter(col("recent") > 1).select(
        "ticket_id",
        *keys,
        col("before.ticket_id").alias("previous_ticket_id"),
        interval_to_hours(created_at - col("before.created_at")).alias(
            "hours_since_previous"
        ),
        (col("recent") - 1).alias("recent_contacts"),
    )
