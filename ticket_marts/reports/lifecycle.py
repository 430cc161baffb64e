"""Ticket lifecycle reports built from the version history, which the marts do not expose.

Versions are ordered by arrival, and retried writes are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
)

from ticket_marts.functions.measures import safe_divide, ticket_count, total
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.text import clean_category
from ticket_marts.operators.components import connected_components
from ticket_marts.operators.joins import lookup, union_all, with_share
from ticket_marts.operators.periods import build_validity_periods, with_previous_version
from ticket_marts.storage.scratch import materialize
from ticket_marts.tables import ARRIVAL_TYPES, TICKETS


def status_history(raw_tickets: DataFrame) -> DataFrame:
    """Build each ticket's status periods, ignoring changes that only affect spelling."""
    return build_validity_periods(
        _with_clean_status(raw_tickets), TICKETS.key, ["status"]
    )


def status_transitions(raw_tickets: DataFrame) -> DataFrame:
    """Count each status transition and its share of all transitions from the same status."""
    from_status = col("before.status")
    to_status = col("status")

    def count_ticket_transitions(versions: DataFrame) -> DataFrame:
        return (
            versions.filter(from_status != to_status)
            .groupBy(
                TICKETS.key,
                from_status.alias("from_status"),
                to_status.alias("to_status"),
            )
            .agg(count("*").alias("transitions"))
        )

    transitions = (
        with_previous_version(
            _with_clean_status(raw_tickets),
            TICKETS.key,
            ["status"],
            per_key=count_ticket_transitions,
        )
        .groupBy("from_status", "to_status")
        .agg(total("transitions"), ticket_count())
    )
    return with_share(
        materialize(transitions, "transitions"), "transitions", "from_status"
    )


def reopen_handoff_rates(raw_tickets: DataFrame) -> DataFrame:
    """Compute reopen and agent handoff counts and rates by each ticket's current department."""
    is_reopened = col("resolved_at").isNull() & col("before.resolved_at").isNotNull()

    def summarize_tickets(versions: DataFrame) -> DataFrame:
        return versions.groupBy(TICKETS.key).agg(
            max_by("department_id", struct(*ARRIVAL_TYPES)).alias("department_id"),
            bool_or(is_reopened).alias("reopened"),
            count_if(_is_handoff()).alias("handoffs"),
        )

    columns = ["agent_id", "resolved_at", "department_id"]
    tickets = with_previous_version(
        raw_tickets, TICKETS.key, columns, per_key=summarize_tickets
    )
    reopened_count = count_if("reopened")
    handed_off_count = count_if(col("handoffs") > 0)
    return tickets.groupBy("department_id").agg(
        ticket_count(),
        reopened_count.alias("reopened_tickets"),
        handed_off_count.alias("handed_off_tickets"),
        total("handoffs"),
        safe_divide(reopened_count, count("*")).alias("reopen_rate"),
        safe_divide(handed_off_count, count("*")).alias("handoff_rate"),
    )


def department_transfers(
    raw_tickets: DataFrame, rerouted_tickets: DataFrame
) -> DataFrame:
    """Count transfers per department pair and the share of the source department's tickets moved.

    Both inputs are unioned into one history, with the nightly export ordered last on ties. Versions
    with a null department are skipped. The history is shuffled once and reduced to route counts.
    """
    sources = enumerate([rerouted_tickets, raw_tickets])
    exports = (df.withColumn("export", lit(index)) for index, df in sources)
    history = union_all(exports).filter(all_not_null("department_id"))
    from_dept = col("before.department_id")
    to_dept = col("department_id")
    # Also emit each entry into a department with a null source. That route then counts the
    # department's distinct tickets, which is the denominator of the transfer rate.
    from_dept_or_null = explode(array_distinct(array(from_dept, lit(None))))
    route_keys = "from_department_id", "to_department_id"

    def count_ticket_transfers(versions: DataFrame) -> DataFrame:
        return (
            versions.filter(~from_dept.eqNullSafe(to_dept))
            .withColumns(
                {"from_department_id": from_dept_or_null, "to_department_id": to_dept}
            )
            .groupBy(TICKETS.key, *route_keys)
            .agg(count("*").alias("transfers"))
        )

    ticket_transfers = with_previous_version(
        history,
        TICKETS.key,
        ["department_id"],
        [*ARRIVAL_TYPES, "export"],
        count_ticket_transfers,
    )
    transfers = materialize(
        ticket_transfers.groupBy(*route_keys).agg(total("transfers"), ticket_count()),
        "moves",
    )
    dept_totals = transfers.filter(col("from_department_id").isNull()).select(
        col("to_department_id").alias("from_department_id"),
        col("tickets").alias("visitors"),
    )
    rate = safe_divide(col("tickets"), col("visitors")).alias("transfer_rate")
    return lookup(transfers, dept_totals, "from_department_id", how="inner").select(
        *transfers.columns, rate
    )


def handoff_routes(raw_tickets: DataFrame) -> DataFrame:
    """Count ticket handoffs by source and destination agent."""
    return (
        with_previous_version(raw_tickets, TICKETS.key, ["agent_id"])
        .filter(_is_handoff())
        .groupBy(
            col("before.agent_id").alias("from_agent_id"),
            col("agent_id").alias("to_agent_id"),
        )
        .agg(count("*").alias("handoffs"))
    )


def handoff_groups(raw_tickets: DataFrame) -> DataFrame:
    """Find the handoff graph's connected components, each labeled with its lowest agent ID."""
    routes = materialize(handoff_routes(raw_tickets), "handoffs")
    members = connected_components(routes, "from_agent_id", "to_agent_id").select(
        col("node").alias("agent_id"), col("component").alias("group_id")
    )
    outgoing_handoffs = routes.groupBy(col("from_agent_id").alias("agent_id")).agg(
        total("handoffs")
    )
    group_totals = (
        members.join(outgoing_handoffs, "agent_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_agents"), F.sum("handoffs").alias("group_handoffs")
        )
    )
    return lookup(members, materialize(group_totals, "groups"), "group_id")


def _is_handoff() -> Column:
    return col("before.agent_id") != col("agent_id")


def _with_clean_status(raw_tickets: DataFrame) -> DataFrame:
    return raw_tickets.withColumn("status", clean_category("status"))
