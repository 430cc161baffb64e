"""Agent and team reports: performance, workload, roster history and management rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from ticket_marts.functions.measures import (
    DURATION_COLUMNS,
    breach_count,
    mean_durations,
    mean_of_subtotals,
    subtotal,
    ticket_count,
    total,
)
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.text import clean_team_name
from ticket_marts.operators.as_of import join_as_of
from ticket_marts.operators.hierarchy import roll_up
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.periods import build_validity_periods
from ticket_marts.operators.sequences import Scan, SequencePartitioning, running_sum
from ticket_marts.tables import AGENTS


def agent_performance(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Return volume, mean durations and breaches, grouped by each ticket's latest agent."""
    totals = tickets.groupBy("agent_id").agg(
        ticket_count(), *mean_durations(), breach_count()
    )
    enriched = totals.join(agents, "agent_id", "left")
    return enriched.select("agent_id", "agent_name", "team_name", *totals.columns[1:])


def team_performance(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Return volume, ticket-weighted mean durations and breaches per team.

    Unknown agents are grouped under a null team.
    """
    agent_totals = tickets.groupBy("agent_id").agg(
        ticket_count(), breach_count(), *(subtotal(name) for name in DURATION_COLUMNS)
    )
    return (
        agent_totals.join(agents, "agent_id", "left")
        .groupBy("team_name")
        .agg(
            count("agent_id").alias("agents"),
            total("tickets"),
            *(mean_of_subtotals(name) for name in DURATION_COLUMNS),
            total("sla_breach_count"),
        )
    )


def peak_load(tickets: DataFrame, skew_like: DataFrame | None = None) -> DataFrame:
    """Return each agent's peak number of concurrently open tickets and when it was first reached.

    Pass `skew_like` to detect skewed agent keys from a DataFrame cheaper to read than `tickets`.
    """
    created_at = col("created_at")
    resolved_at = col("resolved_at")

    def find_peaks(intervals: DataFrame, scan: Scan) -> DataFrame:
        # End events sort before start events at the same timestamp, so the tickets do not overlap.
        endpoints = posexplode(array(resolved_at, created_at)).alias(
            "is_start", "instant"
        )
        events = intervals.select("agent_id", "ticket_id", endpoints).filter(
            all_not_null("instant")
        )
        delta = when(col("is_start") == 1, 1).otherwise(-1)
        open_counts = scan(
            events, ["instant", "is_start", "ticket_id"], open=running_sum(delta)
        )
        return open_counts.groupBy("agent_id").agg(
            F.sum("is_start").alias("tickets"),
            F.max("open").alias("peak_open"),
            min_by("instant", struct(-col("open"), "instant")).alias("peak_at"),
        )

    has_positive_duration = resolved_at.isNull() | (resolved_at > created_at)
    valid_tickets = tickets.filter(
        all_not_null("agent_id", "created_at") & has_positive_duration
    )
    return SequencePartitioning.of(skew_like or valid_tickets, "agent_id").compute(
        valid_tickets, find_peaks
    )


def agent_history(raw_agents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 agent dimension, with one row and validity period per roster change."""
    attributes = [name for name in AGENTS.columns if name != AGENTS.key]
    return build_validity_periods(
        _with_clean_team(raw_agents), AGENTS.key, attributes
    ).select(
        AGENTS.key,
        col("period_no").alias("version_no"),
        *attributes,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def team_at_creation(tickets: DataFrame, raw_agents: DataFrame) -> DataFrame:
    """Look up the team of each ticket's agent as of ticket creation and in the latest roster."""
    joined = join_as_of(
        tickets.select("ticket_id", "agent_id", "created_at"),
        _with_clean_team(raw_agents).filter(all_not_null(AGENTS.key)),
        key=AGENTS.key,
        time="created_at",
        value="team_name",
    )
    return joined.select(
        "ticket_id",
        "agent_id",
        col("in_force.team_name").alias("team_at_creation"),
        col("latest.team_name").alias("current_team"),
    )


def manager_rollup(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Roll up agent, ticket and breach counts over each agent and everyone under them.

    Rosters identify managers by name rather than ID; duplicate names resolve to the lowest ID.
    """
    staff = agents.filter(all_not_null("agent_id")).select(
        "agent_id", "agent_name", "manager_name"
    )
    managers = staff.groupBy(col("agent_name").alias("manager_name")).agg(
        F.min("agent_id").alias("manager_id")
    )
    agent_totals = tickets.groupBy("agent_id").agg(
        count("*").alias("org_tickets"),
        F.sum("sla_breached_flag").alias("org_breaches"),
    )
    nodes = (
        lookup(staff.join(agent_totals, "agent_id", "left"), managers, "manager_name")
        .withColumn("org_agents", lit(1).cast("bigint"))
        .fillna(0, subset=["org_tickets", "org_breaches"])
    )
    return roll_up(
        nodes, "agent_id", "manager_id", ["org_agents", "org_tickets", "org_breaches"]
    )


def _with_clean_team(raw_agents: DataFrame) -> DataFrame:
    return raw_agents.withColumn("team_name", clean_team_name("team_name"))
