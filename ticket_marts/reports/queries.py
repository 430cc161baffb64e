"""Report entry points. `data_dir` contains either raw history or a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticket_marts.helpdesk import AsOf, open_helpdesk
from ticket_marts.models.facts import with_feedback
from ticket_marts.operators.versions import latest_per_key
from ticket_marts.reports import (
    backlog,
    customers,
    durations,
    estimates,
    lifecycle,
    satisfaction,
    sla,
    volume,
    workforce,
)
from ticket_marts.sources.history import read_rerouted_tickets, read_response_targets
from ticket_marts.tables import AGENTS, DEPARTMENTS, SURVEYS, TICKETS


def sla_by_department(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Which departments breach their SLA, and how often."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.by_department(helpdesk.tickets_with_sla, helpdesk.departments)


def sla_by_department_day(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return SLA compliance per department and creation date."""
    return sla.by_department_day(open_helpdesk(spark, data_dir, as_of).tickets_with_sla)


def business_day_patterns(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Compare tickets created on business days with those created on weekends and holidays."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.by_business_day(helpdesk.tickets_with_sla, helpdesk.calendar)


def top_breaching_agents(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return the ten agents with the most SLA breaches in each department."""
    return sla.top_breaching_agents(
        open_helpdesk(spark, data_dir, as_of).tickets_with_sla
    )


def monthly_department_scorecard(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Rank departments by monthly SLA compliance, with ratings and previous-month metrics."""
    return sla.monthly_scorecard(open_helpdesk(spark, data_dir, as_of).fact)


def open_ticket_ages(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return unresolved tickets with their age and deadline."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.open_ticket_ages(helpdesk.tickets_with_sla, helpdesk.as_of)


def business_day_sla(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return each ticket's SLA outcome, excluding weekends and holidays from elapsed time."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.business_time_outcomes(
        helpdesk.tickets_with_sla, helpdesk.calendar, helpdesk.as_of
    )


def sla_at_creation(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Evaluate each ticket against both the SLA in effect at creation and the current SLA."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.outcomes_at_creation(
        helpdesk.tickets, helpdesk.raw(DEPARTMENTS), helpdesk.as_of
    )


def first_response_sla(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Check each ticket's first response time, or wait so far, against its department's target."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return sla.first_responses(
        helpdesk.tickets, read_response_targets(spark, data_dir), helpdesk.as_of
    )


def open_tickets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open tickets that make up each day's backlog."""
    helpdesk = open_helpdesk(spark, data_dir)
    return backlog.open_tickets_by_day(helpdesk.tickets, helpdesk.calendar)


def backlog_by_department_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's daily inflow, outflow and backlog."""
    helpdesk = open_helpdesk(spark, data_dir)
    return backlog.backlog_by(helpdesk.tickets, helpdesk.calendar, "department_id")


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the backlog at the end of each day."""
    helpdesk = open_helpdesk(spark, data_dir)
    return backlog.backlog_aging(helpdesk.tickets, helpdesk.calendar)


def csat_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer ratings by feedback sentiment."""
    helpdesk = open_helpdesk(spark, data_dir)
    return satisfaction.by_sentiment(with_feedback(helpdesk.tickets, helpdesk.surveys))


def csat_by_sla_outcome(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Compare ratings of breached and on-time tickets in each department."""
    return satisfaction.by_sla_outcome(open_helpdesk(spark, data_dir, as_of).fact)


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid survey response rate and delay for each department's resolved tickets."""
    helpdesk = open_helpdesk(spark, data_dir)
    return satisfaction.survey_coverage(
        helpdesk.tickets, latest_per_key(helpdesk.raw(SURVEYS), SURVEYS.key)
    )


def agent_performance(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return ticket volume, mean durations and SLA breaches per agent."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return workforce.agent_performance(helpdesk.tickets_with_sla, helpdesk.agents)


def team_performance(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return ticket volume, mean durations and SLA breaches per team."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return workforce.team_performance(helpdesk.tickets_with_sla, helpdesk.agents)


def agent_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's peak number of concurrently open tickets and when it occurred."""
    helpdesk = open_helpdesk(spark, data_dir)
    return workforce.peak_load(helpdesk.tickets, skew_like=helpdesk.raw(TICKETS))


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent dimension with validity periods (SCD Type 2)."""
    return workforce.agent_history(open_helpdesk(spark, data_dir).raw(AGENTS))


def team_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assigned agent's team at ticket creation and current team for each ticket."""
    helpdesk = open_helpdesk(spark, data_dir)
    return workforce.team_at_creation(helpdesk.tickets, helpdesk.raw(AGENTS))


def manager_rollup(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Roll up ticket and breach counts through the management hierarchy."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return workforce.manager_rollup(helpdesk.tickets_with_sla, helpdesk.agents)


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each ticket's status periods from the load history."""
    return lifecycle.status_history(open_helpdesk(spark, data_dir).raw(TICKETS))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket status transitions, including backward ones."""
    return lifecycle.status_transitions(open_helpdesk(spark, data_dir).raw(TICKETS))


def reopen_handoff_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket reopen and handoff rates per department."""
    return lifecycle.reopen_handoff_rates(open_helpdesk(spark, data_dir).raw(TICKETS))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket transfers by source and destination department."""
    nightly_tickets = open_helpdesk(spark, data_dir).raw(TICKETS)
    return lifecycle.department_transfers(
        nightly_tickets, read_rerouted_tickets(spark, data_dir)
    )


def handoff_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticket handoffs by source and destination agent."""
    return lifecycle.handoff_routes(open_helpdesk(spark, data_dir).raw(TICKETS))


def handoff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of agents connected by ticket handoffs."""
    return lifecycle.handoff_groups(open_helpdesk(spark, data_dir).raw(TICKETS))


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: AsOf = None
) -> DataFrame:
    """Return a support profile for each customer."""
    return customers.customer_summary(open_helpdesk(spark, data_dir, as_of).fact)


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets where a customer raised the same issue again within a week."""
    helpdesk = open_helpdesk(spark, data_dir)
    return customers.repeat_contacts(helpdesk.tickets, skew_like=helpdesk.raw(TICKETS))


def channel_issue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tickets by channel and issue type."""
    return volume.channel_issue_distribution(open_helpdesk(spark, data_dir).tickets)


def arrival_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket arrivals and response times by channel, weekday and hour, for staffing."""
    return volume.arrival_heatmap(open_helpdesk(spark, data_dir).tickets)


def volume_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for each department's daily volume, to help detect incidents."""
    return volume.anomaly_scores(open_helpdesk(spark, data_dir).tickets)


def rolling_kpis(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Return KPIs over trailing 7-day and 28-day windows for each day."""
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return volume.rolling_kpis(helpdesk.fact, helpdesk.calendar)


def kpi_cube(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Return dashboard totals for every combination of department, priority and channel."""
    return volume.kpi_cube(open_helpdesk(spark, data_dir, as_of).fact)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail duration percentiles per department and priority."""
    return durations.duration_percentiles(open_helpdesk(spark, data_dir).tickets)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution time percentiles per department and month."""
    return durations.approx_resolution_percentiles(
        open_helpdesk(spark, data_dir).tickets
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per department over a trailing 28-day window."""
    helpdesk = open_helpdesk(spark, data_dir)
    return estimates.active_customers(helpdesk.tickets, helpdesk.calendar)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: customers with a large estimated share of the raw ticket rows."""
    return estimates.heavy_customers(open_helpdesk(spark, data_dir).raw(TICKETS))
