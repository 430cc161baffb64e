"""Named queries for model predictions.

Fitted models are saved to `model_dir`, or by default to a new scratch directory whose path is
logged. Use the `score` command to apply a saved model to later tickets.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticket_marts.defaults import FORECAST_DAYS, FORECAST_START, TRAIN_BEFORE
from ticket_marts.helpdesk import AsOf, open_helpdesk
from ticket_marts.learning.forecast import forecast_volume
from ticket_marts.learning.segments import segment_agents
from ticket_marts.learning.tickets import (
    BreachRisk,
    DepartmentRouting,
    LowRatingRisk,
    ResolutionTime,
)
from ticket_marts.learning.training import TicketModel
from ticket_marts.storage.scratch import new_scratch_path


def breach_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    cut_off: datetime = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each holdout ticket's SLA breach probability at creation time."""
    return _predict(BreachRisk(), spark, data_dir, model_dir, cut_off, as_of)


def resolution_time_estimate(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each holdout ticket's resolution time from features known at creation."""
    return _predict(ResolutionTime(), spark, data_dir, model_dir, cut_off)


def low_rating_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: AsOf = None,
    cut_off: datetime = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a low rating for each holdout ticket, surveyed or not."""
    return _predict(LowRatingRisk(), spark, data_dir, model_dir, cut_off, as_of)


def department_routing(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest a department for holdout tickets and tickets with no known department."""
    return _predict(DepartmentRouting(), spark, data_dir, model_dir, cut_off)


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual daily ticket volume per department."""
    helpdesk = open_helpdesk(spark, data_dir)
    return forecast_volume(
        helpdesk.tickets, helpdesk.departments, helpdesk.calendar, start, days
    )


def agent_segments(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cluster agents into four segments by response time, resolution time and breach rate."""
    return segment_agents(open_helpdesk(spark, data_dir, as_of).tickets_with_sla)


def _predict(
    model: TicketModel,
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    cut_off: datetime,
    as_of: AsOf = None,
) -> DataFrame:
    helpdesk = open_helpdesk(spark, data_dir, as_of)
    return model.train(
        helpdesk, model_dir or new_scratch_path(spark, model.name), cut_off
    ).predictions
