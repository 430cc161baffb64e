"""Customer satisfaction (CSAT) reports: rating breakdowns and survey coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from ticket_marts.functions.measures import mean, safe_divide, ticket_count
from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.rules import VALID_RATINGS, is_valid_rating
from ticket_marts.operators.joins import lookup, with_share
from ticket_marts.storage.scratch import materialize


def by_sentiment(tickets: DataFrame) -> DataFrame:
    """Return the count, share and mean rating of rated tickets per sentiment."""
    rated_tickets = tickets.filter(all_not_null("customer_rating"))
    totals = rated_tickets.groupBy("feedback_sentiment").agg(
        ticket_count(), mean("customer_rating")
    )
    return with_share(materialize(totals, "sentiments"), "tickets").select(
        "feedback_sentiment", "tickets", "share", "avg_customer_rating"
    )


def by_sla_outcome(tickets: DataFrame) -> DataFrame:
    """Return the rating distribution of each department's breached and on-time tickets."""
    rating = col("customer_rating")
    return (
        tickets.filter(rating.isNotNull())
        .groupBy("department_id", "sla_breached_flag")
        .agg(
            count("*").alias("rated_tickets"),
            *(
                count_if(rating == value).alias(f"rating_{value}")
                for value in VALID_RATINGS
            ),
            mean("customer_rating"),
        )
    )


def survey_coverage(tickets: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return survey counts, valid response rate and delay for each department's resolved tickets.

    `surveys` holds the latest version of every survey, including invalid ones. The delay is
    measured from resolution to the first valid response submitted at or after that time.
    """
    resolved_tickets = tickets.filter(all_not_null("resolved_at")).select(
        "ticket_id", "department_id", "resolved_at"
    )
    is_valid = is_valid_rating(col("customer_rating"))
    submitted_at = col("submitted_at")
    resolved_at = col("resolved_at")
    delay = when(is_valid & (submitted_at >= resolved_at), submitted_at - resolved_at)
    # Filter null join keys on the survey side so that both uses of the tickets share one scan.
    linked_surveys = surveys.filter(all_not_null("ticket_id"))
    survey_metrics = (
        lookup(
            linked_surveys, resolved_tickets, "ticket_id", how="inner", nulls_match=True
        )
        .groupBy("ticket_id", "department_id")
        .agg(
            bool_or(is_valid).alias("rated"),
            F.min(delay).cast("decimal(18,6)").alias("seconds"),
        )
        .groupBy("department_id")
        .agg(
            count("*").alias("surveyed_tickets"),
            count_if("rated").alias("rated_tickets"),
            safe_divide(F.sum("seconds"), count("seconds") * 3600).alias(
                "avg_hours_to_survey"
            ),
        )
    )
    totals = resolved_tickets.groupBy("department_id").agg(
        count("*").alias("resolved_tickets")
    )
    return (
        lookup(totals, survey_metrics, "department_id", nulls_match=True)
        .fillna(0, subset=["surveyed_tickets", "rated_tickets"])
        .select(
            *totals.columns,
            "surveyed_tickets",
            "rated_tickets",
            safe_divide(col("rated_tickets"), col("resolved_tickets")).alias(
                "response_rate"
            ),
            "avg_hours_to_survey",
        )
    )
