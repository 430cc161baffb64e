"""Incremental join of survey responses to tickets, with inserts and updates on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticket_marts.functions.clock import interval_to_hours
from ticket_marts.models.staging import filter_valid_answers
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.key_sets import KeySet
from ticket_marts.operators.versions import latest_per_key, filter_newer_versions
from ticket_marts.storage.scratch import materialize
from ticket_marts.streaming.live_table import LiveTable
from ticket_marts.tables import ARRIVAL_TYPES, SURVEYS, TICKETS, select_types

_TICKET_COLUMN_TYPES = select_types(
    TICKETS.types, "agent_id", "department_id", "resolved_at"
)


def union_feedback_streams(
    ticket_stream: DataFrame, survey_stream: DataFrame
) -> DataFrame:
    """Union the raw ticket and survey streams into the input stream for `TicketFeedback`."""
    return ticket_stream.withColumn("is_survey", lit(False)).unionByName(
        survey_stream.withColumn("is_survey", lit(True)), allowMissingColumns=True
    )


class TicketFeedback(LiveTable):
    """Enriches each valid response with the agent and department of its ticket's latest version.

    Spark's stream-stream joins are append-only, but either side can be updated here. All responses
    are therefore stored, matched or not, and rejoined whenever their ticket changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ticket_types = {TICKETS.key: "string", **_TICKET_COLUMN_TYPES, **ARRIVAL_TYPES}
        survey_types = {
            **SURVEYS.types,
            **ARRIVAL_TYPES,
            **_TICKET_COLUMN_TYPES,
            "matched": "boolean",
        }
        self._tickets = self._table("tickets", ticket_types, TICKETS.key)
        self._answers = self._table("answers", survey_types, SURVEYS.key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "is_survey", *SURVEYS.columns, *_TICKET_COLUMN_TYPES, *ARRIVAL_TYPES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tickets_df = batch_df.filter(~col("is_survey"))
        surveys_df = batch_df.filter("is_survey")
        existing_tickets_df = materialize(
            self._tickets.matching(KeySet(batch_df, TICKETS.key), batch_id), "named"
        )
        ticket_updates_df = self._tickets.upsert(
            filter_newer_versions(tickets_df, existing_tickets_df, TICKETS.key),
            batch_id,
        )
        latest_tickets_df = latest_per_key(
            existing_tickets_df.unionByName(ticket_updates_df), TICKETS.key
        )
        ticket_lookup_df = latest_tickets_df.drop(*ARRIVAL_TYPES).withColumn(
            "matched", lit(True)
        )

        existing_surveys_df = self._answers.matching(
            KeySet(surveys_df, SURVEYS.key), batch_id
        )
        survey_updates_df = filter_newer_versions(
            surveys_df.select(*SURVEYS.columns, *ARRIVAL_TYPES),
            existing_surveys_df,
            SURVEYS.key,
        )
        stale_surveys_df = self._answers.having(
            KeySet(ticket_updates_df, TICKETS.key), batch_id
        )
        affected_df = stale_surveys_df.select(*survey_updates_df.columns).unionByName(
            survey_updates_df
        )
        self._answers.upsert(
            lookup(
                latest_per_key(affected_df, SURVEYS.key), ticket_lookup_df, TICKETS.key
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return filter_valid_answers(self._answers.read().filter("matched")).select(
            "survey_id",
            "ticket_id",
            "agent_id",
            "department_id",
            "customer_rating",
            "feedback_sentiment",
            interval_to_hours(col("submitted_at") - col("resolved_at")).alias(
                "hours_after_resolution"
            ),
        )
