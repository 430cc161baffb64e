"""Live tables with one row per ticket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, struct, when

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.functions.rules import due_at, is_overdue, is_resolved_late
from ticket_marts.models.staging import with_clean_labels, with_sla_target
from ticket_marts.operators.key_sets import KeySet
from ticket_marts.operators.versions import latest_per_key, filter_newer_versions
from ticket_marts.plans.sla_review import SlaReview
from ticket_marts.streaming.live_table import LiveTable
from ticket_marts.tables import ARRIVAL_TYPES, TICKETS, select_types


class CurrentTickets(LiveTable):
    """Maintains the latest version of each ticket from the raw ticket stream.

    Spark's state store holds the latest versions, so a micro-batch's cost depends only on its own
    size. Large ticket volumes require the RocksDB state store, which `build_session` configures.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._current = self._table(
            "current", {**TICKETS.types, **ARRIVAL_TYPES}, TICKETS.key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_version = max_by(
            struct(*TICKETS.columns, *ARRIVAL_TYPES), struct(*ARRIVAL_TYPES)
        )
        return (
            stream.groupBy(TICKETS.key)
            .agg(latest_version.alias("winner"))
            .select("winner.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.upsert(with_clean_labels(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._current.read()


class SlaAlerts(LiveTable):
    """Flags tickets in the raw ticket stream as `overdue` or `resolved_late`.

    SLAs are evaluated as of the start of the latest ingestion date seen. Tickets that can still
    become overdue are stored separately. Besides its own tickets, each micro-batch re-evaluates
    those now past their deadline and those whose SLA target in `read_departments` has changed.
    """

    _SHOWN = ("ticket_id", "department_id", "agent_id")
    _WATCHED = select_types(
        TICKETS.raw.types, *_SHOWN, "created_at", "resolved_at", *ARRIVAL_TYPES
    )
    _ALERT = {"due_at": "timestamp_ntz", "alert": "string"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_departments: Callable[[], DataFrame],
    ):
        super().__init__(spark, folder)
        self._departments = read_departments
        self._clock = self._table("clock", {"now": "timestamp_ntz"})
        can_become_overdue = (
            all_not_null("due_at") & isnull("resolved_at") & isnull("alert")
        )
        self._alerts = self._table(
            "alerts", self._WATCHED | self._ALERT, TICKETS.key, apart=can_become_overdue
        )
        self._review = SlaReview(spark, f"{folder}/targets", self._alerts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._WATCHED, "ingestion_ts")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingestion_dates_df = batch_df.select(
            col("ingestion_ts").cast("date").cast("timestamp_ntz").alias("now")
        )
        timestamps_df = ingestion_dates_df.unionByName(self._clock.read(batch_id))
        as_of_df = self._clock.replace(
            timestamps_df.agg(F.max("now").alias("now")), batch_id
        )
        departments_df = self._departments()

        versions_df = batch_df.filter(all_not_null(TICKETS.key)).select(*self._WATCHED)
        existing_df = self._alerts.matching(KeySet(versions_df, TICKETS.key), batch_id)
        updates_df = self._with_alert(
            filter_newer_versions(versions_df, existing_df, TICKETS.key),
            departments_df,
            as_of_df,
        )
        past_due_df = self._alerts.read_apart(batch_id).filter(
            col("due_at") < as_of_df.scalar()
        )
        candidates_df = self._review.tickets_to_judge(
            departments_df, past_due_df, batch_id
        )
        alert_state = struct(*self._ALERT)
        reevaluated_df = self._with_alert(
            candidates_df.withColumn("_stored", alert_state), departments_df, as_of_df
        )
        changed_alerts_df = reevaluated_df.filter(alert_state != col("_stored")).drop(
            "_stored"
        )
        self._alerts.upsert(
            latest_per_key(updates_df.unionByName(changed_alerts_df), TICKETS.key),
            batch_id,
        )

    def read(self) -> DataFrame:
        active_alerts_df = self._alerts.read().filter(all_not_null("alert"))
        return active_alerts_df.select(*self._SHOWN, *self._ALERT)

    @staticmethod
    def _with_alert(
        tickets_df: DataFrame, departments_df: DataFrame, as_of_df: DataFrame
    ) -> DataFrame:
        target_hours = col("sla_target_hours")
        alert = when(is_resolved_late(target_hours), "resolved_late").when(
            is_overdue(target_hours, as_of_df.scalar()), "overdue"
        )
        return (
            with_sla_target(tickets_df, departments_df)
            .withColumns({"due_at": due_at(target_hours), "alert": alert})
            .drop(target_hours)
        )
