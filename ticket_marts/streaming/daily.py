"""Incremental daily aggregates that retract the contributions of superseded record versions."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticket_marts.functions.measures import safe_divide, total
from ticket_marts.models.daily import (
    FLOW_COUNTS,
    calendar_days,
    flow_events,
    on_calendar,
)
from ticket_marts.models.facts import with_dates
from ticket_marts.models.staging import filter_valid_answers
from ticket_marts.operators.joins import semi_join, union_all
from ticket_marts.operators.key_sets import KeySet
from ticket_marts.operators.versions import filter_newer_versions
from ticket_marts.storage.scratch import materialize
from ticket_marts.streaming.live_table import LiveTable
from ticket_marts.tables import (
    ARRIVAL_TYPES,
    SUPPORT_DAILY,
    SURVEYS,
    TICKETS,
    ColumnTypes,
    Entity,
    select_types,
)


class _DailySums(LiveTable):
    """Maintains daily sums over the latest version of each key.

    Stored versions are pruned to the `tracked` columns. Each micro-batch looks up its keys, adds
    the measures of its newer versions and subtracts those of the versions they supersede.
    """

    entity: Entity
    tracked: tuple[str, ...]
    date: str
    amounts: tuple[str, ...]
    published: ColumnTypes

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._kept = select_types(
            self.entity.raw.types, self.entity.key, *self.tracked, *ARRIVAL_TYPES
        )
        sum_types = {self.date: "date", **dict.fromkeys(self.amounts, "bigint")}
        self._versions = self._table("versions", self._kept, self.entity.key)
        self._sums = self._table("sums", sum_types)
        self._daily = self._table("daily", self.published)

    @abstractmethod
    def contributions(self, versions_df: DataFrame) -> DataFrame:
        """Return rows with a date and the measures that the versions contribute to it."""

    @abstractmethod
    def publish(self, sums_df: DataFrame) -> DataFrame:
        """Build the daily output table from the sums."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._kept)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self.entity.key
        existing_df = materialize(
            self._versions.matching(KeySet(batch_df, key), batch_id), "rivals"
        )
        upserted_df = self._versions.upsert(
            filter_newer_versions(batch_df, existing_df, key), batch_id
        )

        def compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
            signed_measures = ((col(name) * sign).alias(name) for name in self.amounts)
            return (
                self.contributions(versions_df)
                .select(self.date, *signed_measures)
                .dropna()
            )

        superseded_df = semi_join(existing_df, upserted_df, key)
        combined_df = union_all(
            [
                self._sums.read(batch_id),
                compute_deltas(upserted_df, 1),
                compute_deltas(superseded_df, -1),
            ]
        )
        sums_df = self._sums.replace(
            combined_df.groupBy(self.date).agg(*map(total, self.amounts)), batch_id
        )
        self._daily.replace(self.publish(sums_df), batch_id)

    def read(self) -> DataFrame:
        return self._daily.read().orderBy(self.date)


class DailyBacklog(_DailySums):
    """Counts created, resolved and open tickets per calendar day from the raw ticket stream.

    `read_calendar` returns the cleaned calendar and is called per micro-batch to pick up new dates.
    """

    entity = TICKETS
    tracked = ("created_at", "resolved_at")
    date = "support_date"
    amounts = FLOW_COUNTS
    published = select_types(
        SUPPORT_DAILY.types, date, "tickets_created", "tickets_resolved", "open_backlog"
    )

    def __init__(
        self, spark: SparkSession, folder: str, read_calendar: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self._calendar = read_calendar

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        return flow_events(with_dates(versions_df))

    def publish(self, sums_df: DataFrame) -> DataFrame:
        return on_calendar(sums_df, calendar_days(self._calendar()))


class DailySatisfaction(_DailySums):
    """Computes the daily count, average rating and negative count of valid survey responses."""

    entity = SURVEYS
    tracked = ("customer_rating", "feedback_sentiment", "submitted_at")
    date = "submitted_date"
    amounts = ("surveys", "rating_sum", "negative_surveys")
    published = {
        date: "date",
        "surveys": "bigint",
        "avg_customer_rating": "double",
        "negative_surveys": "bigint",
    }

    def contributions(self, versions_df: DataFrame) -> DataFrame:
        return filter_valid_answers(versions_df).select(
            col("submitted_at").cast("date").alias(self.date),
            lit(1).alias("surveys"),
            col("customer_rating").alias("rating_sum"),
            (col("feedback_sentiment") == "NEGATIVE")
            .cast("int")
            .alias("negative_surveys"),
        )

    def publish(self, sums_df: DataFrame) -> DataFrame:
        mean_rating = safe_divide(col("rating_sum"), col("surveys"))
        return sums_df.filter(col("surveys") > 0).withColumn(
            "avg_customer_rating", mean_rating
        )
