"""Fetch responses from the survey service."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ticket_marts.sources import http_client
from ticket_marts.tables import SURVEY_REPLIES, to_ddl

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(http_client)


@dataclass(frozen=True)
class SurveyService:
    """Survey service endpoints and connection settings.

    `urls` has `url` and `position` columns; within a run, the response with the higher position
    counts as newer. `connections` caps concurrent requests to limit the load on the service.
    """

    urls: DataFrame
    opener: http_client.Opener | None = None
    timeout_seconds: float = 30
    connections: int = 8

    @classmethod
    def at(cls, spark: SparkSession, urls: Iterable[str], **options) -> SurveyService:
        """Create a service for the given URLs, preserving their order."""
        urls_df = spark.createDataFrame(
            list(enumerate(urls)), "position bigint, url string"
        )
        return cls(urls_df, **options)

    def request(self, requests: DataFrame) -> DataFrame:
        """Send requests from the executors. Materialize the result, as each action resends them."""
        send_requests = partial(
            http_client.request_all, timeout=self.timeout_seconds, opener=self.opener
        )
        return (
            requests.select("load_id", "received_at", "url")
            .repartition(self.connections, "load_id")
            .mapInArrow(
                lambda batches: send_requests(batches), to_ddl(SURVEY_REPLIES.types)
            )
        )
