"""Ingestion of responses from the survey service."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from ticket_marts.functions.nulls import all_not_null
from ticket_marts.operators.joins import lookup
from ticket_marts.operators.sequences import with_row_number
from ticket_marts.operators.versions import latest_per_key
from ticket_marts.plans.ingest import LoadReport, ingest, register
from ticket_marts.sources.load_ids import with_load_ids
from ticket_marts.sources.survey_service import SurveyService
from ticket_marts.storage.scratch import materialize
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import SURVEY_REPLIES, SURVEYS

_MAX_REPORTED_FAILURES = 5


class FetchFailed(RuntimeError):
    """Raised when requests fail or responses are rejected. The other responses are still loaded."""


@dataclass(frozen=True)
class SyncReport:
    """The load report, plus the `load_id`, `url` and `reason` of each failed request."""

    load: LoadReport
    failures: DataFrame


def fetch_responses(warehouse: Warehouse, service: SurveyService) -> DataFrame:
    """Fetch each distinct URL, then store and return the responses, each with its own load ID.

    Every call requests all URLs again, so failures from earlier runs are retried.
    """
    last_position = F.max("position").alias("position")
    urls = service.urls.filter(all_not_null("url")).groupBy("url").agg(last_position)
    now = lit(datetime.now(timezone.utc)).cast("timestamp_ntz")
    requests = with_row_number(urls, "number", ["position", "url"]).select(
        format_string(f"{uuid.uuid4().hex} %019d %s", "number", "url").alias(
            "identity"
        ),
        lit(None).cast("bigint").alias("load_id"),
        now.alias("received_at"),
        "url",
        lit(None).cast("string").alias("fault"),
    )
    requests = materialize(requests, "requests")
    requests = with_load_ids(requests, register(warehouse, SURVEYS, requests))
    warehouse.append(SURVEY_REPLIES, service.request(requests))
    responses = warehouse.read(SURVEY_REPLIES).filter(col("received_at") == now)
    return responses.join(requests, "load_id", "left_semi")


def sync_surveys(warehouse: Warehouse, service: SurveyService) -> SyncReport:
    """Fetch responses and ingest all unprocessed ones, including those from interrupted runs."""
    responses = fetch_responses(warehouse, service)
    load = ingest(warehouse, SURVEYS, warehouse.read(SURVEY_REPLIES))
    rejected = warehouse.read(SURVEYS.ledger).filter(~col("accepted"))
    return SyncReport(
        load, responses.join(rejected, "load_id").select("load_id", "url", "reason")
    )


def read_staged_with_urls(warehouse: Warehouse) -> DataFrame:
    """Return staged surveys with their source `url`, which is null if not from the service."""
    loads = latest_per_key(warehouse.history(SURVEYS), SURVEYS.key).select(
        SURVEYS.key, "load_id"
    )
    staged = lookup(warehouse.read(SURVEYS.clean), loads, SURVEYS.key, nulls_match=True)
    urls = warehouse.read(SURVEY_REPLIES).select("load_id", "url")
    return lookup(staged, urls, "load_id").select(*SURVEYS.columns, "url")


def raise_on_failures(failures: DataFrame) -> None:
    """Raise `FetchFailed` with the failure count and first few reasons if any request failed."""
    if first_failures := failures.orderBy("load_id").take(_MAX_REPORTED_FAILURES):
        reasons = "; ".join(f"{row.url}: {row.reason}" for row in first_failures)
        raise FetchFailed(f"{failures.count()} survey requests failed: {reasons}")
