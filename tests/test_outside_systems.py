"""Tests for the survey service and relational databases. Both are stubbed, so no server is started."""

import io
import json
import urllib.error
import urllib.response
from email.message import Message

import pytest

from tests.support.frames import assert_same_rows, collect_rows
from ticket_marts.defaults import AS_OF
from ticket_marts.plans.daily import load_and_stage
from ticket_marts.plans.survey_sync import (
    FetchFailed,
    read_staged_with_urls,
    sync_surveys,
)
from ticket_marts.sources.survey_service import SurveyService
from ticket_marts.storage.warehouse import Warehouse
from ticket_marts.tables import SURVEY_REPLIES

VALUES_SCHEMA = {"text": "string", "at": "timestamp_ntz", "minutes": "decimal(12,2)"}
# Placeholder host; requests to it only reach the stubs below.
HOST = "https://surveys.invalid"


def test_failed_requests_report_reason_and_are_retried(spark, tmp_path):
    def open_successfully(url, timeout):
        headers = Message()
        headers["Content-Type"] = "application/json; charset=iso-8859-1"
        record = {
            "survey_id": url[-4:],
            "customer_rating": 3,
            "feedback_sentiment": f"é{timeout}",
        }
        body = json.dumps([record, {**record, "survey_id": "all"}], ensure_ascii=False)
        return urllib.response.addinfourl(
            io.BytesIO(body.encode("latin-1")), headers, url, 200
        )

    def open_with_failures(url, timeout):
        errors = {
            "slow": TimeoutError(),
            "down": urllib.error.URLError(ConnectionRefusedError()),
            "busy": urllib.error.HTTPError(
                url, 503, "busy", None, io.BytesIO(b"later")
            ),
        }
        if error := errors.get(url[-4:]):
            raise error
        if body := {"junk": b"\xff", "html": b"<p>"}.get(url[-4:]):
            return urllib.response.addinfourl(io.BytesIO(body), None, url, 200)
        return open_successfully(url, timeout)

    urls = [f"{HOST}/{name}" for name in "slow down busy junk html fine busy".split()]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    report = sync_surveys(
        warehouse, SurveyService.at(spark, urls, opener=open_with_failures)
    )
    assert report.load.rows == 2
    assert {url[-4:]: reason for _, url, reason in collect_rows(report.failures)} == {
        "slow": "no reply within 30 seconds",
        "down": "request failed: ConnectionRefusedError()",
        "busy": "HTTP status 503",
        "junk": "the reply is not utf-8 text",
        "html": "not a JSON array of flat objects",
    }

    def open_with_one_failure(url, timeout):
        return (open_with_failures if url.endswith("html") else open_successfully)(
            url, timeout
        )

    service = SurveyService.at(spark, urls, opener=open_with_one_failure)
    with pytest.raises(
        FetchFailed, match="1 survey requests failed: .*/html: not a JSON array"
    ):
        load_and_stage(warehouse, str(tmp_path), AS_OF, service)
    endpoint_by_survey = {name: name for name in "slow down busy junk fine".split()} | {
        "all": "busy"
    }
    assert_same_rows(
        read_staged_with_urls(warehouse).select(
            "survey_id", "feedback_sentiment", "url"
        ),
        [
            (survey_id, "É30", f"{HOST}/{name}")
            for survey_id, name in endpoint_by_survey.items()
        ],
    )
    assert warehouse.read(SURVEY_REPLIES).select("load_id").distinct().count() == 12
