"""Test reports on a six-ticket dataset against hand-calculated results."""

from datetime import date, datetime
from math import log

import pytest

from tests.support.frames import assert_same_rows, add_load_metadata
from tests.support.odd_helpdesk import write_helpdesk
from ticket_marts.learning.queries import agent_segments
from ticket_marts.reports import queries as reports
from ticket_marts.tables import CALENDAR, DEPARTMENTS, SURVEYS, TICKETS

# Both departments have a 10-hour SLA. T2 took 12 hours, and T4 is still open.
FIRST_LOAD = [
    ("T1", "C", "D1", "A", "2025-02-10 08:00", "2025-02-10 08:09", "2025-02-10 10:00"),
    ("T2", "C", "D1", "A", "2025-02-10 09:00", "2025-02-10 10:39", "2025-02-10 21:00"),
    ("T3", "C", "D2", "A", "2025-02-10 10:00", None, "2025-02-10 11:00"),
    ("T4", "C", "D1", "B", "2025-03-24 20:00", "2025-03-24 20:00"),
    ("T5", "C", "D2", "B", "2025-03-23 08:00"),
]
# Loaded after the 25 March publication: T5 is updated to resolved within SLA; T6 arrives late.
SECOND_LOAD = [
    ("T5", "C", "D2", "B", "2025-03-23 08:00", None, "2025-03-23 09:00"),
    ("T6", "C", "D1", "B", "2025-03-23 08:30", None, "2025-03-23 09:30"),
]
SURVEY_RESPONSES = [
    ("S1", "T1", 5, None, "2025-02-10 09:00"),
    ("S2", "T1", 3, None, "2025-02-10 13:00"),
    ("S3", "T2", 2, None, "2025-02-11 02:00"),
    ("S4", "T3", 9, None, "2025-02-11 00:00"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    history = {
        TICKETS: [
            *add_load_metadata(TICKETS, FIRST_LOAD, 1, "2025-03-25"),
            *add_load_metadata(TICKETS, SECOND_LOAD, 2, "2025-03-28"),
        ],
        SURVEYS: add_load_metadata(SURVEYS, SURVEY_RESPONSES),
        DEPARTMENTS: add_load_metadata(DEPARTMENTS, [("D1", "", 10), ("D2", "", 10)]),
        CALENDAR: add_load_metadata(
            CALENDAR, [("2025-02-10",), ("2025-03-23",), ("2025-03-24",)]
        ),
    }
    return write_helpdesk(tmp_path_factory.mktemp("worked"), history)


def test_agent_profiles(spark, data_dir):
    assert_same_rows(
        agent_segments(spark, data_dir).drop("segment"),
        [
            ("A", log(10 * 100) / 2, log(121 * 721 * 61) / 3, 1 / 3),
            ("B", 0.0, log(61), 1 / 3),
        ],
    )


def test_survey_coverage_ignores_responses_before_resolution(spark, data_dir):
    assert_same_rows(
        reports.survey_coverage(spark, data_dir),
        [("D1", 3, 2, 2, 2 / 3, (3 + 5) / 2), ("D2", 2, 1, 0, 0.0, None)],
    )


def test_monthly_scorecard(spark, data_dir):
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    assert_same_rows(
        reports.monthly_department_scorecard(spark, data_dir),
        [
            (february, "D1", 2, 0.5, 3.5, 0, None, 2),
            (february, "D2", 1, 0.0, None, 0, None, 1),
            (march, "D1", 2, 0.5, None, 2, 0.5, 2),
            (march, "D2", 1, 0.0, None, 1, 0.0, 1),
        ],
    )


def test_peak_load_does_not_count_back_to_back_tickets_as_concurrent(spark, data_dir):
    assert_same_rows(
        reports.agent_peak_load(spark, data_dir),
        [
            ("A", 3, 2, datetime(2025, 2, 10, 9)),
            ("B", 3, 2, datetime(2025, 3, 23, 8, 30)),
        ],
    )
