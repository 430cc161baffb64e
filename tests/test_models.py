"""Tests for the data models and quality checks, using a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.frames import (
    assert_same_rows,
    create_df,
    create_raw_df,
    collect_rows,
)
from ticket_marts.helpdesk import Helpdesk
from ticket_marts.models.calendar import write_calendar_to_inbox, rolling_calendar
from ticket_marts.sources.deliveries import validate_deliveries
from ticket_marts.sources.inbox import read_inbox
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    HOLIDAYS_SCHEMA,
    SURVEYS,
    TICKETS,
)


def january_timestamp(day, time="00:00"):
    return f"2024-01-{day:02d} {time}"


ROWS = {
    DEPARTMENTS: [
        ("D1", "", 12),
        ("D2", "", 48),
        ("D3", ""),
        (None, "", 100),
        ("D1", "", 24),
    ],
    AGENTS: [
        ("A1", "", " Tier 1 "),
        ("A2", "", "Tier 2"),
        ("A3",),
        ("A2", "", "Night  Desk"),
    ],
    TICKETS: [
        (
            "T1",
            "",
            "D1",
            "A1",
            january_timestamp(1, "08:00"),
            None,
            None,
            "low",
            "open",
        ),
        (
            "T1",
            "",
            "D1",
            "A1",
            january_timestamp(1, "08:00"),
            january_timestamp(1, "08:30"),
            january_timestamp(2, "08:00"),
            " Low ",
            "Done",
        ),
        (
            "T2",
            "",
            "D1",
            "A2",
            january_timestamp(1, "09:00"),
            january_timestamp(1, "09:01:00.3"),
            january_timestamp(2, "09:00:00.24"),
        ),
        (
            "T3",
            "",
            "D2",
            "A9",
            january_timestamp(2, "10:00"),
            None,
            None,
            None,
            "pending",
        ),
        (
            "T4",
            "",
            "D2",
            None,
            january_timestamp(4),
            january_timestamp(3, "23:00"),
            None,
            "p1",
            "closed",
        ),
        (
            "T5",
            "",
            "D1",
            "A1",
            january_timestamp(4, "12:00"),
            january_timestamp(4, "12:10"),
            january_timestamp(2, "12:00"),
        ),
        (
            "T6",
            "",
            "D9",
            "A3",
            january_timestamp(3, "10:00"),
            january_timestamp(3, "10:20"),
            january_timestamp(3, "11:00"),
        ),
        ("T7", "", None, "A1", "2023-12-31", None, january_timestamp(3)),
        (None, "", "D3", "A1", january_timestamp(5)),
        (
            None,
            "",
            "D3",
            "A1",
            january_timestamp(5, "06:00"),
            january_timestamp(5, "06:40"),
        ),
        ("T8", "", "D1", "A2", None, None, january_timestamp(5)),
    ],
    SURVEYS: [
        ("S1", "T1", 5, "negative"),
        ("S2", "T1", 2, "Positive"),
        ("S3", "T2", 4, "neutral"),
        ("S3", "T2", 6, "neutral"),
        ("S4", "T6", 3, None),
        ("S5", "T6", 1, "positive"),
        ("S6", "T99", 4, "positive"),
        ("S7", "T3", None, "positive"),
    ],
    CALENDAR: [
        ("2024-01-06", True, False),
        (None, None, None),
        ("2024-01-01", False, True, "New Year"),
        ("2024-01-02", False, False),
        ("2024-01-03", None, None),
        ("2024-01-04", False, False),
        ("2024-01-05", False, False),
    ],
}


@pytest.fixture(scope="module")
def desk(spark):
    return Helpdesk(
        lambda entity: create_raw_df(spark, entity, ROWS[entity]), datetime(2024, 1, 6)
    )


@pytest.fixture(scope="module")
def fact(desk):
    return {row.ticket_id: row for row in desk.fact.collect()}


@pytest.mark.parametrize(
    ("ticket", "target", "flag"),
    [
        pytest.param("T1", 24, 0, id="resolved exactly on target"),
        pytest.param("T2", 24, 1, id="late by less than the stored precision"),
        pytest.param("T3", 48, 1, id="open and overdue"),
        pytest.param("T4", 48, 0, id="open and exactly as old as the target"),
        pytest.param("T5", 24, 0, id="resolved before creation"),
        pytest.param("T6", 0, 1, id="unknown department"),
        pytest.param("T7", 100, 0, id="null department matches the null line"),
        pytest.param("T8", 24, 0, id="no creation time"),
        pytest.param(None, 0, 1, id="null hours"),
    ],
)
def test_sla_target_and_breach_flag(fact, ticket, target, flag):
    assert (fact[ticket].sla_target_hours, fact[ticket].sla_breached_flag) == (
        target,
        flag,
    )


def test_durations_are_rounded_half_up_and_never_negative(fact):
    assert fact["T2"].first_response_minutes == Decimal("1.01")
    assert fact["T2"].resolution_minutes == Decimal("1440.00")
    assert fact["T4"].first_response_minutes is None
    assert fact["T5"].resolution_minutes is None


def test_deduplication_keeps_latest_version_and_groups_null_keys(fact):
    assert len(fact) == 9
    assert (fact["T1"].priority, fact["T1"].status) == ("LOW", "DONE")
    assert (fact["T3"].priority, fact["T4"].priority) == ("UNKNOWN", "P1")
    assert fact[None].first_response_minutes == 40


def test_rating_and_sentiment_aggregate_independently_and_exclude_invalidated_surveys(
    fact,
):
    feedback_by_ticket = {
        ticket_id: row[-2:] for ticket_id, row in fact.items() if row.customer_rating
    }
    assert feedback_by_ticket == {"T1": (5, "POSITIVE"), "T6": (3, "UNKNOWN")}


def test_normalizes_team_names_and_flags_business_days(desk):
    teams = dict(collect_rows(desk.agents, "agent_id", "team_name"))
    assert teams == {"A1": "TIER_1", "A2": "NIGHT__DESK", "A3": "UNKNOWN"}
    non_business_days_df = desk.calendar.filter("NOT business_day_flag")
    assert_same_rows(
        non_business_days_df.select("day_of_week"), [("Monday",), ("Saturday",)]
    )


def test_calendar_round_trips_through_inbox(spark, tmp_path):
    holidays_df = create_df(
        spark, HOLIDAYS_SCHEMA, [("2024-03-02", ' Fair, "big" '), ("2023-03-01", "Old")]
    )
    calendar_df = rolling_calendar(holidays_df, date(2024, 3, 2), days=2)
    expected = [
        (date(2024, 2, 29), False, False, None),
        (date(2024, 3, 1), False, False, None),
        (date(2024, 3, 2), True, True, ' Fair, "big" '),
    ]
    assert_same_rows(calendar_df, expected)
    write_calendar_to_inbox(calendar_df, str(tmp_path))
    records_df = validate_deliveries(
        read_inbox(spark, str(tmp_path), CALENDAR), CALENDAR
    ).records
    assert collect_rows(records_df.orderBy("row_seq"), *CALENDAR.columns) == expected
