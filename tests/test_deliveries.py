"""Test parsing of CSV files, workbooks and survey API responses. Malformed input is synthetic."""

import json
import random
from datetime import date, datetime

import pytest

from tests.support import plain_readers
from tests.support.frames import assert_same_rows, create_df, collect_rows, settings
from tests.support.workbooks import RawCell, build_workbook
from ticket_marts.quality.queries import delivery_audit
from ticket_marts.sources import rescue
from ticket_marts.sources.deliveries import validate_deliveries
from ticket_marts.sources.inbox import DELIVERY_TYPES, read_folder, read_inbox
from ticket_marts.tables import (
    AGENTS,
    CALENDAR,
    DEPARTMENTS,
    ENTITIES,
    SURVEYS,
    TICKETS,
)

HEADER = "department_id,department_name,sla_hours"
ROSTER_COLUMNS = ["agent_id", "active_flag", "hire_date"]
HIRE_DATE = date(2021, 3, 4)
SPECIAL_CHARS = '},{"\\🙂\n'

# Each case pairs a delivery with its expected records or a substring of its rejection reason.
CSV_CASES = {
    "plain": (f"{HEADER}\nD1,Care,8\nD1,Care,8\n", [("D1", "Care", 8)] * 2),
    "reordered and missing columns": (
        "sla_hours,department_id\n 8.0 ,D1",
        [("D1", None, 8)],
    ),
    "short record": (f"{HEADER}\nD1", [("D1", None, None)]),
    "mark, CRLF and empty lines": (
        f"\ufeff\r\n{HEADER}\r\n\r\n\nD1,a,1\r\n\r\n",
        [("D1", "a", 1)],
    ),
    "quoted header": ('\ufeff"department_id"\n"D1"', [("D1", None, None)]),
    "quoting": (
        f'{HEADER}\n"a,""b""\r\n\r\nc", d\\ ,"1"',
        [('a,"b"\r\n\r\nc', " d\\ ", 1)],
    ),
    "quote inside a field": (
        f'{HEADER}\n5" disk,a\rb\nD2',
        [('5" disk', "a\rb", None), ("D2",)],
    ),
    "null texts": (
        f'{HEADER}\nNA,"#N/A",null\n""\n NA,na',
        [(None,), (None,), (" NA", "na")],
    ),
    "long field": (
        HEADER + '\nD1,"' + 'a""\n' * 50_000 + '"',
        [("D1", 'a"\n' * 50_000)],
    ),
    "header only": (HEADER, []),
    "empty": ("", "no header"),
    "only empty lines": ("\ufeff\n\r\n", "no header"),
    "unknown column": ("department_id,Department_Name\n", "Department_Name"),
    "unnamed column": (f"{HEADER},\nD1", "unknown columns"),
    "repeated column": ("department_id,department_id\nD1,D1", "repeated column"),
    "surplus field": (
        f"{HEADER}\nD1,a,1\nD2,a,1,",
        "more fields than the header has in record 2",
    ),
    "unclosed quote": (f'{HEADER}\nD1,"a""\nD2,b,1\n', "unclosed quote"),
    "unclosed header": ('"department_id', "unclosed quote"),
    "fraction": (
        f"{HEADER}\nD1,a,1\nD2,b,1.5\nD3,c,x",
        "malformed sla_hours in record 2",
    ),
}
API_RESPONSE_CASES = {
    "plain": (
        '[{"survey_id":"S","customer_rating":9,"submitted_at":"2025-01-01T10:00:00+02:00"}, {}]',
        [("S", None, 9, None, datetime(2025, 1, 1, 10)), (None,)],
    ),
    "text stays as it is": (
        json.dumps(
            [{"survey_id": "NA", "ticket_id": "", "feedback_sentiment": SPECIAL_CHARS}],
            indent=1,
        ),
        [("NA", "", None, SPECIAL_CHARS)],
    ),
    "whole ratings": (
        '[{"customer_rating":"3"},{"customer_rating":3.0}]',
        [(None, None, 3)] * 2,
    ),
    "long text": (json.dumps([{"survey_id": "a\n" * 50_000}]), [("a\n" * 50_000,)]),
    "empty array": (" [ ] ", []),
    "error with a good body": ((500, "[{}]"), "HTTP status 500"),
    "timeout": ((None, None), "no reply"),
    "no body": ((200, None), "not a JSON array"),
    "object": ('{"survey_id":"S"}', "not a JSON array"),
    "cut off": ('[{"survey_id":"S"}', "not a JSON array"),
    "text after the array": ("[{}] ok", "not a JSON array"),
    "trailing comma": ("[{},]", "not a JSON array"),
    "null element": ("[{},null]", "not a JSON array"),
    "nested": ('[{"survey_id":["S"]}]', "not a JSON array"),
    "single quotes": ("[{'survey_id':'S'}]", "not a JSON array"),
    "unknown key": ('[{},{"comment":null}]', 'unknown columns ["comment"] in record 2'),
    "fraction": ('[{"customer_rating":4.7}]', "malformed customer_rating"),
    "flag as rating": ('[{"customer_rating":true}]', "malformed customer_rating"),
    "empty time": ('[{"submitted_at":""}]', "malformed submitted_at"),
}
WORKBOOK_CASES = {
    "shared strings": (
        build_workbook([ROSTER_COLUMNS, [" A<1 ", True, HIRE_DATE]]),
        [(" A<1 ", True, HIRE_DATE)],
    ),
    "inline text": (
        build_workbook([ROSTER_COLUMNS, ["A1", "FALSE", "2021-03-04"]], shared=False),
        [("A1", False, HIRE_DATE)],
    ),
    "skipped cells and rows": (
        build_workbook(
            [ROSTER_COLUMNS, [], [None, None, HIRE_DATE], ["", None], ["NA"]]
        ),
        [(None, None, HIRE_DATE), (None,)],
    ),
    "dates from 1904": (
        build_workbook([ROSTER_COLUMNS, [7, None, HIRE_DATE]], from_1904=True),
        [("7", None, HIRE_DATE)],
    ),
    "custom date format": (
        build_workbook(
            [ROSTER_COLUMNS, ["A1", None, RawCell('s="2"><v>44259.75</v>')]]
        ),
        [("A1", None, HIRE_DATE)],
    ),
    "formatted text": (
        build_workbook(
            [
                ROSTER_COLUMNS,
                [
                    RawCell(
                        't="inlineStr"><is><r><t>A</t></r><r><t>1_x000D_</t></r></is>'
                    )
                ],
            ]
        ),
        [("A1\r",)],
    ),
    "header only": (build_workbook([ROSTER_COLUMNS]), []),
    "no rows": (build_workbook([]), "no header"),
    "empty first row": (build_workbook([[], ROSTER_COLUMNS]), "no header"),
    "unknown column": (build_workbook([["agent_id", "badge"]]), "badge"),
    "cell without a heading": (
        build_workbook([["agent_id"], ["A1", "x"]]),
        "more fields",
    ),
    "number as flag": (
        build_workbook([ROSTER_COLUMNS, ["A1", 1]]),
        "malformed active_flag",
    ),
    "number as date": (
        build_workbook([["hire_date"], [RawCell('s="3"><v>9</v>')]]),
        "malformed hire_date",
    ),
    "cut short": (build_workbook([ROSTER_COLUMNS])[:200], "unreadable workbook"),
    "no bytes": (b"", "unreadable workbook"),
}


def create_deliveries_df(spark, entity, contents):
    """Create one delivery per item in `contents`, with load IDs starting at 0.

    An API response may be given as a (status, body) tuple.
    """
    rows = []
    for load_id, content in enumerate(contents):
        status, body = content if isinstance(content, tuple) else (200, content)
        metadata = {
            "load_id": load_id,
            "received_at": datetime(2025, 3, 9, 2, 30),
            "source_file": "f",
        }
        rows.append(
            {**metadata, "content": content, "http_status": status, "body": body}
        )
    return create_df(spark, DELIVERY_TYPES[entity.file_format], rows)


def parse_contents(spark, entity, contents, columns=None):
    return collect_parse_results(
        create_deliveries_df(spark, entity, contents), entity, columns
    )


def parse_contents_in_blocks(
    spark, inbox_dir, entity, contents, columns=None, block_bytes=16
):
    """Write each item in `contents` to a file, read it in small blocks and return the results."""
    for load_id, content in enumerate(contents):
        path = (
            inbox_dir
            / f"load_id={load_id}"
            / "received_at=2025-03-09 02%3A30"
            / "a [b].csv"
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(content.encode(errors="surrogateescape"))
    small_block_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.sources.binaryFile.maxLength": "0",
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    with settings(spark, small_block_conf):
        return collect_parse_results(
            read_folder(spark, str(inbox_dir), entity), entity, columns
        )


def collect_parse_results(deliveries_df, entity, columns):
    """Return each delivery's ordered records, or its rejection reason."""
    validated = validate_deliveries(deliveries_df, entity)
    results = {row.load_id: row.reason or [] for row in validated.verdicts.collect()}
    for row in validated.records.orderBy("row_seq").collect():
        assert row.row_seq == len(results[row.load_id]) + 1
        assert row.ingestion_ts == datetime(2025, 3, 9, 2, 30)
        results[row.load_id].append(
            tuple(row[name] for name in columns or entity.columns)
        )
    return [results[load_id] for load_id in range(len(results))]


def parse_cases(spark, entity, cases, columns=None):
    contents = [content for content, _ in cases.values()]
    return dict(zip(cases, parse_contents(spark, entity, contents, columns)))


def assert_parse_result(actual, expected):
    if isinstance(expected, str):
        assert isinstance(actual, str) and expected in actual
    else:
        assert len(actual) == len(expected), actual
        assert actual == [
            (*row, *[None] * (len(actual[0]) - len(row))) for row in expected
        ]


@pytest.fixture(scope="module")
def csv_outcomes(spark):
    return parse_cases(spark, DEPARTMENTS, CSV_CASES)


@pytest.fixture(scope="module")
def reply_outcomes(spark):
    return parse_cases(spark, SURVEYS, API_RESPONSE_CASES)


@pytest.fixture(scope="module")
def workbook_outcomes(spark):
    return parse_cases(spark, AGENTS, WORKBOOK_CASES, ROSTER_COLUMNS)


@pytest.mark.parametrize("case", CSV_CASES)
def test_csv_parsing(csv_outcomes, case):
    assert_parse_result(csv_outcomes[case], CSV_CASES[case][1])


@pytest.mark.parametrize("case", API_RESPONSE_CASES)
def test_survey_api_response_parsing(reply_outcomes, case):
    assert_parse_result(reply_outcomes[case], API_RESPONSE_CASES[case][1])


@pytest.mark.parametrize("case", WORKBOOK_CASES)
def test_workbook_parsing(workbook_outcomes, case):
    assert_parse_result(workbook_outcomes[case], WORKBOOK_CASES[case][1])


@pytest.mark.parametrize(("files", "in_blocks"), [(3000, False), (200, True)])
def test_random_csv_matches_reference_parser(spark, tmp_path, files, in_blocks):
    rng = random.Random(6)
    fragments = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "NA", "\\"]
    columns = ["ticket_id", "priority", "status", "channel"]
    contents = [
        ",".join(columns) + "\n" + "".join(rng.choices(fragments, k=rng.randrange(16)))
        for _ in range(files)
    ]
    if in_blocks:
        results = parse_contents_in_blocks(
            spark, tmp_path, TICKETS, contents, columns, block_bytes=6
        )
    else:
        results = parse_contents(spark, TICKETS, contents, columns)
    for content, actual in zip(contents, results, strict=True):
        delivery = {"content": content, "received_at": None, "load_id": 0}
        expected = plain_readers.parse_delivery(delivery, TICKETS)
        if expected is None:
            assert isinstance(actual, str), content
        else:
            assert actual == [
                tuple(row[name] for name in columns) for row in expected
            ], content


def test_file_and_table_sources_parse_identically(spark, tmp_path):
    rng = random.Random(7)
    fragments = ["a", "é", ",", '"', '""', "\n", "\r\n", "\r", "\r", "\ufeff"]
    columns = ["ticket_id", "priority", "status"]
    bodies = ["T1,a\r", "T1\n\r", '"a\n"\r', '"a\n\r']
    bodies += ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(200)]
    contents = [
        f"{rng.choice(['', chr(0xFEFF)])}{','.join(columns)}\n{body}" for body in bodies
    ]
    contents += ["\r", "\ufeff", "ticket_id\r"]
    file_results = parse_contents_in_blocks(
        spark, tmp_path, TICKETS, contents, columns, block_bytes=11
    )
    assert file_results[:2] == [
        [("T1", "a\r", None)],
        [("T1", None, None), ("\r", None, None)],
    ]
    assert file_results == parse_contents(spark, TICKETS, contents, columns)


def test_reassembles_records_across_block_boundaries(spark, tmp_path):
    names = ["plain", "two\nlines", '"\r\n\r\n",""\n', "a,\n" * 40, "\n"] * 8
    escaped_names = (name.replace('"', '""') for name in names)
    valid = f"\ufeff{HEADER}\r\n" + "".join(
        f'5" D,"{name}",1\r\n\n' for name in escaped_names
    )
    unclosed_quote = f'{valid}D,"open\n' + "D,a,1\n" * 50
    invalid_utf8 = f"{valid}D,\udcff,1\r\n"
    assert parse_contents_in_blocks(
        spark, tmp_path, DEPARTMENTS, [valid, unclosed_quote, invalid_utf8, "\n\n"]
    ) == [
        [('5" D', name, 1) for name in names],
        "unclosed quote in record 41",
        "not UTF-8 text in record 41",
        "no header",
    ]


def test_large_file_preserves_order_and_is_rejected_if_last_record_is_malformed(spark):
    lines = "".join(f"D{n},,{n}\n" for n in range(20_000))
    records, reason = parse_contents(
        spark, DEPARTMENTS, [f"{HEADER}\n{lines}", f"{HEADER}\n{lines}D,,x"]
    )
    assert [hours for _, _, hours in records] == list(range(20_000))
    assert reason == "malformed sla_hours in record 20001"


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_sample_deliveries_match_reference_parser(spark, sample_data, entity):
    data_dir = sample_data / "sf0.1"
    records_df = validate_deliveries(
        read_inbox(spark, str(data_dir), entity), entity
    ).records
    expected = plain_readers.parse_all_deliveries(
        plain_readers.read_table_rows(data_dir, entity.inbox), entity
    )
    assert_same_rows(
        records_df.select(*entity.raw.columns), [row.values() for row in expected]
    )


def test_delivery_audit(spark, sample_data):
    data_dir, expected = sample_data / "sf0.1", []
    for entity in ENTITIES:
        for delivery in plain_readers.read_table_rows(data_dir, entity.inbox):
            rows = plain_readers.parse_delivery(delivery, entity)
            accepted = rows is not None
            expected.append(
                (entity.name, delivery["load_id"], accepted, len(rows or []), accepted)
            )
    audit_rows = collect_rows(delivery_audit(spark, str(data_dir)))
    assert_same_rows([(*row[:4], not row[4]) for row in audit_rows], expected)


def test_rescue_tickets_counts_malformed_timestamps(spark):
    header = "ticket_id,created_at,first_response_at,resolved_at\n"
    files = [
        f"{header}T1,2025-04-31 10:00,NA,soon\nT2,2025-01-01T08:00Z",
        f"{header}T3,,,,",
    ]
    rescued_df = rescue.rescue_tickets(create_deliveries_df(spark, TICKETS, files))
    assert_same_rows(
        rescued_df.select(
            "row_seq", "ticket_id", "created_at", "resolved_at", "bad_values"
        ),
        [(1, "T1", None, None, 2), (2, "T2", datetime(2025, 1, 1, 8), None, 0)],
    )


def test_rescue_departments_truncates_sla_hours_or_defaults_to_zero(spark):
    hours = ["4.7", "-2.9", " 18 ", "12h", '"1,5"', "NA", "3000000000"]
    rescued_df = rescue.rescue_departments(
        create_deliveries_df(
            spark, DEPARTMENTS, ["\n".join(["sla_hours", *hours]), "hours\n1"]
        )
    )
    assert_same_rows(
        rescued_df.select("row_seq", "sla_hours"), enumerate([4, -2, 18, 0, 0, 0, 0], 1)
    )


def test_rescue_calendar_requires_valid_flags(spark):
    header = "calendar_date,is_weekend\n"
    files = [f"{header}2025-02-30,TRUE\n2025-03-01T09:00,", f"{header}2025-03-01,yes"]
    rescued_df = rescue.rescue_calendar(create_deliveries_df(spark, CALENDAR, files))
    assert_same_rows(
        rescued_df.select("load_id", "calendar_date", "is_weekend"),
        [(0, None, True), (0, date(2025, 3, 1), None)],
    )


def test_rescue_surveys_validates_ratings_before_truncating(spark):
    ratings = [4.7, 5.5, "2.9", 0.5, "great", None, 5, True]
    body = json.dumps(
        [{"customer_rating": rating, "submitted_at": "late"} for rating in ratings]
    )
    rescued_df = rescue.rescue_surveys(
        create_deliveries_df(spark, SURVEYS, [body, (503, body)])
    )
    assert_same_rows(
        rescued_df.select("row_seq", "customer_rating", "submitted_at"),
        [(1, 4, None), (3, 2, None), (7, 5, None)],
    )
