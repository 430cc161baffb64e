"""Unit tests for the text, parsing and time column expressions."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from tests.support.frames import create_df, collect_rows
from ticket_marts.functions import clock, parsing, text


def apply_to_texts(spark, func, texts):
    df = create_df(spark, {"text": "string"}, [(value,) for value in texts])
    return dict(collect_rows(df.select("text", func(col("text")).alias("result"))))


def assert_parses(spark, parser, valid, malformed):
    expected = {**valid, **dict.fromkeys([*malformed, "", None])}
    assert apply_to_texts(spark, parser, expected) == expected


def test_text_normalization_matches_python(spark):
    texts = [
        " Low\t",
        "\xa0high\n",
        "\u2003a  b\u3000",
        "\x1cx\x85",
        "straße",
        "İ",
        "\u200b",
        " ",
    ]
    categories = {value: value.strip().lower().upper() for value in texts}
    teams = {value: value.strip().upper().replace(" ", "_") for value in texts}
    assert apply_to_texts(spark, text.clean_category, [*texts, None]) == {
        **categories,
        None: "UNKNOWN",
    }
    assert apply_to_texts(spark, text.clean_team_name, [*texts, None]) == {
        **teams,
        None: "UNKNOWN",
    }


def test_parse_timestamp(spark):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T10:00:00.123456Z": datetime(2025, 1, 1, 10, 0, 0, 123456),
        "2025-01-01T23:00:00-05:00": datetime(2025, 1, 1, 23),
        "2025-01-01 23:00:00+0530": datetime(2025, 1, 1, 23),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-01-01T10": datetime(2025, 1, 1, 10),
        "20250101T100000+01": datetime(2025, 1, 1, 10),
        "20250101T1030Z": datetime(2025, 1, 1, 10, 30),
        "2025-01-01T10:00:00,5": datetime(2025, 1, 1, 10, 0, 0, 500_000),
    }
    malformed = [
        "2025-04-31 10:00",
        "2025-01-01 25:00",
        "01.02.2025",
        "2025",
        "now",
        "2025-1-1",
    ]
    malformed += [
        "2025-01-01T10:00+99:99",
        "2025-0101",
        "20250230T10",
        "2025-01-01T10:0000",
    ]
    assert_parses(spark, parsing.parse_timestamp, valid, [*malformed, "2025-01-01\n"])


def test_parse_date(spark):
    valid = {
        "2025-01-31": date(2025, 1, 31),
        "2025-01-31T23:59:00-08:00": date(2025, 1, 31),
    }
    malformed = ["2025-02-30", "2025-01", "2025-01-01 x", "20250101"]
    assert_parses(spark, parsing.parse_date, valid, malformed)


def test_parse_boolean(spark):
    assert_parses(
        spark,
        parsing.parse_boolean,
        {"TRUE": True, "fAlse": False},
        ["1", "y", " true"],
    )


def test_parse_integer(spark):
    valid = {"8": 8, " 8.0 ": 8, "-0": 0, "+3.": 3, "1e2": 100, "-2147483648": -(2**31)}
    malformed = [
        "8.5",
        "2147483648",
        "12h",
        "1,5",
        "Infinity",
        "0x10",
        "8.000000000000000000001",
    ]
    assert_parses(spark, parsing.parse_integer, valid, malformed)


def test_truncate_to_integer(spark):
    valid = {"4.7": 4, "-2.9": -2, ".5": 0, "2147483647.9": 2**31 - 1}
    assert_parses(
        spark, parsing.truncate_to_integer, valid, ["2147483648", "9" * 50, "4/5"]
    )


def test_elapsed_minutes_rounds_half_up_using_shortest_decimal_repr(spark):
    start = datetime(2025, 3, 9)
    end_times = [
        start + timedelta(milliseconds=300 + 600 * step)
        for step in range(0, 150_000, 7)
    ]
    df = create_df(spark, {"end": "timestamp_ntz"}, [(end,) for end in end_times])
    minutes = clock.elapsed_minutes(clock.timestamp_ntz_lit(start), col("end")).alias(
        "minutes"
    )
    for end, actual in collect_rows(df.select("end", minutes)):
        unrounded = Decimal(repr((end - start).total_seconds() / 60))
        assert actual == unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)
