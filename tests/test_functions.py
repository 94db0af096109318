"""Tests for column expressions that parse and validate raw text. Malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from geoenrich.functions.coordinates import (
    classify_coordinate,
    decimal_degrees,
    repair_latitude,
)
from geoenrich.functions.csv_lines import field_count, has_unclosed_quote, parse_fields
from geoenrich.functions.dates import is_date_in, is_real_date, parse_date_lenient
from geoenrich.functions.responses import answer_point
from tests.building import answer, date_range, make_df
from tests.comparing import collect_rows


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected: dict) -> None:
        input_df = make_df(spark, "text string", zip(expected))
        assert dict(collect_rows(input_df.select("text", expression))) == expected

    return assert_evaluates_to


def test_decimal_degrees_accepts_only_finite_decimal_numbers(check):
    valid = {
        "47.5": 47.5,
        " +4.75e1 ": 47.5,
        "-.5": -0.5,
        "19.": 19.0,
        "475000": 475000.0,
    }
    invalid = [
        None,
        "",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "47,5",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٤",
    ]
    check(decimal_degrees("text"), valid | dict.fromkeys(invalid))


def test_coordinate_states(check):
    states = {None: "missing", "  ": "missing", "null": "malformed", "95": "good"}
    check(classify_coordinate("text"), states)


def test_repair_latitude_parses_alternative_formats_within_range(check):
    cases = {
        "95": (95.0, "number"),
        " -48,5 ": (-48.5, "comma"),
        "8.25°": (8.25, "degree"),
        "48.5° s": (-48.5, "letter"),
        "48°30'56.25\"N": (48.515625, "dms"),
        **dict.fromkeys(
            [None, "95,5", "48.5 E", "-48.5 S", "48°60'0\"N", "48..5"], (None, "none")
        ),
    }
    expected = {
        text: {"value": value, "form": form} for text, (value, form) in cases.items()
    }
    check(repair_latitude("text"), expected)


def test_is_real_date_accepts_only_valid_iso_dates(check):
    invalid = [
        None,
        "",
        "2017-02-29",
        "2016-10-5",
        "2016-10-5 ",
        "2016-10-5T",
        "02016-1-05",
    ]
    invalid += [
        "2016-10",
        "2016-10-05 ",
        " 2016-1-05",
        "+016-10-05",
        "2016-10-05\n",
        "0000-01-01",
    ]
    check(is_real_date("text"), {"2016-02-29": True} | dict.fromkeys(invalid, False))


def test_is_date_in_accepts_only_valid_dates_in_year(check):
    expected = {day: day.startswith("2016") for day in date_range("2015-12-30", 370)}
    check(is_date_in(2016, "text"), expected | {"2016-11-31": False})


def test_parse_date_lenient_accepts_alternative_formats(check):
    parseable = [
        "2016/10/05",
        "05-10-2016",
        "5.10.2016",
        "2016-10-5 ",
        "2016-10-05T06:00:00Z",
    ]
    unparseable = dict.fromkeys([None, "2016-10", "2016-11-31", "10/05/2016"])
    check(
        parse_date_lenient("text").cast("string"),
        dict.fromkeys(parseable, "2016-10-05") | unparseable,
    )


def test_parses_csv_fields(check):
    cases = {
        '"a, \\"b\\" \\\\", c ': ('a, "b" \\', " c "),
        'NA,""': ("NA", None),
        "null": ("null", None),
        "1,2,3": ("1", "2"),
        '5" Inn,C:\\new': ('5" Inn', "C:\\new"),
        '1,"open, end': ("1", "open, end"),
        '1,"': ("1", None),
    }
    expected = {line: {"a": a, "b": b} for line, (a, b) in cases.items()}
    check(parse_fields(F.col("text"), ["a", "b"]), expected)


def test_counts_csv_fields_and_detects_unclosed_quotes(check):
    line = F.col("text")
    check(field_count(line), {"": 1, "a,": 2, '"a,b",c': 2, 'a"b,c"d': 2})
    check(
        has_unclosed_quote(line),
        {'a,"b': True, '"a\\"': True, '"\\\\"': False, 'a"': False},
    )


def test_extracts_first_point_only_from_valid_json_response(check):
    valid_body = answer((1.5, 2), (3, 4))
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "]",
        valid_body * 2,
        f"[{valid_body}]",
        answer(),
    ]
    invalid_bodies += [
        answer(("1.5", "2")),
        answer((None, 2), (3, 4)),
        valid_body + ',{"seal":1}]',
    ]
    check(
        answer_point("text"),
        {valid_body: {"lat": 1.5, "lng": 2.0}} | dict.fromkeys(invalid_bodies),
    )
