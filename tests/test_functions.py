"""Tests for column expressions against hand-written cases and the Python standard library."""

import calendar
import hashlib
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from starloom.functions import csv_text
from starloom.functions.dates import calendar_attributes, hours_between
from starloom.functions.keys import NULL_PLACEHOLDER, plain_decimal_text, surrogate_key
from starloom.functions.status import status_class
from starloom.functions.text import is_other_script, tidy_text
from starloom.operators.frames import create_literal_df
from starloom.reports.orders import promotion_codes


@pytest.fixture
def check(spark):
    """Assert that a single-column expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict, type_name: str = "string") -> None:
        df = create_literal_df(
            spark, [(value,) for value in cases], f"given {type_name}"
        )
        assert dict(df.select("given", expression(col("given"))).collect()) == cases

    return assert_cases


def test_status_class_prefers_exact_match_to_prefix_and_is_whitespace_sensitive(check):
    cases = {
        "shipped - delivered to buyer": "delivered",
        "shipped - rejected by buyer": "returned",
        "shipped - returned to seller": "returned",
        "shipped - returning to seller": "returned",
        "shipped - lost in transit": "exception",
        "shipped - damaged": "exception",
        "cancelled": "cancelled",
        "pending - waiting for pick up": "pending",
        "shipped - picked up": "shipped",
        "shipped - damaged ": "shipped",
        "cancelled ": "unknown",
        " shipped": "unknown",
        "shipping": "unknown",
        None: "unknown",
    }
    check(status_class, cases)


def test_surrogate_key_is_md5_of_fields_cast_to_string(spark):
    df = create_literal_df(
        spark,
        [("é", None, date(2025, 3, 1), True)],
        "a string, b string, c date, d boolean",
    )
    expected = hashlib.md5(f"é-{NULL_PLACEHOLDER}-2025-03-01-true".encode()).hexdigest()
    assert df.select(surrogate_key(*df.columns)).first()[0] == expected


def test_doubles_are_hashed_without_scientific_notation(check):
    cases = {
        110001.0: "110001.0",
        12345678.0: "12345678.0",
        -12345678.25: "-12345678.25",
        1e21: "1000000000000000000000.0",
        0.00005: "0.00005",
        -0.0: "0.0",
        float("-inf"): "-inf",
        None: None,
    }
    check(plain_decimal_text, cases, "double")


def test_calendar_attributes_match_python_calendar(check):
    cases = {None: (*[None] * 8, True, "Q4")}
    for day in (date(2020, 12, 20) + timedelta(days=n) for n in range(1500)):
        quarter = (day.month + 2) // 3
        cases[day] = (
            *(
                day.year,
                quarter,
                day.month,
                day.isocalendar().week,
                day.day,
                day.isoweekday() % 7,
            ),
            *(calendar.day_name[day.weekday()], calendar.month_name[day.month]),
            *(day.weekday() < 5, f"Q{quarter}"),
        )
    check(lambda day: struct(*calendar_attributes(day).values()), cases, "date")


def test_hours_between_ignores_dst_transitions(spark):
    timestamps = [(datetime(2025, 4, 24, 12), datetime(2025, 4, 25, 12, 0, 0, 900_000))]
    df = create_literal_df(spark, timestamps, "start timestamp_ntz, end timestamp_ntz")
    assert df.select(hours_between("start", "end")).first()[0] == pytest.approx(
        24.00025
    )


def test_parse_integer_accepts_only_plain_64_bit_integers(check):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1.0", "1\n", "-", "१", str(2**63), None]
    )
    check(csv_text.parse_integer, {"007": 7, str(-(2**63)): -(2**63), **invalid_cases})


def test_parse_decimal_accepts_only_plain_notation(check):
    invalid_cases = dict.fromkeys(
        ["1e3", "NaN", "Infinity", "1d", "1,5", ".", "1.2.3", "1 "]
    )
    check(
        csv_text.parse_decimal,
        {"-1.5": -1.5, "2": 2.0, "2.": 2.0, ".5": 0.5, **invalid_cases},
    )


def test_parse_boolean_accepts_only_case_insensitive_true_or_false(check):
    invalid_cases = dict.fromkeys(["t", "1", "yes", " true"])
    check(csv_text.parse_boolean, {"TRUE": True, "False": False, **invalid_cases})


def test_parse_date_rejects_invalid_dates_and_infers_century(check):
    invalid_cases = dict.fromkeys(
        ["02-29-25", "13-01-25", "00-10-25", "1-1-25", "2025-01-01"]
    )
    valid_cases = {
        "02-29-00": date(2000, 2, 29),
        "12-31-68": date(2068, 12, 31),
        "01-01-69": date(1969, 1, 1),
    }
    check(csv_text.parse_date, valid_cases | invalid_cases)


def test_is_valid_record_checks_field_count_and_quoting(check):
    valid_cases = dict.fromkeys(
        ["a,b", ",", '"a,""b""",c', '"' + '""x' * 50_000 + '",b'], True
    )
    invalid_cases = dict.fromkeys(
        ["a", "a,b,c", '"a,b', 'a"b,c', '"a"b,c', 'a, "b"'], False
    )
    check(lambda line: csv_text.is_valid_record(line, 2), valid_cases | invalid_cases)


def test_fields_are_unquoted_and_otherwise_unchanged(check):
    cases = {
        ' a ," b "': (" a ", " b "),
        '"",': (None, None),
        '"""","a,""b"""': ('"', 'a,"b"'),
        '#a\\,"b\\"': ("#a\\", "b\\"),
        "null,\t": ("null", "\t"),
    }
    check(lambda line: csv_text.parse_fields(line, ["x", "y"]), cases)


def test_short_strings_round_trip_as_quoted_or_unquoted_fields(check):
    alphabet = 'a ,"\\#\t\r\0\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    cases = {}
    for text in texts:
        quoted = '"' + text.replace('"', '""') + '"'
        for field in [quoted] if {",", '"'} & set(text) else [quoted, text]:
            cases[f"{field},{field}"] = (text, text)
    check(lambda line: csv_text.parse_fields(line, ["x", "y"]), cases)


def test_promotion_lists_are_split_into_distinct_codes(check):
    check(
        promotion_codes,
        {" A , a,,A,B C ": ["A", "a", "B C"], " , ": [], "A\t": ["A\t"]},
    )


def test_text_normalization_and_script_detection(check):
    check(tidy_text, {"  São  PAULO ": "sao paulo", "Café": "cafe", "नाखु": "नाखु"})
    check(is_other_script, {"नाखु": True, "नाखु east": False, "42": False})
