"""Table-driven tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lotledger.functions import amounts, files, plates, text, times
from tests.awkward import NBSP
from tests.rows import make_df

# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 15)

CASES = {
    text.normalize_label: {
        " ZZ • 71 ": "ZZ 71",
        f"ZZ{NBSP}•\n71": "ZZ 71",
        "•": "",
        None: "",
    },
    text.blank_to_null: {
        f"{NBSP} x y ": "x y",
        "  ": None,
        "\tx\n": "\tx\n",
        None: None,
    },
    text.is_missing: {
        None: True,
        "": True,
        f" Null{NBSP}": True,
        "n/a": True,
        "N/A\n": False,
        "0": False,
        "nan": False,
    },
    amounts.parse_amount: {
        "SFr. 8'150": 8150,
        "0": 0,
        "12.50": 1250,
        "-5": 5,
        "0" * 40 + "7": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        " none ": None,
        "５０": None,
    },
    amounts.parse_outcome: {
        "NA": "missing",
        "soon": "no_digits",
        "-99999999999": "overflow",
        "1,5": "distorted",
        "SFr. 500.-": "clean",
    },
    amounts.listing_type: {
        " Null ": "fixed_price",
        None: "fixed_price",
        "soon": "auction",
    },
    plates.sanitize_id: {
        "ZZ • 71": "ZZ  71",
        " zz-7é1 ": "zz71",
        "N/A": "NA",
        "--": None,
    },
    plates.bare_plate: {"z z qx 71": "QX71", "ZZ ZZ5": "ZZ5", "AZZ1": "AZZ1", "ZZ": ""},
    plates.plate_digits: {"Q1X007": "007", "NA": "", "7\n": ""},
    plates.has_number: {"QX0": True, "9": True, "7A": False, "": False},
    plates.number_pattern: {
        "000": "repeated",
        "7000": "round",
        "0123": "run",
        "1221": "palindrome",
        "8901": "plain",
    },
    files.file_name: {
        "/a/b\\c.csv": "c.csv",
        "D:\\a/b c.csv": "b c.csv",
        "x": "x",
        "a/": "",
    },
    files.feed_of: {"a_b_side_2024_1.csv": "a_b_side", "a1_.csv": "a1_.csv", "_1": ""},
    files.layout_of: {"a_side_1.csv": "B", "aside_1.csv": "A"},
    files.capture_time: {
        "a_20240331_023015.csv": DST_GAP_TIMESTAMP,
        "/20240101_000000/a_20240301_080000.csv": datetime(2024, 1, 1),
        "/20241301_000000/a_20240301_080000.csv": None,
        "a_920240229_2359591.csv": datetime(2024, 2, 29, 23, 59, 59),
        "a_20230229_000000.csv": None,
        "a_20240301_080060.csv": None,
        "2024": None,
    },
    times.countdown_seconds: {
        "3 giorni 04:05:06": 273906,
        "2 giorni": 172800,
        "4:05:06": 14706,
        "99:99:99": 362439,
        "1 giorno 00:00:30": 30,
        " 04.03.2024": 0,
        "n/a": None,
        "24855 giorni 03:14:07": 2147483647,
        "24855 giorni 03:14:08": None,
        "1" * 200_000: 0,
    },
    times.label_date: {
        "29.02.2024": date(2024, 2, 29),
        "29.02.2023": None,
        "1.3.2024": None,
        " 01.03.2024": None,
    },
}


def evaluate_expression(spark, expression, rows, schema):
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_inputs_return_expected_values(spark, function):
    cases = CASES[function]
    results = evaluate_expression(
        spark, function("value"), [(value,) for value in cases], "value string"
    )
    assert dict(zip(cases, results)) == cases


def test_countdown_parses_singular_day_with_any_days_pattern(spark):
    seconds = times.countdown_seconds("label", times.ANY_DAYS_PATTERN)
    assert evaluate_expression(
        spark, seconds, [("1 giorno 00:00:30",)], "label string"
    ) == [86430]


def test_first_non_empty_prefers_whitespace_over_later_values(spark):
    rows = [("", " ", "9"), (None, "", f"\n9{NBSP}"), ("", None, None)]
    expression = text.first_non_empty("a", "b", "c")
    assert evaluate_expression(
        spark, expression, rows, "a string, b string, c string"
    ) == ["", "9", None]


def test_local_times_ignore_daylight_saving(spark):
    timestamp = F.col("at")
    previous_evening = F.expr("TIMESTAMP_NTZ '2024-03-30 23:30:15.5'")
    df = make_df(
        spark,
        [(DST_GAP_TIMESTAMP, "1 giorno 00:00:30")],
        "at timestamp_ntz, label string",
    )
    result_df = df.select(
        files.snapshot_name(F.lit("a"), timestamp),
        times.hour_start(timestamp),
        times.week_start(timestamp),
        times.countdown_end_time("label", "at"),
        times.seconds_between(previous_evening, timestamp),
        times.seconds_between(timestamp, previous_evening),
    )
    assert tuple(result_df.first()) == (
        "a_20240331_023015.csv",
        datetime(2024, 3, 31, 2),
        date(2024, 3, 25),
        datetime(2024, 4, 1, 2, 30, 45),
        10799,
        -10800,
    )
