import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelkit.functions import cleaning, dates, geometry, ratios, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over columns a and b, preserving row order."""

    def run(expression, dtypes, *rows):
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip("ab", dtypes.split())
        )
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return run


def test_blank_text_becomes_null(evaluate):
    values = ["", " \t\n", " x ", " ", None]
    assert evaluate(cleaning.blank_to_null("a"), "string", *values) == [
        None,
        None,
        " x ",
        " ",
        None,
    ]


def test_only_decimal_numbers_are_parsed(evaluate):
    valid = {" 12 ": 12, "1.20E+03": 1200, "-.5": -0.5, "+7.": 7}
    invalid = [
        "12d",
        "NaN",
        "Infinity",
        "1,204",
        "0x10",
        "12\n",
        "\t12",
        "١٢",
        ".",
        "",
        None,
    ]
    parsed = evaluate(cleaning.parse_number("a"), "string", *valid, *invalid)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    "clean, expected",
    [
        (cleaning.negative_to_zero, [0, 0, 200, None]),
        (cleaning.negative_to_null, [None, 0, 200, None]),
        (cleaning.zero_if_null, [-1, 0, 200, 0]),
        (lambda value: cleaning.cap(value, 150), [-1, 0, 150, None]),
        (ratios.positive_log, [None, None, math.log(200), None]),
    ],
)
def test_numeric_cleaning_handles_nulls(evaluate, clean, expected):
    assert evaluate(clean("a"), "double", -1.0, 0.0, 200.0, None) == expected


def test_sentinels_infinities_and_nan_become_null(evaluate):
    values = [-1.0, math.inf, -math.inf, math.nan, -0.5]
    assert evaluate(cleaning.sentinel_to_null("a", [-1]), "double", *values) == [
        None
    ] * 4 + [-0.5]


def test_restore_leading_zero_only_pads_codes_one_digit_short(evaluate):
    restored = evaluate(
        text.restore_leading_zero("a", 5), "string", "1001", "17031", "101", "170311"
    )
    assert restored == ["01001", "17031", "101", "170311"]


def test_numeric_codes_are_padded_and_never_truncated(evaluate):
    codes = ["1001", "1001.0", "123456", "1001.5", "NA", "1001\n", ""]
    assert (
        evaluate(text.normalize_numeric_code("a", 5), "string", *codes)
        == ["01001"] * 2 + [None] * 5
    )


def test_composite_key_is_null_if_any_part_is_null(evaluate):
    keys = evaluate(
        text.compose_key("a", "b"), "string string", ("01", "001"), ("01", None)
    )
    assert keys == ["01001", None]


def test_substring_and_regex_extraction(evaluate):
    assert evaluate(text.first_characters("a", 5), "string", "0100100000", "01") == [
        "01001",
        "01",
    ]
    assert evaluate(text.last_characters("a", 4), "string", "turnout_2016") == ["2016"]
    extracted = evaluate(
        text.extract("a", r"(.*)\sRegion"), "string", "West Region", " Region", "Ohio"
    )
    assert extracted == ["West", "", None]


def test_flag_from_text_and_indicator_handle_null_differently(evaluate):
    assert evaluate(text.flag_from_text("a"), "string", "f", "t", "F", None) == [
        0,
        1,
        1,
        1,
    ]
    assert evaluate(text.indicator("a", "t"), "string", "f", "t", "T", None) == [
        0,
        1,
        0,
        0,
    ]


def test_duration_counts_whole_days_across_daylight_saving(evaluate):
    start = datetime(2013, 2, 1)
    ends = [
        datetime(2013, 4, 2, 23, 30),
        datetime(2013, 4, 3),
        datetime(2012, 1, 1),
        None,
    ]
    exceeds_limit = dates.duration_exceeds_days("a", "b", 60)
    assert evaluate(
        exceeds_limit, "timestamp_ntz timestamp_ntz", *((start, e) for e in ends)
    ) == [
        0,
        1,
        0,
        0,
    ]


def test_timestamps_are_parsed_without_time_zone(evaluate):
    dst_gap_timestamp = "2018-03-11T02:30:00.000001"
    parsed = evaluate(dates.parse_timestamp("a"), "string", dst_gap_timestamp, "soon")
    assert parsed == [datetime.fromisoformat(dst_gap_timestamp), None]
    assert evaluate(dates.parse_timestamp("a", "M/d/yy"), "string", "4/14/13") == [
        datetime(2013, 4, 14)
    ]


def test_partial_dates_and_bare_numbers_parse_to_null(evaluate):
    invalid = [
        "2013",
        "2013-04",
        "41378",
        "20130414",
        "41378-1-1",
        "T09:05",
        "9:05",
        "now",
        "",
    ]
    parsed = evaluate(
        dates.parse_timestamp("a", "M/d/yy"), "string", *invalid, " 2013-4-14 "
    )
    assert parsed == [None] * len(invalid) + [datetime(2013, 4, 14)]


def test_week_ending_includes_all_of_monday(evaluate):
    timestamps = [datetime(2018, 7, 2, 23, 59), datetime(2018, 7, 3)]
    assert evaluate(dates.week_ending("a"), "timestamp_ntz", *timestamps) == [
        date(2018, 7, 2),
        date(2018, 7, 9),
    ]


@pytest.mark.parametrize(
    "inclusive, ends",
    [("both", [1, 1]), ("left", [1, 0]), ("right", [0, 1]), ("neither", [0, 0])],
)
def test_date_range_bounds_are_at_midnight(evaluate, inclusive, ends):
    is_in_range = dates.in_range("a", "2018-07-01", date(2018, 7, 26), inclusive)
    timestamps = [
        datetime(2018, 7, 1),
        datetime(2018, 7, 26),
        datetime(2018, 7, 26, 0, 0, 1),
    ]
    assert evaluate(is_in_range, "timestamp_ntz", *timestamps) == [*ends, False]


def test_percent_rounds_half_to_even(evaluate):
    pairs = [(1, 800), (3, 800), (201, 20000), (-1, 10**6), (1, 0)]
    rounded = evaluate(ratios.percent("a", "b", decimals=2), "int int", *pairs)
    assert rounded == [0.12, 0.38, 1.0, 0.0, None]
    assert math.copysign(1, rounded[3]) == 1


def test_safe_ratio_distinguishes_zero_and_null_denominators(evaluate):
    pairs = [(1, 4), (1, 0), (1, None)]
    assert evaluate(ratios.safe_ratio("a", "b", 100), "int int", *pairs) == [
        25,
        0,
        None,
    ]
    assert evaluate(ratios.safe_ratio("a", "b", 1, None), "int int", *pairs) == [
        0.25,
        None,
        None,
    ]


def test_change_metrics_return_default_if_either_value_is_zero_or_null(evaluate):
    pairs = [(1, 9), (10, 0), (0, 10), (None, 3)]
    assert evaluate(ratios.safe_difference("a", "b"), "int int", *pairs) == [8, 0, 0, 0]
    assert evaluate(ratios.safe_percent_change("a", "b"), "int int", *pairs) == [
        800,
        0,
        0,
        0,
    ]
    change_or_null = ratios.safe_percent_change("a", "b", None)
    assert evaluate(change_or_null, "int int", *pairs) == [800, None, None, None]


def test_point_coordinates_are_null_if_either_is_missing(evaluate):
    arrays = [[1.0, 2.0, 3.0], [1.0], [], [None, 2.0], None]
    points = evaluate(
        F.array(*geometry.point_coordinates("a")), "array<double>", *arrays
    )
    assert points == [[1, 2]] + [[None, None]] * 4
