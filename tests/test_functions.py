"""Tests for scalar expressions on hand-picked values."""

from datetime import UTC, date, datetime

import pytest

from gameform.functions.dates import DateRange, as_date, parse_date, utc_date
from gameform.functions.json_text import is_json_object
from gameform.functions.numbers import parse_number, min_max_scale
from gameform.operators.frames import create_small_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.selectExpr(expression).collect()]


def test_parse_number_accepts_decimal_and_scientific_notation(spark):
    inputs = [".250", " 4 ", "+4", "04", "4e0", "4.", "-1.5E-1"]
    assert evaluate_expression(spark, parse_number("x"), inputs) == [
        0.25,
        4,
        4,
        4,
        4,
        4,
        -0.15,
    ]


def test_parse_number_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        ".",
        "-.--",
        "1d",
        "1,204",
        "0x1F",
        "NaN",
        "Infinity",
        "４",
        "4\n",
        "1e999",
    ]
    assert evaluate_expression(spark, parse_number("x"), inputs) == [None] * len(inputs)


def test_parses_iso_and_us_date_formats(spark):
    inputs = ["2020-02-29", "02/29/2020"]
    assert (
        evaluate_expression(spark, parse_date("x"), inputs) == [date(2020, 2, 29)] * 2
    )
    assert [as_date(text) for text in inputs] == [date(2020, 2, 29)] * 2


def test_invalid_dates_are_null_in_columns_and_raise_as_arguments(spark):
    inputs = [
        "2018-02-30",
        "31/07/2018",
        "7/4/18",
        "2018-7-4",
        "20180704",
        "2018-07-04\n",
    ]
    inputs += [" 2018-07-04", "0000-01-01", "TBD", ""]
    assert evaluate_expression(spark, parse_date("x"), inputs) == [None] * len(inputs)
    for text in inputs:
        with pytest.raises(ValueError):
            DateRange.single(text)


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        DateRange("07/11/2018", "2018-07-01")


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Seoul")
    timestamps = [
        datetime(2023, 10, 4, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_is_json_object_accepts_only_one_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"seal": 3}']
    # Synthetic inputs that are deliberately malformed or are not JSON objects.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
    ]
    invalid += [
        '{"a": 1}]',
        '{"a": 1},{"seal": "1"}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "<p>",
    ]
    results = evaluate_expression(spark, is_json_object("x"), valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_min_max_scale_does_not_clip_and_preserves_nulls(spark):
    values = [2.0, 4.0, 6.0, 8.0, 0.0, None]
    scaled = evaluate_expression(
        spark, min_max_scale("x", "2D", "6D"), values, "double"
    )
    assert scaled == [0, 0.5, 1, 1.5, -0.5, None]
    assert evaluate_expression(
        spark, min_max_scale("x", "2D", "2D"), values, "double"
    ) == [0] * 5 + [None]
