"""Tests for column expressions. The malformed input strings are synthetic."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql.functions import col

from tests.support import column, collect_single_row
from tillsight.functions import categories, dates, money, numbers, parsing


def evaluate_cases(table, column_fn, cases, data_type="string"):
    df = table([(value,) for value in cases], f"given {data_type}")
    return dict(
        zip(cases, column(df.select(column_fn("given").alias("result")), "result"))
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(table):
    invalid_inputs = [
        None,
        "",
        "pending",
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-1-1 10:00:00",
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00.5",
        "2023-01-01 10:00:00\n",
        "0000-01-01 00:00:00",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "2024-02-29 23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime.datetime(2023, 3, 12, 2, 30),
    }
    assert evaluate_cases(table, parsing.parse_time, expected) == expected


def test_parse_amount_accepts_only_decimal_notation(table):
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "12,90",
        "$5",
        "1d",
        "0x10",
        "1 2",
        "1e",
        "1e400",
        "٣",
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        " 129.90 ": 129.9,
        "-.5": -0.5,
        "+3.": 3.0,
        "1E2": 100.0,
        "0": 0.0,
    }
    assert evaluate_cases(table, parsing.parse_amount, expected) == expected


def test_parse_whole_number_rejects_fractions_and_int_overflow(table):
    expected = {
        "3": 3,
        "3.0": 3,
        "1e1": 10,
        "-2": -2,
        "2.5": None,
        "3x": None,
        "2147483648": None,
    }
    assert evaluate_cases(table, parsing.parse_whole_number, expected) == expected


def test_decimal_sum_is_exact(table):
    amounts_df = table([(0.1,)] * 10 + [(0.005,), (None,)], "amount double")
    total = money.decimal_sum("amount")
    assert tuple(
        amounts_df.agg(total.cast("double"), money.round_to_cents(total)).first()
    ) == (1.005, 1.01)


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (201, -200, -1.01),
        (1, 0, None),
        (5 * 10**15 - 1, 10**18, 0.0),
    ],
)
def test_ratios_round_half_away_from_zero_without_double_rounding(
    table, dividend, divisor, expected
):
    df = table([(dividend, divisor)], "dividend bigint, divisor bigint")
    assert (
        df.select(money.rounded_ratio(col("dividend"), col("divisor"))).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("text", "key", "hour"),
    [("2024-01-01 00:30:00", 20240101, 0), ("1969-12-31 23:00:00", 19691231, 23)],
)
def test_date_functions_use_utc(table, text, key, hour):
    timestamp = parsing.parse_time("text")
    date = dates.utc_date(timestamp)
    result_df = table([(text,)], "text string").select(
        dates.date_key(date).alias("key"),
        dates.utc_hour(timestamp).alias("hour"),
        (dates.date_from_key(dates.date_key(date)) == date).alias("restored"),
    )
    assert collect_single_row(result_df) == {"key": key, "hour": hour, "restored": True}


def test_replaces_null_and_non_finite_values_with_zero(table):
    expected = {None: 0.0, math.nan: 0.0, math.inf: 0.0, -math.inf: 0.0, -2.5: -2.5}
    assert evaluate_cases(table, numbers.finite_or_zero, expected, "double") == expected


def test_one_hot_encodes_known_levels_only(table):
    levels = ["", 'a "b"', "😀"]
    expected = {
        "": [1, 0, 0],
        'a "b"': [0, 1, 0],
        "😀": [0, 0, 1],
        "other": [0, 0, 0],
        None: [0, 0, 0],
    }
    assert (
        evaluate_cases(table, lambda name: categories.one_hot(name, levels), expected)
        == expected
    )
    assert evaluate_cases(
        table, lambda name: categories.one_hot(name, []), ["any"]
    ) == {"any": []}
