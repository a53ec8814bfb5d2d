"""Tests for numeric string parsing and ratios."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallybrook.functions.numbers import (
    decimal_number,
    finite_double,
    ratio,
    whole_number,
)
from tallybrook.session import session_settings
from tests.support import create_df

VALID_DECIMALS = {
    "12": 12.0,
    " 12 ": 12.0,
    "012": 12.0,
    "+12.": 12.0,
    "1.2E+01": 12.0,
    "-.5": -0.5,
    "1e-400": 0.0,
    "9007199254740993": 9007199254740992.0,
    "1" + "0" * 30: 1e30,
}
INVALID_DECIMALS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "..",
        "n/a",
        "<5",
        "1,234",
        "1 2",
        "e5",
        "1e",
        "1e999",
        "9" * 400,
    ),
    *(
        "NaN",
        "Infinity",
        "-inf",
        "1d",
        "1f",
        "0x1p3",
        "\t1",
        "1\n",
        "1\u00a0",
        "１２",
        "1_000",
    ),
]


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_number_parses_valid_input_and_returns_null_otherwise(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, decimal_number, VALID_DECIMALS) == list(
            VALID_DECIMALS.values()
        )
        assert evaluate(spark, decimal_number, INVALID_DECIMALS) == [None] * len(
            INVALID_DECIMALS
        )


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=100, max_size=200)
)
def test_decimal_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, decimal_number, texts) == [
        parse_finite_float(text) for text in texts
    ]


def test_decimal_number_returns_null_on_float_overflow(spark):
    parsed = evaluate(
        spark, lambda column: decimal_number(column, "float"), ["1e39", "16777217"]
    )
    assert parsed == [None, 16777216.0]


def test_whole_number_accepts_only_sign_and_digits_within_int_range(spark):
    valid = {"4": 4, "+4": 4, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid = ["4.0", " 4", "4\n", "V6", "1e1", "2147483648", "", None]
    assert evaluate(spark, whole_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_double_returns_null_for_non_finite_values(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_double, values, "float") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_or_null_divisor(spark):
    pairs = [(23, 2000), (-23, 2000), (1, 400), (1, 3), (1, 0), (None, 5), (5, None)]
    df = create_df(spark, pairs, "cases double, people double")
    result_df = df.select(ratio(col("cases"), col("people"), scale=100, digits=1))
    assert [row[0] for row in result_df.collect()] == [
        1.2,
        -1.2,
        0.3,
        33.3,
        None,
        None,
        None,
    ]
