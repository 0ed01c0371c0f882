"""Test column functions against literal expected values and Python's exact arithmetic."""

import math
import random
import struct
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.samples import make_dataframe
from tickloom.functions import numbers, parsing, times


def apply_column_function(spark, function, data_type, inputs):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_results(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {"1.50": 1.5, " -2e3 ": -2000.0, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1,204.5",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "--",
        None,
    ]
    assert_function_results(
        spark,
        parsing.parse_number,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    valid_cases = {"007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [str(2**63), "+7", " 7", "7.0", "1e3", ""]
    assert_function_results(
        spark,
        parsing.parse_integer,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parses_epoch_millis_and_booleans(spark):
    assert_function_results(
        spark,
        parsing.parse_ms,
        "string",
        {"0": 0, "-1": None, "1709596800000000": None},
    )
    flag_cases = {"true": True, "false": False, "True": None, "1": None}
    assert_function_results(spark, parsing.parse_flag, "string", flag_cases)


def test_truncate_to_long_returns_null_on_overflow(spark):
    cases = {12.9: 12, -12.9: -12, 2.0**63: None, -(2.0**63): -(2**63), math.inf: None}
    assert_function_results(spark, numbers.truncate_to_long, "double", cases)


def test_to_units_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    doubles = [0.000000005, -0.000000015, 1.000000005, 123456789012.345, 0.0, 1.5e18]
    doubles += [round(rng.uniform(-1e4, 1e4), rng.randint(0, 11)) for _ in range(300)]
    expected = [
        Decimal(repr(x)).scaleb(8).quantize(Decimal(1), ROUND_HALF_UP) for x in doubles
    ]
    assert apply_column_function(spark, numbers.to_units, "double", doubles) == expected


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_quotient_matches_exact_arithmetic(spark, half_even):
    divisor = 2 * 10**12
    dividends = [
        sign * (n * 10**12 + offset)
        for sign in (1, -1)
        for n in range(6)
        for offset in (-1, 0, 1)
    ]

    def expected_quotient(dividend):
        exact = Fraction(dividend, divisor)
        half_up = math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact)
        return round(exact) if half_even else half_up

    def divide(value):
        dividend_col = value.cast(numbers.INTEGER_DECIMAL_TYPE)
        return numbers.rounded_quotient(
            dividend_col, numbers.whole(divisor), half_even=half_even
        )

    assert apply_column_function(spark, divide, "long", dividends) == list(
        map(expected_quotient, dividends)
    )


def test_round_half_up_rounds_decimal_ties_away_from_zero(spark):
    cases = {1.005: 1.01, -0.125: -0.13, 2.67: 2.67, 1e300: 1e300}
    assert_function_results(
        spark, lambda value: numbers.round_half_up(value, 2), "double", cases
    )


def test_format_ms_ignores_session_timezone_dst_gap(spark):
    new_york_dst_gap_ms = 1_710_037_800_123
    for zone, expected in [
        ("UTC", "2024-03-10 02:30:00.123"),
        ("+08:00", "2024-03-10 10:30:00.123"),
    ]:
        column = times.format_ms(
            lit(new_york_dst_gap_ms), "yyyy-MM-dd HH:mm:ss.SSS", zone
        )
        assert spark.range(1).select(column).first()[0] == expected
