"""Numeric predicates and exact arithmetic for results that must not depend on row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    lit,
    pmod,
    rint,
    signum,
    try_divide,
    try_mod,
    try_multiply,
    try_sum,
    when,
)

FIXED_POINT_SCALE = 10**8
INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_positive(value: Column) -> Column:
    """Check that a double is finite and positive, in a form that allows Parquet predicate pushdown."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide an integer by ``divisor``, rounding toward negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it overflows a 64-bit integer."""
    # The cast alone would clamp 2**63 to the maximum long value.
    return when(value < 2.0**63, value.try_cast("long"))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimal places, with ties rounded away from zero.

    Rounding applies to the shortest decimal representation. Values with at most ``scale`` decimal
    places, which includes nearly all prices, skip the expensive ``round`` call.
    """
    is_already_rounded = rint(value * 10.0**scale) / 10.0**scale == value
    return when(is_already_rounded, value + 0.0).otherwise(F.round(value, scale))


def whole(value: int) -> Column:
    """Create a decimal literal from an integer of up to 38 digits."""
    return lit(str(value)).cast(f"decimal({len(str(value))},0)")


def to_units(value: Column) -> Column:
    """Convert a double to fixed-point units of 1e-8, or null if its magnitude is 1e30 or more.

    The conversion uses the shortest decimal representation and rounds ties away from zero. That
    requires formatting the double as a string, so the common case of at most 15 digits and
    8 decimal places takes a fast path in floating-point arithmetic.
    """
    scaled = rint(value * float(FIXED_POINT_SCALE))
    use_fast_path = (F.abs(scaled) < 1e15) & (
        scaled / float(FIXED_POINT_SCALE) == value
    )

    def convert_via_decimal(scale: int) -> Column:
        decimal_value = value.try_cast(f"decimal(38,{scale})")
        return try_multiply(decimal_value, whole(FIXED_POINT_SCALE)).cast(
            INTEGER_DECIMAL_TYPE
        )

    # Large doubles have no fractional part and need all 38 digits for the integer part.
    fallback = when(F.abs(value) >= 1e18, convert_via_decimal(0)).otherwise(
        convert_via_decimal(8)
    )
    return when(
        use_fast_path, scaled.cast("long").cast(INTEGER_DECIMAL_TYPE)
    ).otherwise(fallback)


def strict_sum(value: Column) -> Column:
    """Aggregate a column to its sum, returning null on overflow or if any input is null."""
    return when(bool_and(value.isNotNull()), try_sum(value))


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two scale-0 decimals exactly, truncating toward zero. Return null for a zero divisor."""
    return try_divide(dividend - try_mod(dividend, divisor), divisor).cast(
        INTEGER_DECIMAL_TYPE
    )


def rounded_quotient(
    dividend: Column, divisor: Column, *, half_even: bool = False
) -> Column:
    """Divide two scale-0 decimals exactly and round to the nearest integer.

    The divisor must be positive. Ties round away from zero, or to even if ``half_even`` is set.
    Spark's built-in decimal division keeps only six decimal places at this precision, which could
    create a false tie through double rounding.
    """
    magnitude = F.abs(dividend)
    quotient = truncated_quotient(magnitude, divisor)
    remainder = try_mod(magnitude, divisor)
    tie_rounds_up = (quotient % 2 == 1) if half_even else lit(True)
    rounds_up = (remainder > divisor - remainder) | (
        (remainder == divisor - remainder) & tie_rounds_up
    )
    return (quotient + rounds_up.cast("int")) * signum(dividend).cast("int")
