"""Strict parsers for string columns. Invalid values become null.

Spark's casts alone are too lenient for feed data: they accept ``NaN``, ``1d`` and ``0x1p3`` as
numbers, `` +7 `` as an integer and ``yes`` as a boolean.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tickloom.functions.times import valid_ms_or_null

NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"^-?+[0-9]++\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_ms(text: Column) -> Column:
    """Parse epoch milliseconds. Timestamps in microseconds are out of range and become null."""
    return valid_ms_or_null(parse_integer(text))


def parse_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings ``true`` and ``false``."""
    return when(text == "true", True).when(text == "false", False)
