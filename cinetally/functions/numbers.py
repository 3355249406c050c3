"""Strict parsing of numeric strings and exact integer arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts also accept "NaN", "Infinity", "1d" and hexadecimal, so validate the format
# first. Possessive quantifiers keep matching linear on long malformed input.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above them). Supports Parquet pushdown."""
    return (number > -math.inf) & (number < math.inf)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double. Return null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return ``floor(dividend / divisor)`` for a positive divisor, exact over the full bigint range."""
    truncated = F.call_function("div", dividend, F.lit(divisor))
    return truncated - (dividend % divisor < 0).cast("int")
