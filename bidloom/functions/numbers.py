"""Strict number parsing. Spark's casts trim whitespace; these parsers return null instead."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,9})?\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional leading sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_counter(text: Column) -> Column:
    """Parse a stored impression counter, which must be a positive 32-bit integer."""
    number = parse_int(text)
    return when(number > 0, number)


def parse_double(text: Column) -> Column:
    """Parse a double in decimal or scientific notation."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_price(text: Column) -> Column:
    """Parse a price as ``decimal(10,4)``, rounding half up."""
    # Check the magnitude first, because a decimal cast would expand an extreme exponent to all its digits.
    magnitude = F.abs(parse_double(text))
    return (
        when(magnitude < 1e-5, "0")
        .when(magnitude < 1e7, text)
        .try_cast("decimal(10,4)")
    )
