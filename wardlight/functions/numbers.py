"""Numeric helpers that return null for bad input instead of failing the job or propagating NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(number: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Cast to double, returning null for NaN and infinity."""
    value = number.cast("double")
    return F.when(is_finite(value), value)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark ranks NaN highest in comparisons and aggregates."""
    return F.when(~F.isnan(number), number)


def drop_fraction(number: Column) -> Column:
    """Truncate a double towards zero without an integer cast, which could overflow."""
    return number - number % 1


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite(text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("long"))


def indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1.0, 0.0 or null for use in arithmetic."""
    return condition.cast("double")


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0.0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def round_two_decimals(number: Column) -> Column:
    """Round to two decimals, half away from zero, tolerating floating-point error near ties."""
    return F.round(F.round(number, 11), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return round_two_decimals(F.try_divide(part.cast("double") * 100, total))
