"""Numeric parsing of page text, and exact arithmetic to two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, when

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"


def is_number(text: Column, data_type: str) -> Column:
    """Check for ASCII digits with an optional sign and, for non-int types, decimal point.

    A plain cast is too permissive for page text: it also accepts ``nan``, ``1e2`` and ``1.5d``.
    """
    return text.rlike(_INTEGER if data_type == "int" else _DECIMAL)


def parse_number(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range."""
    return when(is_number(text, data_type), text.try_cast(data_type))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two decimal places. A zero divisor yields null.

    Uses decimal division at scale 20, which distinguishes ties from near ties for any integer
    divisor below 10**17. Doubles cannot: they round 23/160 * 100 to 14.37 instead of 14.38.
    """
    quotient = try_divide(
        numerator.cast("decimal(21,3)"), denominator.cast("decimal(19,0)")
    )
    return quotient.cast("decimal(18,2)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null for a zero total."""
    return ratio(part.cast("bigint") * 100, total)


def rounded_mean(value: Column | str) -> Column:
    """Compute the group mean, rounded once to two decimals. ``avg`` of a decimal rounds twice."""
    return ratio(F.sum(value), count(value))


def mean(value: Column | str) -> Column:
    """Compute the unrounded group mean as a double, from an exact, order-independent sum."""
    return try_divide(F.sum(value).cast("double"), count(value))


def share(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null for a zero total."""
    return try_divide(part.cast("double") * 100, total)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
