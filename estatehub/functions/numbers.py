"""Numeric helpers for summation, formatting, bucketing and comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-6
_SPLIT_UNIT = 2**46
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def split_for_exact_sum(value_sql: str) -> tuple[str, str]:
    """Return SQL that splits a double into two parts that can be summed without rounding error.

    The low part is a decimal with scale 14, and the high part is a multiple of `_SPLIT_UNIT`.
    """
    remainder = f"nanvl(({value_sql}) % {_SPLIT_UNIT}D, 0D)"
    return f"CAST({remainder} AS DECIMAL(28, 14))", f"({value_sql}) - {remainder}"


def deterministic_sum(value_sql: str) -> Column:
    """Sum doubles independently of row order. Returns null if all values are null.

    A plain sum varies in its least significant bits between runs, which would trigger spurious
    updates in a feed.
    """
    low, high = split_for_exact_sum(value_sql)
    return F.expr(f"double(sum({low})) + sum({high})")


def format_plain_decimal(value: Column) -> Column:
    """Format a double without an exponent, trailing fractional zeros or a trailing point."""
    return F.call_function("format_number", value + 0.0, F.lit(_FULL_PRECISION_FORMAT))


def band(value: Column, upper_bounds: Sequence[float]) -> Column:
    """Return the 1-based index of the value's bucket, given inclusive upper bounds."""
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(1))


def is_close(left: Column, right: Column) -> Column:
    """Check whether two numbers are equal within `RELATIVE_TOLERANCE` of the larger magnitude."""
    tolerance = RELATIVE_TOLERANCE * F.greatest(F.abs(left), F.abs(right))
    return (left == right) | (F.abs(left - right) <= tolerance)
