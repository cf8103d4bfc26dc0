"""Expressions for deriving keys for sources that have no key column.

A key rule is an ordinary Column built from these helpers and Spark's ``lower`` and ``upper``::

    joined(F.upper("company"), "invoice", day("issued"), separator="-")
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatehub.functions.text import empty_to_null

# The source systems' integer ID format, and a looser digit pattern that still fits in 64 bits.
ID_PATTERN = r"^(?:0|[1-9][0-9]{0,17})\z"
DIGITS_PATTERN = r"^[0-9]{1,18}\z"


def _as_text(part: Column | str) -> Column:
    return F.expr(f"string(`{part}`)") if isinstance(part, str) else part.cast("string")


def joined(*parts: Column | str, separator: str = "") -> Column:
    """Concatenate parts into a non-null key. Null parts become '' and keep their separator."""
    return F.array_join(F.array(*map(_as_text, parts)), separator, "")


def first_non_empty(*parts: Column | str) -> Column:
    """Return the first part that is neither null nor empty, or null if there is none."""
    return F.coalesce(*(empty_to_null(_as_text(part)) for part in parts))


def day(part: Column | str) -> Column:
    """Format a timestamp as a UTC ``yyyy-MM-dd`` date. Unparseable strings are left unchanged."""
    return F.coalesce(
        F.date_format(F.try_to_timestamp(part), "yyyy-MM-dd"), _as_text(part)
    )


def integer_key(column: str, pattern: str = ID_PATTERN) -> Column:
    """Cast a key column to BIGINT if the entire value matches `pattern`, otherwise return null."""
    return F.expr(
        f"IF(`{column}` RLIKE r'{pattern}', try_cast(`{column}` AS BIGINT), NULL)"
    )
