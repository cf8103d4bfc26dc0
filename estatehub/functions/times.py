"""Date and timestamp helpers. Assumes the UTC session set up by `estatehub.session.configure`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_CRM_TIME_PATTERN = (
    r"^\[D:(\d\d)/(\d\d)/((?!000[01])\d{4}) (\d\d:\d\d:\d\d(?:\.\d+)?)\]\z"
)


def null_to_epoch(value: Column | str) -> Column:
    """Replace null timestamps with 1970-01-01, for destinations with non-nullable audit columns."""
    return F.coalesce(value, F.expr("timestamp_seconds(0)"))


def month(value: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(value, "yyyy-MM")


def is_active(valid_until: Column | str, as_of: date) -> Column:
    """Check whether `valid_until` is null (open-ended) or falls on or after `as_of`."""
    return F.coalesce(F.to_date(valid_until) >= F.lit(as_of), F.lit(True))


def crm_time(value: Column | str) -> Column:
    """Parse a CRM custom-field timestamp, ``[D:MM/DD/YYYY hh:mm:ss.fffffff]``. Year 1 is null."""
    iso_string = F.regexp_replace(value, _CRM_TIME_PATTERN, "$3-$1-$2 $4")
    return F.when(
        F.rlike(value, F.lit(_CRM_TIME_PATTERN)), F.try_to_timestamp(iso_string)
    )


def date_from_parts(year_col: str, month_col: str, day_col: str) -> Column:
    """Build a date from three integer columns, or null if invalid. Month and day default to 1."""
    parts = (
        f"IF({year_col} BETWEEN 1 AND 9999, {year_col}, NULL)",
        f"coalesce({month_col}, 1)",
        f"coalesce({day_col}, 1)",
    )
    arguments = ", ".join(f"try_cast({part} AS INT)" for part in parts)
    return F.expr(f"date(try_make_timestamp_ntz({arguments}, 0, 0, 0))")


def subtract_months(timestamp: Column, months: Column) -> Column:
    """Subtract calendar months, preserving the time of day and clamping the day to month end."""
    return timestamp - F.make_ym_interval(F.lit(0), months)
