"""Column expressions for dates and ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_date_string(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, ignoring anything after a space. Return null if invalid."""
    date_str = F.substring_index(F.trim(text), " ", 1)
    ymd_str = F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str).when(
        date_str.rlike(_US_DATE_PATTERN),
        F.regexp_replace(date_str, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    return F.when(~ymd_str.startswith("0000"), ymd_str.try_cast("date"))


def timestamp_ntz_literal(value: datetime | date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret a ``datetime`` in the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def to_calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(col_name).cast("date")


def truncate_to_period(period: str, col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(to_calendar_date(col_name), period)


def to_event_time(timestamp: Column) -> Column:
    """Convert ``timestamp_ntz`` to the ``timestamp`` type that watermarks require, preserving time differences.

    Spark's initial watermark is the Unix epoch and events at or before it are dropped, so time is measured
    from one year before the earliest valid timestamp.
    """
    elapsed = (
        timestamp - timestamp_ntz_literal("0001-01-01") + F.expr("INTERVAL 366 DAYS")
    )
    return F.timestamp_seconds(elapsed.cast("decimal(20, 6)"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two ``timestamp_ntz`` columns."""
    return (F.col(end_col) - F.col(start_col)).cast("bigint")
