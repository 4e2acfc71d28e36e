"""Date arithmetic and formatting. Weekdays are numbered as in ``calendar``: Monday is 0."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    date_sub,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    trunc,
    when,
)


@dataclass(frozen=True)
class WeeklySampling:
    """Sampling schedule for a weekly series: every ``weekday`` on or after ``start``."""

    weekday: int
    start: date

    def includes(self, date_col: str = "date") -> Column:
        """Check whether ``date_col`` is a sample date."""
        return (F.weekday(date_col) == self.weekday) & (col(date_col) >= self.start)

    def first_from(self, date_col: Column | str) -> Column:
        """Return the first sample date on or after ``date_col``, treating null as ``start``."""
        return weekday_on_or_after(greatest(date_col, lit(self.start)), self.weekday)


def weekday_on_or_after(date_col: Column | str, weekday: int) -> Column:
    """Return the first date on or after ``date_col`` that falls on ``weekday``."""
    return date_add(date_col, pmod(weekday - F.weekday(date_col), lit(7)))


def weekday_on_or_before(date_col: Column | str, weekday: int) -> Column:
    """Return the last date on or before ``date_col`` that falls on ``weekday``."""
    return date_sub(date_col, pmod(F.weekday(date_col) - weekday, lit(7)))


def weekly_date_range(start: Column, end: Column) -> Column:
    """Return an array of weekly dates from ``start`` through ``end``, or null if there are none."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 7 DAYS")))


def truncate_to_month(date_col: Column | str = "date") -> Column:
    """Return the first day of the calendar month."""
    return trunc(date_col, "month")


def format_month(date_col: Column | str = "month") -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to UTC. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_utc_timestamp(timestamp: datetime | None = None) -> str:
    """Format a timestamp with minute precision, such as ``2024-03-14 06:00 UTC``."""
    return f"{as_utc(timestamp):%Y-%m-%d %H:%M} UTC"
