"""Date truncation and elapsed-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(col_(ts))


def week_start(d) -> Column:
    """Monday on or before a date (weeks run Monday to Sunday)."""
    return F.trunc(F.to_date(col_(d)), "week")


def month_start(d) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col_(d)), "month")


def floor_days_between(start, end) -> Column:
    """Whole 24-hour units from ``start`` to ``end``, floored (negative when earlier).

    Five hours early is -1, 23 hours late is 0, 24 hours late is 1.  NULL when
    either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def slot_start(ts, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long slot, aligned to the hour, that contains ``ts``."""
    return F.window(col_(ts), f"{minutes} minutes").start
