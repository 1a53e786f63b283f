"""Calendar helpers for stored date text, zoned bar times and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored and landed texts begin with the calendar day as yyyy-MM-dd.
DAY_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Text forms shown by the summary files and the dashboard.
DATE_TEXT = "yyyy-MM-dd"
RUN_TS_TEXT = "yyyy-MM-dd HH:mm:ss"
BANNER_TEXT = "dd/MM/yyyy HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_day(c: Column | str) -> Column:
    """The date in the first ten characters, or null when they are no valid day.

    Any time or UTC offset after the day is ignored, so the day is the local
    day as written and never shifts through a time-zone conversion.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_PREFIX), F.try_to_date(F.substring(c, 1, 10), DATE_TEXT))


def next_fetch_date(last_date: Column | str) -> Column:
    """First day to request: one calendar day after the last stored day."""
    return F.date_add(_col(last_date), 1)


def format_run_ts(ts: Column | str, pattern: str = RUN_TS_TEXT) -> Column:
    """Render a (time-zone free) run stamp or date with ``pattern``."""
    return F.date_format(_col(ts), pattern)
