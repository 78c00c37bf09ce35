"""Time functions on ``timestamp_ntz`` columns.

Timestamps carry no zone: every function here works on wall-clock values, so the
session time zone never moves a pass into another window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text form of a time and a date in delivered files.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, minutes: int = 20) -> Column:
    """Start of the half-open tumbling window holding ``ts``.

    Windows are aligned to midnight, so 20 minutes gives starts at minute 0, 20
    and 40 with zero seconds.  Rows with a null time must be filtered first.
    """
    return F.window(_col(ts), f"{minutes} minutes").start


def add_minutes(ts, minutes: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def seconds_between_up(start, end) -> Column:
    """Seconds from ``start`` to ``end``, a started second counting whole."""
    return F.ceil(F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000)).cast("bigint")


def window_label(start, end) -> Column:
    """``START||END`` with both times as ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(
        F.date_format(_col(start), LABEL_FORMAT),
        F.lit("||"),
        F.date_format(_col(end), LABEL_FORMAT),
    )


def parse_time_strict(text) -> Column:
    """A real time written exactly as ``yyyy-MM-dd HH:mm:ss``, else null.

    The pattern fixes the layout; the cast then rejects impossible dates and
    times (February 30, hour 24, second 60) without raising.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_date_strict(text) -> Column:
    """A real date written exactly as ``yyyy-MM-dd``, else null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))
