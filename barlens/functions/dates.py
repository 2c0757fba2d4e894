"""Date expressions over the raw ``time`` strings of bar files.

Vendors write a trading day as ``yyyy-MM-dd``, optionally followed by ``T``
or a space and a clock time (``00:00:00``, sometimes with fractions).
All helpers return built-in Column expressions, so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day, alone or followed by 'T' or a space and a clock time.
TRADING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?\z"

# The exact form the regression job accepts.
STRICT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Daily increment files are named data_yyyy_MM_dd.json.
DAILY_FILE_PATTERN = r"^data_([0-9]{4})_([0-9]{2})_([0-9]{2})\.json\z"

MILLIS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trading_date(time: str | Column = "time") -> Column:
    """The day a ``time`` string starts with; null when null or malformed.

    The pattern fixes the ``yyyy-MM-dd`` shape, so a plain cast of the
    first ten characters (null for impossible days such as 02-30) gives
    the date; it is several times cheaper than a pattern-driven parser.
    """
    t = _col(time)
    return F.when(t.rlike(TRADING_TIME_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def strict_date(time: str | Column = "time") -> Column:
    """The day of a ``yyyy-MM-dd'T'HH:mm:ss`` string, else null."""
    t = _col(time)
    return F.to_date(F.try_to_timestamp(t, F.lit(STRICT_TIME_FORMAT)))


def epoch_millis(date: str | Column = "date") -> Column:
    """Milliseconds from the epoch to midnight UTC of ``date`` (bigint)."""
    return F.unix_date(_col(date)).cast("bigint") * F.lit(MILLIS_PER_DAY)


def from_epoch_millis(millis: str | Column = "timestamp") -> Column:
    """The UTC day of a chart timestamp: the reverse of :func:`epoch_millis`."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(MILLIS_PER_DAY)).cast("int"))


def display_date(date: str | Column = "date", pattern: str = "dd/MM/yyyy") -> Column:
    """A date rendered with a chart pattern (``dd/MM/yyyy`` or ``yyyy/MM/dd``)."""
    return F.date_format(_col(date), pattern)


def year_label(date: str | Column = "date") -> Column:
    """Four-digit year of ``date`` as a string; null with the date."""
    return F.date_format(_col(date), "yyyy")


def stamp_label(day: _dt.date) -> str:
    """The ``yyyy_MM_dd`` stamp of a load day."""
    return day.strftime("%Y_%m_%d")


def daily_file_name(day: _dt.date) -> str:
    """Name of the increment file holding ``day``'s bars."""
    return f"data_{stamp_label(day)}.json"


def file_day(file_name: str | Column = "file_name") -> Column:
    """The date a ``data_yyyy_MM_dd.json`` name stands for; null otherwise."""
    n = _col(file_name)
    return F.when(
        n.rlike(DAILY_FILE_PATTERN),
        F.try_to_date(
            F.regexp_replace(n, DAILY_FILE_PATTERN, "$1-$2-$3"), "yyyy-MM-dd"
        ),
    )


def file_stamp(file_name: str | Column = "file_name") -> Column:
    """The ``yyyy_MM_dd`` stamp of a daily file name."""
    return F.date_format(file_day(file_name), "yyyy_MM_dd")


def window_bounds(as_of: _dt.date, days: int) -> tuple[_dt.date, _dt.date]:
    """Inclusive trailing window: ``days + 1`` calendar dates ending at ``as_of``."""
    if days < 0:
        raise ValueError("days must not be negative")
    return as_of - _dt.timedelta(days=days), as_of


def time_prefix_bounds(lo: _dt.date, hi: _dt.date) -> Column:
    """A string-range test on ``time`` implied by ``lo <= date <= hi``.

    Every accepted ``time`` starts with its ``yyyy-MM-dd`` day, so the test
    is necessary for the date to be in range. Unlike the parsed date it is a
    plain comparison on the stored column and reaches the Parquet scan as a
    pushed filter, which lets row groups outside the window be skipped.
    """
    upper = (hi + _dt.timedelta(days=1)).isoformat()
    return (F.col("time") >= F.lit(lo.isoformat())) & (F.col("time") < F.lit(upper))


def to_date_value(value) -> _dt.date:
    """Accept a ``date`` or an ISO string for date parameters."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
