"""Time parsing and day arithmetic on TIMESTAMP_NTZ columns.

Check times are wall-clock times without a zone.  Parsing builds the value
from its parts with ``try_make_timestamp_ntz``, so results never depend on the
session time zone and impossible dates (2025-04-31) become NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECK_TIME_PATTERN = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# English month abbreviations of the export layout, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

EXPORT_TIME_PATTERN = (
    "^([0-9]{2})-([A-Z]{3})-([0-9]{2}) ([0-9]{2})\\.([0-9]{2})\\.([0-9]{2})\\.([0-9]{6}) (AM|PM)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def parse_check_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly; anything else, or no such time, gives NULL."""
    s = _col(text)
    p = CHECK_TIME_PATTERN
    sec = _group(s, p, 6).cast("int")
    ts = F.try_make_timestamp_ntz(
        _group(s, p, 1).cast("int"),
        _group(s, p, 2).cast("int"),
        _group(s, p, 3).cast("int"),
        _group(s, p, 4).cast("int"),
        _group(s, p, 5).cast("int"),
        sec.cast("decimal(8,6)"),
    )
    return F.when(s.rlike(p) & (sec < 60), ts)


def parse_export_time(text: Column | str) -> Column:
    """Parse the export's ``dd-MMM-yy hh.mm.ss.SSSSSS a`` (e.g. ``05-MAR-25 07.41.09.123456 AM``).

    Upper-case English months, two-digit years meaning 20yy, a 12-hour clock
    (01-12) with AM/PM, and all six fractional digits kept.
    """
    s = _col(text)
    p = EXPORT_TIME_PATTERN
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), _group(s, p, 2))
    hour12 = _group(s, p, 4).cast("int")
    hour = hour12 % 12 + F.when(_group(s, p, 8) == "PM", F.lit(12)).otherwise(F.lit(0))
    sec = _group(s, p, 6).cast("int")
    seconds = F.concat(_group(s, p, 6), F.lit("."), _group(s, p, 7)).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(
        F.lit(2000) + _group(s, p, 3).cast("int"),
        month.cast("int"),
        _group(s, p, 1).cast("int"),
        hour,
        _group(s, p, 5).cast("int"),
        seconds,
    )
    valid = s.rlike(p) & (month > 0) & (hour12 >= 1) & (hour12 <= 12) & (sec < 60)
    return F.when(valid, ts)


def day_start(day: dt.date | Column) -> Column:
    """Midnight of a calendar day as TIMESTAMP_NTZ (constant-folded for literals)."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return d.cast("timestamp_ntz")


def data_date_sql(check_date: str, lag_days: int = 1) -> str:
    """SQL text of ``data_date`` for a column name or SQL expression."""
    return check_date if lag_days == 0 else f"timestampadd(DAY, {-lag_days}, {check_date})"


def data_date(check_date: Column | str, lag_days: int = 1) -> Column:
    """The moment a check refers to: ``lag_days`` calendar days earlier, same time of day."""
    c = _col(check_date)
    return c if lag_days == 0 else F.timestamp_add("DAY", F.lit(-lag_days), c)


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, independent of the session zone."""
    c = _col(ts)
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
