"""Parsing of dates held as text, and month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss.
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
# dd/MM/yyyy HH:mm, day first, as some ERP extracts write it.
DAY_FIRST_TIMESTAMP = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}))?\z"


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx)


def parse_timestamp_text(col: Column) -> Column:
    """Read yyyy-MM-dd[( |T)HH:mm:ss] as a zone-free timestamp, else NULL.

    The text has no zone, so the result never depends on the session's. A day or
    time that doesn't exist, such as 30 February or second 60, gives NULL.
    """
    text = col.cast("string")
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_date_text(col: Column) -> Column:
    """Read yyyy-MM-dd as a date, else NULL (impossible days included)."""
    text = col.cast("string")
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_first_timestamp(col: Column) -> Column:
    """Read dd/MM/yyyy[ HH:mm] as a zone-free timestamp, else NULL."""
    text = col.cast("string")
    ok = text.rlike(DAY_FIRST_TIMESTAMP)
    hour = _part(text, DAY_FIRST_TIMESTAMP, 4)
    has_time = hour != ""
    ts = F.try_make_timestamp_ntz(
        _part(text, DAY_FIRST_TIMESTAMP, 3).cast("int"),
        _part(text, DAY_FIRST_TIMESTAMP, 2).cast("int"),
        _part(text, DAY_FIRST_TIMESTAMP, 1).cast("int"),
        F.when(has_time, hour.cast("int")).otherwise(F.lit(0)),
        F.when(has_time, _part(text, DAY_FIRST_TIMESTAMP, 5).cast("int")).otherwise(F.lit(0)),
        F.lit(0),
    )
    return F.when(ok, ts)


def last_day_of(col: Column) -> Column:
    """Month-end date of a date or timestamp."""
    return F.last_day(F.to_date(col))


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """Month-end dates whose month lies in [start, end]; a range that ends
    mid-month keeps that month, as reports are keyed by month-end."""
    out = []
    year, month = start.year, start.month
    while (year, month) <= (end.year, end.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
