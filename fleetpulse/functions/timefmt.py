"""Time handling in integer microseconds since the epoch, UTC.

Grid and hour arithmetic is done on longs so that bucket edges are exact and
independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR_US = 3600 * MICROS
DAY_US = 24 * HOUR_US


def to_micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def micros_to_ts(us: Column | str) -> Column:
    c = F.col(us) if isinstance(us, str) else us
    return F.timestamp_micros(c)


def utc_micros(value) -> int:
    """Epoch microseconds of a date, datetime or ISO text, read as UTC."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        text = value.strip()
        value = _dt.datetime.fromisoformat(text) if len(text) > 10 else _dt.date.fromisoformat(text)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    elif isinstance(value, _dt.date):
        delta = value - _dt.date(1970, 1, 1)
    else:
        raise TypeError(f"not a time: {value!r}")
    return (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds


def utc_datetime(value) -> _dt.datetime:
    us = utc_micros(value)
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=us)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(c)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def parse_report_date(text: Column | str) -> Column:
    """Exactly eight digits MMDDYYYY naming a real date, to that midnight UTC.

    Anything else (other lengths or formats, impossible dates) gives null.
    """
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    day = F.try_to_date(c, "MMddyyyy")
    us = F.unix_date(day).cast("long") * F.lit(DAY_US)
    return F.when(c.rlike(r"\A[0-9]{8}\z") & day.isNotNull(), F.timestamp_micros(us))


def format_report_date(ts: Column | str) -> Column:
    """Report end as M/D/YYYY without zero padding, taken in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date((F.unix_micros(c.cast("timestamp")) / F.lit(DAY_US)).cast("long").cast("int"))
    return F.date_format(day, "M/d/yyyy")
