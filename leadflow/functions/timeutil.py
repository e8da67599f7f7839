"""Local business time and calendar helpers.

Stored times are UTC wall-clock values without zone (`timestamp_ntz`); the
business runs on UTC+05:30, a fixed offset, so local time is a plain shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MINUTES = 330  # UTC+05:30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


LOCAL_SHIFT = f"INTERVAL {LOCAL_OFFSET_MINUTES} MINUTES"


def local_time_sql(c: str) -> str:
    return f"({c} + {LOCAL_SHIFT})"


def local_time(c) -> Column:
    """UTC timestamp -> local wall-clock timestamp (column name, SQL text or Column)."""
    if isinstance(c, str):
        return F.expr(local_time_sql(c))
    return c + F.expr(LOCAL_SHIFT)


def local_date(c) -> Column:
    """Calendar date of a UTC timestamp in local time."""
    if isinstance(c, str):
        return F.expr(f"to_date({local_time_sql(c)})")
    return F.to_date(local_time(c))


def date_lit(value) -> Column:
    """A date literal from 'YYYY-MM-DD' or a date object."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(str(value)).cast("date")


def ts_lit(value: str) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD HH:MM[:SS]'."""
    return F.lit(value).cast("timestamp_ntz")


def day_diff(start, end) -> Column:
    """end - start in whole calendar days (dates), negative allowed, NULL-propagating."""
    return F.date_diff(_col(end), _col(start))


def fractional_hours(start, end) -> Column:
    """(end - start) in fractional hours, from microsecond epochs."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def is_sunday(d) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7
    return F.dayofweek(_col(d)) == 1


def is_saturday(d) -> Column:
    return F.dayofweek(_col(d)) == 7


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def full_name(first: str, last: str) -> Column:
    """first, a space, last; NULL when either part is NULL."""
    return F.expr(f"concat({first}, ' ', {last})")


def ordinal_date_text(d) -> Column:
    """'4th December 2025' style text of a date."""
    day = F.dayofmonth(_col(d))
    suffix = (F.when((day % 100).between(11, 13), "th")
              .when(day % 10 == 1, "st").when(day % 10 == 2, "nd")
              .when(day % 10 == 3, "rd").otherwise("th"))
    return F.concat(day.cast("string"), suffix, F.lit(" "), F.date_format(_col(d), "MMMM yyyy"))
