"""Calendar expressions.

Local dates and hours of activity are wall-clock values of the city and are
never shifted. Instants (``loaded_at``, ``calculated_at``) are compared through
epoch microseconds, so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def week_start(date_or_ts: Column) -> Column:
    """Monday of a local date (or of a local timestamp's date)."""
    return F.trunc(date_or_ts.cast("date"), "week")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def year_month(date: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(date, "yyyy-MM")


def utc_to_local(ts_ntz: Column, time_zone: str) -> Column:
    """A UTC wall-clock timestamp converted to the wall-clock time of ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), ts_ntz)


def local_to_utc(ts_ntz: Column, time_zone: str) -> Column:
    """A wall-clock timestamp of ``time_zone`` converted to UTC wall-clock time."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), ts_ntz)


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(date: Column) -> Column:
    """Epoch microseconds of 00:00 UTC on ``date``."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)


def ntz_micros(ts_ntz: Column) -> Column:
    """Epoch microseconds of a wall-clock timestamp read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def utc_instant(value: dt.date | dt.datetime) -> Column:
    """A literal instant: a date means its 00:00 UTC."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
