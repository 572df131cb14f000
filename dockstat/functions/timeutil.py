"""UTC time helpers.

All calendar logic works on epoch seconds, so results do not depend on the
session time zone: dates, hours and weekdays are always those of UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def to_epoch_seconds(value) -> int:
    """Turn an ``as_of``-style parameter into whole epoch seconds (UTC).

    Accepts epoch numbers, ``datetime`` (naive means UTC), ``date`` (midnight)
    and ISO-like strings such as ``'2024-03-11 00:00:00'`` or ``'2024-03-11'``.
    """
    if isinstance(value, bool):
        raise TypeError("a boolean is not a time")
    if isinstance(value, (int, float)):
        return int(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp())
    if isinstance(value, _dt.date):
        return to_epoch_seconds(_dt.datetime(value.year, value.month, value.day))
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        if text.upper().endswith(" UTC"):
            text = text[:-4]
        return to_epoch_seconds(_dt.datetime.fromisoformat(text))
    raise TypeError(f"cannot read a time from {value!r}")


def epoch_day(epoch_seconds: int) -> int:
    """Days since 1970-01-01 of an epoch second (UTC)."""
    return epoch_seconds // SECONDS_PER_DAY


def ts_lit(epoch_seconds: int) -> Column:
    """A timestamp literal for an epoch second."""
    return F.timestamp_seconds(F.lit(int(epoch_seconds)))


def utc_date(epoch_col: Column) -> Column:
    """UTC date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(epoch_col / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch_col: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-seconds column."""
    return F.floor(F.pmod(epoch_col, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def iso_weekday(epoch_col: Column) -> Column:
    """Weekday of an epoch-seconds column with Monday = 1 .. Sunday = 7 (UTC).

    1970-01-01 was a Thursday, so day number d falls on weekday (d + 3) mod 7 + 1.
    """
    days = F.floor(epoch_col / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def floor_to(epoch_col: Column, seconds: int) -> Column:
    """Floor an epoch-seconds column to a multiple of ``seconds``."""
    return epoch_col - F.pmod(epoch_col, F.lit(int(seconds)))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag from a boolean condition (NULL counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
