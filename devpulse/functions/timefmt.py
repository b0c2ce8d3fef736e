"""Epoch-millisecond times as log dates and hours.

Logs carry ``ts`` as epoch milliseconds. Their day and hour are derived here
independently of the session time zone: the UTC forms use integer
arithmetic only, and other zones go through ``convert_timezone`` on a
``TIMESTAMP_NTZ``, which no session setting shifts.

Any 64-bit ``ts`` is safe: instants outside the years 1 to 9999, such as
nanoseconds sent as milliseconds, have a NULL date. On other clocks than UTC's, so do those
within a day of either end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# The first and the last millisecond of the years 1 to 9999, in UTC.
FIRST_MS = -719_162 * MS_PER_DAY
LAST_MS = 2_932_897 * MS_PER_DAY - 1

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP`` column, microseconds truncated."""
    return F.unix_millis(ts)


def datable(ms: Column) -> Column:
    """The instant, or NULL when it lies outside the years that dates are made for."""
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def utc_day_number(ms: Column) -> Column:
    """Days since 1970-01-01 of an epoch-ms instant, floored (works before 1970)."""
    ms = datable(ms)
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant as ``yyyy-MM-dd``."""
    return F.date_from_unix_date(utc_day_number(ms)).cast("string")


def utc_hour(ms: Column) -> Column:
    """UTC hour of an epoch-ms instant, zero-padded to two digits."""
    hour = (F.pmod(ms, F.lit(MS_PER_DAY)) - F.pmod(ms, F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)
    return F.lpad(hour.cast("int").cast("string"), 2, "0")


def wall_clock(ms: Column, tz: str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of an epoch-ms instant in IANA zone ``tz``."""
    inner = F.when(ms.between(FIRST_MS + MS_PER_DAY, LAST_MS - MS_PER_DAY), ms)
    utc_wall = F.timestamp_add("MILLISECOND", inner, F.expr(_NTZ_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(ms: Column, tz: str = "UTC") -> Column:
    """Date ``yyyy-MM-dd`` of an epoch-ms instant on the wall clock of ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_date(ms)
    return wall_clock(ms, tz).cast("date").cast("string")


def local_hour(ms: Column, tz: str = "UTC") -> Column:
    """Zero-padded hour of an epoch-ms instant on the wall clock of ``tz``."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_hour(ms)
    return F.lpad(F.hour(wall_clock(ms, tz)).cast("string"), 2, "0")


def has_local_date(ms: Column, tz: str = "UTC") -> Column:
    """Whether ``local_date`` gives a date, found without making it; NULL for a NULL instant."""
    edge = 0 if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT") else MS_PER_DAY
    return ms.between(FIRST_MS + edge, LAST_MS - edge)
