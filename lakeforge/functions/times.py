"""Parsing time texts of the racing feed and epoch numbers, as built-in (JVM-side) expressions.

Every parser returns NULL for empty, NULL or malformed text and never raises, so a bad
value in one row cannot fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap time text such as 1:27.452 (minutes, two-digit seconds, milliseconds).
LAP_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})$"
# Seconds with milliseconds, such as 23.117 (a pit-stop duration).
SECONDS_PATTERN = r"^(\d+)\.(\d{3})$"
# Gap to the winner, such as +5.478.
GAP_PATTERN = r"^\+(\d+)\.(\d{3})$"


def _millis(text: Column, pattern: str, *units: int) -> Column:
    """The sum of the pattern's groups, each in its unit of milliseconds, as int; NULL if it does not fit one."""
    total = F.lit(0).cast("bigint")
    for k, unit in enumerate(units, 1):
        total = F.try_add(total, F.try_multiply(F.regexp_extract(text, pattern, k).try_cast("bigint"), F.lit(unit).cast("bigint")))
    return F.when(text.rlike(pattern), total.try_cast("int"))


def lap_time_ms(text: Column) -> Column:
    """'M:SS.mmm' to whole milliseconds as int."""
    return _millis(text, LAP_TIME_PATTERN, 60_000, 1000, 1)


def seconds_ms(text: Column) -> Column:
    """'S.mmm' to whole milliseconds as int."""
    return _millis(text, SECONDS_PATTERN, 1000, 1)


def duration_ms(text: Column) -> Column:
    """Pit-stop duration: 'S.mmm', or 'M:SS.mmm' when over a minute, to milliseconds."""
    return F.coalesce(seconds_ms(text), lap_time_ms(text))


def gap_ms(text: Column) -> Column:
    """Race time of a non-winner, '+S.mmm', to the gap in milliseconds; the winner's clock time gives NULL."""
    return _millis(text, GAP_PATTERN, 1000, 1)


def micros_to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def seconds_to_ts(col: Column) -> Column:
    return F.timestamp_seconds(col)


MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def utc_date_of_micros(col: Column) -> Column:
    """UTC calendar date of an epoch value in microseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_seconds(col: Column) -> Column:
    """UTC calendar date of an epoch value in seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(col / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session time zone."""
    return utc_date_of_micros(F.unix_micros(ts))


def utc_time_of_day(seconds: Column) -> Column:
    """'HH:mm:ss' of an epoch value in seconds, in UTC."""
    s = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def whole_years_between(start: Column, end: Column) -> Column:
    """Whole years completed from ``start`` to ``end`` (an age on a date)."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")
