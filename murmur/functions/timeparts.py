"""Time bucketing that does not depend on the session time zone.

All buckets are whole multiples of their length since 1970-01-01 00:00 UTC, computed on
epoch microseconds so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNITS = {
    "second": MICROS_PER_SECOND,
    "seconds": MICROS_PER_SECOND,
    "minute": MICROS_PER_MINUTE,
    "minutes": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "hours": MICROS_PER_HOUR,
    "day": MICROS_PER_DAY,
    "days": MICROS_PER_DAY,
}


def duration_micros(duration: str | int) -> int:
    """``'15 minutes'`` -> microseconds; an int is taken as microseconds already."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.strip().split()
    return int(float(amount) * _UNITS[unit.lower()])


def floor_to(ts: Column, length: str | int) -> Column:
    """Start of the ``length``-long bucket holding ``ts``, aligned to the epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(duration_micros(length))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def shift(ts: Column, micros: int | Column) -> Column:
    step = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_micros(F.unix_micros(ts) + step)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))
