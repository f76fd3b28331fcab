"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's built-in epoch functions first cast to a time-zone-aware timestamp, which shifts readings around
daylight saving transitions. These functions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
# Sentinel in epoch microseconds, later than any date a producer could send.
END_OF_TIME = 10**18

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_literal(value: datetime | date) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column | int) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def floor_micros(micros: Column, interval: timedelta) -> Column:
    """Round epoch microseconds down to a multiple of ``interval``, including for times before 1970."""
    return micros - F.pmod(micros, F.lit(duration_to_micros(interval)))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    return from_micros(floor_micros(to_micros(timestamp), interval))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND)) / 1e6


def to_utc_instant(timestamp: Column) -> Column:
    """Interpret a wall-clock timestamp as a UTC instant, the only type that watermarks accept."""
    return F.timestamp_micros(to_micros(timestamp))
