"""Column expressions for durations and UTC timestamp rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import integer_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. The result is negative if the clock moved backwards."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def total_seconds(start: Column | str, end: Column | str) -> Column:
    """Aggregate function: sum the seconds from ``start`` to ``end``. The result is independent of row order."""
    return (
        F.sum(micros_between(start, end).cast("decimal(20,0)")).cast("double")
        / MICROS_PER_SECOND
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    return F.timestamp_micros(_floor_micros(timestamp, seconds))


def next_tick(timestamp: Column | str, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` since the Unix epoch that is strictly after the timestamp."""
    return F.timestamp_micros(
        _floor_micros(timestamp, seconds) + seconds * MICROS_PER_SECOND
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = integer_divide(
        _floor_micros(timestamp, SECONDS_PER_DAY), SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def _floor_micros(timestamp: Column | str, seconds: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
