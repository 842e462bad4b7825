"""Time helpers: event time from epoch milliseconds, partition parts, ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of
# instants a Spark timestamp can hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ssxxx"
HOUR_TEXT_PATTERN = "yyyy-MM-dd HH:00:00"


def epoch_seconds_toward_zero(epoch_ms: Column) -> Column:
    """``epoch_ms div 1000``: whole seconds, truncated toward zero, exactly in longs."""
    return ((epoch_ms - epoch_ms % 1000) / 1000).cast("long")


def event_time_from_ms(epoch_ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp truncated to whole seconds.

    Null when the instant falls outside years 1 to 9999, instead of raising,
    so one absurd reading cannot stop a stream.
    """
    seconds = epoch_seconds_toward_zero(epoch_ms)
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(seconds)
    )


def date_parts(ts: Column, *, hour: bool = False) -> dict[str, Column]:
    """Integer ``year, month, day`` (and ``hour``) of a timestamp, in the session zone (UTC)."""
    parts = {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }
    if hour:
        parts["hour"] = F.hour(ts)
    return parts


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with an explicit ``+00:00`` offset; the session zone must be UTC."""
    return F.date_format(ts, ISO_UTC_PATTERN)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """``'5 minutes'`` -> 300000000; accepts one ``<count> <unit>`` pair."""
    count, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unsupported duration unit in {text!r}")
    return int(count) * _UNIT_MICROS[unit]
