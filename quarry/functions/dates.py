"""Epoch and calendar conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400_000_000


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC, rounded down (also before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))) / F.lit(_MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_to_text(seconds: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", zone: str = "UTC") -> Column:
    """Format an epoch second as wall-clock text in an explicit time zone."""
    local = F.convert_timezone(None, F.lit(zone), F.timestamp_seconds(seconds))
    return F.date_format(local, pattern)


def epoch_millis_to_text(millis: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", zone: str = "UTC") -> Column:
    """Format an epoch millisecond as wall-clock text in an explicit time zone."""
    local = F.convert_timezone(None, F.lit(zone), F.timestamp_millis(millis))
    return F.date_format(local, pattern)


def seconds_of_day(ts: Column) -> Column:
    """Seconds since local midnight: ``h * 3600 + m * 60 + s``."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("int")
