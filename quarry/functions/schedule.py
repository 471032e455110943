"""Weekly opening hours: is a place open at a given time?

A day's text is either ``closed`` (any case, surrounding space ignored), or one or more
``HH:mm-HH:mm`` ranges joined by ``" and "``. The answer is true when any range holds
the time of day, both ends inclusive; a range ending before it starts never holds (no
overnight ranges). Null, empty or other text gives null rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import seconds_of_day
from quarry.functions.text import strip

RANGE_PATTERN = "[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}"
SCHEDULE_PATTERN = f"^{RANGE_PATTERN}( and {RANGE_PATTERN})*$"


def _bound(text: Column, pos: int, precision: str) -> Column:
    hours = F.substring(text, pos, 2).cast("int") * 3600
    if precision == "hour":
        return hours
    return hours + F.substring(text, pos + 3, 2).cast("int") * 60


def hours_for_day(days: Sequence[Column], at: Column) -> Column:
    """Pick the text for ``at``'s weekday from seven columns, Monday first."""
    if len(days) != 7:
        raise ValueError("expected seven day columns, Monday first")
    return F.get(F.array(*[d.cast("string") for d in days]), F.weekday(at))


def is_open(days: Sequence[Column], at: Column, precision: str = "minute") -> Column:
    """Whether the weekly schedule ``days`` (Monday first) says open at ``at``.

    ``precision="hour"`` ignores the minutes of both range ends, as some legacy reports do.
    """
    if precision not in ("minute", "hour"):
        raise ValueError("precision must be 'minute' or 'hour'")
    text = hours_for_day(days, at)
    now = seconds_of_day(at)

    def holds(r: Column) -> Column:
        return (_bound(r, 1, precision) <= now) & (now <= _bound(r, 7, precision))

    return (
        F.when(F.lower(strip(text)) == "closed", F.lit(False))
        .when(text.rlike(SCHEDULE_PATTERN), F.exists(F.split(text, " and "), holds))
    )
