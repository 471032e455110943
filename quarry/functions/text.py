"""Lenient text parsing: numbers and dates that give null instead of failing.

The results do not depend on ``spark.sql.ansi.enabled``: every conversion is a ``try_``
function guarded by a pattern, so bad text becomes null in both modes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optional sign, digits with an optional fraction, or a bare fraction; no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# White space that is removed from the ends of a text.
BLANKS = " \t\n\x0b\f\r\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(_col(c), F.lit(BLANKS))


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Trimmed text that is an optional sign and digits, within range, else null."""
    t = strip(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def parse_decimal(c: Column | str, type_name: str = "double") -> Column:
    """Trimmed text that is a plain decimal number, else null."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(type_name))


def parse_decimal_comma(c: Column | str, type_name: str = "decimal(38,10)") -> Column:
    """A number written with a decimal comma, such as ``1234,5``; other text gives null."""
    return parse_decimal(F.regexp_replace(_col(c), ",", "."), type_name)


def parse_grouped_number(c: Column | str, type_name: str = "decimal(38,10)") -> Column:
    """A number written with thousands commas, such as ``1,234.5``; other text gives null."""
    return parse_decimal(F.regexp_replace(_col(c), ",", ""), type_name)


def parse_date(c: Column | str, pattern: str, prefix: int | None = None) -> Column:
    """Text read as a date with ``pattern`` (optionally only its first ``prefix`` chars)."""
    t = _col(c)
    if prefix is not None:
        t = F.substring(t, 1, prefix)
    return F.try_to_date(t, pattern)


def split_part(c: Column | str, pattern: str, index: int) -> Column:
    """The 0-based ``index``-th piece of text split on a regex, null when absent."""
    return F.get(F.split(_col(c), pattern), index)


def contains_any(c: Column | str, keywords: list[str]) -> tuple[Column, Column]:
    """Case-insensitive substring search for several keywords.

    Returns ``(matches, found)``: a boolean that is true when any keyword occurs, and
    the array of keywords found, in the order given. A null text matches nothing.
    """
    low = F.lower(_col(c))
    hits = [F.when(F.locate(k.lower(), low) > 0, F.lit(k)) for k in keywords]
    found = F.filter(F.array(*hits), lambda x: x.isNotNull())
    matches = F.size(found) > 0
    return matches, found
