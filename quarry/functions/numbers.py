"""Arithmetic with the null and truncation rules the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_rate(numerator: Column, denominator: Column, scale: int, divisor: int) -> Column:
    """``int(numerator / denominator * scale) / divisor``, truncated toward zero.

    The operations run in exactly that order on doubles, so the result matches a
    hand-written report; it is null when the denominator is 0 or null.
    """
    return (F.try_divide(numerator, denominator) * F.lit(scale)).try_cast("long") / F.lit(divisor)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounded toward negative infinity, exact on 64-bit integers."""
    return (value - F.pmod(value, F.lit(divisor))).cast("long") / F.lit(divisor)


def null_outside(value: Column, low: int, high: int) -> Column:
    """The value when ``low <= value < high``; null otherwise."""
    return F.when((value >= low) & (value < high), value)


def exact_sum(value: Column, scale: int = 10) -> Column:
    """Sum of a money-like double, added exactly as decimals and returned as a double.

    Double sums depend on the order rows arrive in; a decimal sum does not, so every
    partitioning of the data gives the same, correctly rounded total.
    """
    return F.sum(value.cast(f"decimal(38,{scale})")).cast("double")


def exact_avg(value: Column, scale: int = 10) -> Column:
    """Mean of the non-null values, from the exact sum; null when there are none."""
    return exact_sum(value, scale) / F.count(value)
