"""Array helpers built on Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_with_default(left: Column, right: Column, default: float | int = -1) -> Column:
    """Item-by-item sum up to the longer array, ``default`` where either item is missing.

    The shorter array is padded with nulls by ``zip_with``; a null array gives null.
    """
    return F.zip_with(left, right, lambda x, y: F.coalesce(x + y, F.lit(default)))


def row_sum(*cols: Column | str) -> Column:
    """64-bit sum of any number of columns within one row; null when any input is null."""
    values = F.array(*[(F.col(c) if isinstance(c, str) else c).cast("long") for c in cols])
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
