"""Joins, rankings and aggregates that need more than a single built-in call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, label: str | None = None,
               rank_col: str = "rank", label_col: str = "ranking") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``order`` must end in a unique tiebreak so the cut is deterministic. The limit is
    planned as a per-partition top-k (``TakeOrderedAndProject``), so only ``k`` rows per
    partition travel; the rank is then numbered over those ``k`` rows alone.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)))
    if label is not None:
        ranked = ranked.withColumn(label_col, F.lit(label))
    return ranked


def with_running_sum(df: DataFrame, order: Sequence[Column], value: str, position: str, running: str,
                     total: str) -> DataFrame:
    """Number all rows from 1 under ``order`` and add the running and the whole sum of ``value``.

    The rows are sorted across partitions, so no task holds the whole table: each partition sums its own
    slice, and one row per slice tells where the next begins. ``order`` must end in a unique tiebreak.
    The sorted rows are checkpointed, which keeps slices the same if an executor is lost.
    """
    sliced = df.repartitionByRange(*order).withColumn("__slice", F.spark_partition_id()).checkpoint()
    sums = sliced.groupBy(F.col("__slice").alias("__from")).agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
    everything = Window.partitionBy(F.lit(1))
    earlier = everything.orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__from", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
                         F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
                         F.sum("__sum").over(everything).alias(total))
    own = Window.partitionBy("__slice").orderBy(*order)
    counted = sliced.withColumns({
        position: F.row_number().over(own).cast("long"),
        running: F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    return counted.join(starts, F.col("__slice") == F.col("__from")).withColumns({
        position: F.col(position) + F.col("__before"), running: F.col(running) + F.col("__start")}).drop(
        "__slice", "__from", "__rows", "__sum", "__before", "__start")


def distinct_count(*cols: str) -> Column:
    """Aggregate: exact number of distinct values of ``cols``, null counting as a value.

    ``count(DISTINCT a)`` skips nulls; wrapping the keys in a struct (never null itself)
    keeps the null key as one more distinct value.
    """
    return F.count_distinct(F.struct(*cols))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
