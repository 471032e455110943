"""Reusing an intermediate table across several reports, and partition profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("none", "cache", "eager_checkpoint", "lazy_checkpoint")


def materialize(df: DataFrame, mode: str) -> DataFrame:
    """Prepare ``df`` for reuse by several downstream reports.

    * ``none``: return the plan as is; every report recomputes it.
    * ``cache``: keep it in executor memory (spilling to disk); call ``unpersist`` after.
    * ``eager_checkpoint``: write it to the session's checkpoint folder now and cut the
      lineage, so a lost executor never forces a recomputation from the source.
    * ``lazy_checkpoint``: the same, written by the first action that uses it.

    Checkpoints go to the folder named by ``spark.checkpoint.dir``, which must be shared
    storage on a cluster.
    """
    if mode == "none":
        return df
    if mode == "cache":
        return df.cache()
    if mode == "eager_checkpoint":
        return df.checkpoint(eager=True)
    if mode == "lazy_checkpoint":
        return df.checkpoint(eager=False)
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def repartition_profile(df: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Redistribute rows round-robin into ``partitions`` near-equal partitions.

    Returns the redistributed DataFrame and a one-row report: the partition count after
    redistribution and the total number of rows, which redistribution never changes.
    """
    spread = df.repartition(partitions)
    count = spread.rdd.getNumPartitions()
    report = spread.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(count).cast("int").alias("partitions"), F.col("total")
    )
    return spread, report


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition, for checking balance."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
