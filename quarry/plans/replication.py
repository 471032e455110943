"""Replicate a table and derive interval midpoints from its two bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

MODES = ("default", "noop", "full")


def replicate(df: DataFrame, copies: int, partitions: int | None = None) -> DataFrame:
    """``copies`` copies of every row, from one scan.

    The rows are first spread evenly over ``partitions`` tasks, or as many as Spark finds fit for their size. Otherwise one task
    would make all copies of a file's row group, however many cores are idle.
    """
    spread = df.repartition(partitions) if partitions else df.hint("rebalance")
    return spread.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("__copy")


def interval_midpoint(df: DataFrame, lower: str, upper: str, copies: int = 62, mode: str = "default") -> DataFrame:
    """Replicate, rename the bounds to ``lcl``/``ucl``, and add ``avg``, ``lcl2``, ``ucl2``.

    ``noop`` skips the additions; ``full`` adds them and drops them again, which the
    optimizer prunes, leaving the replicated, renamed rows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    out = replicate(df, copies).withColumnsRenamed({lower: "lcl", upper: "ucl"})
    if mode == "noop":
        return out
    out = out.withColumns({"avg": (F.col("lcl") + F.col("ucl")) / F.lit(2),
                           "lcl2": F.col("lcl"), "ucl2": F.col("ucl")})
    if mode == "full":
        out = out.drop("avg", "lcl2", "ucl2")
    return out


def interval_midpoint_query(spark: SparkSession, tables_dir: str, mode: str = "default") -> DataFrame:
    return interval_midpoint(read_table(spark, tables_dir, "lineitem"), "l_discount", "l_tax", 62, mode)


INTERVAL_MIDPOINT_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice,
       l_discount AS lcl, l_tax AS ucl, l_returnflag, l_linestatus, l_shipdate,
       (l_discount + l_tax) / 2 AS avg, l_discount AS lcl2, l_tax AS ucl2
FROM lineitem, range(62)
"""
