"""Steps that several of the operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Every bit of a long but the sign, as a mask that keeps hashes non-negative.
POSITIVE = 0x7FFFFFFFFFFFFFFF


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: the one that the session's ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset; it then gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read again.

    It cuts the lineage, survives lost executors, and tells Spark the true size of the table, so
    that Spark itself broadcasts it in later joins only if it is small.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, id_col: str, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that tells its rows apart: the id if no two rows share it and none lacks it.

    Otherwise rows are numbered and stored, since a number that is worked out again could go to another row.
    """
    counted = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    if counted.where("id IS NULL OR rows > 1").isEmpty():
        return docs.withColumn(name, F.col(id_col))
    return stored(docs.withColumn(name, F.monotonically_increasing_id()))


def same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition on equal ``columns``, nulls equal to each other."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def running_total(df: DataFrame, group: str, order: Column, value: Column, name: str, bits: int = 10) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``order`` is an evenly spread long such as a hash of the row's id. Its top ``bits`` cut every
    group into slices, each with a window of its own; the totals of the slices, one row each, give
    where a slice begins. So a group that holds most of the rows is still spread over many tasks.
    ``df`` is read twice and should be stored or cheap. Values are never null.
    """
    sliced = df.withColumns({"__order": order, "__value": value}).withColumn(
        "__slice", F.shiftrightunsigned("__order", 64 - bits))
    totals = sliced.groupBy(group, "__slice").agg(F.sum("__value").alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("__group"), F.col("__slice").alias("__from"),
                           F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    within = (Window.partitionBy(group, "__slice").orderBy("__order").rowsBetween(Window.unboundedPreceding, -1))
    counted = sliced.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    return (counted.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__slice") == F.col("__from")))
            .withColumn(name, F.col("__start") + F.col("__within"))
            .drop("__order", "__value", "__slice", "__group", "__from", "__start", "__within"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a`` and ``b``, any order): ``node``, ``component``.

    ``component`` is the smallest node that can be reached. Nodes without a link to another are left
    out. Every round hangs each node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until all links form stars; the number of rounds grows with the logarithm of the longest
    path. All steps are joins and minima that combine before the shuffle, so that a node with very many
    links needs no task of its own size.
    """
    both = links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    edges = stored(both)
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        seen = mark
        edges = stored(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node among it and its neighbours."""
    sides = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).unionByName(
        edges.select(F.col("lo").alias("n"), F.col("lo").alias("m")))
    least = sides.groupBy("n").agg(F.min("m").alias("m"))
    return edges.join(least, edges["lo"] == least["n"]).select("hi", F.col("m").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of these."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least.withColumnRenamed("hi", "n"), F.col("hi") == F.col("n")).where("lo != m").select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()
