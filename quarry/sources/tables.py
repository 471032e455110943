"""Source tables and stored tables addressed by path.

Stored tables default to Parquet. Pass ``fmt="delta"`` (or another table format) where
that package is installed; Parquet overwrites are not atomic and keep no history, so the
choice is explicit rather than silently substituted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from quarry.operators.versions import latest_per_key

#: Files that mark a merge as written in full (Spark's own mark), and as put into its table after a stop.
WRITTEN, DONE = "_SUCCESS", "_DONE"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def overwrite_table(df: DataFrame, path: str, *, fmt: str = "parquet",
                    partition_by: Sequence[str] | None = None) -> None:
    """Replace the stored table at ``path`` with the rows of ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored_table(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Read a table that another job stored at ``path``."""
    return spark.read.format(fmt).load(path)


def try_read_stored_table(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been stored there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def merge_into(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
               order: Sequence[Column], *, fmt: str = "parquet",
               partition_by: Sequence[str] | None = None) -> None:
    """Upsert ``updates`` into the stored table at ``path``, keyed by ``keys``.

    Per key the surviving row is the greatest under ``order`` among the stored row and
    the new rows, so a row is never replaced by an older version and re-applying the same
    updates leaves the table unchanged. With ``partition_by`` only the partitions that
    the updates touch are read and rewritten (dynamic partition overwrite).

    The merged rows are first written in full to a folder of their own in
    ``<path>_merges``, then put into the table. If a merge stops in between, the next one
    finishes it before it reads the table, so no key is lost. One merge may run at a time.
    """
    finish_merges(spark, path, fmt=fmt, partition_by=partition_by)
    existing = try_read_stored_table(spark, path, fmt=fmt)
    combined = updates
    if existing is not None:
        if partition_by:
            touched = updates.select(*partition_by).distinct()
            existing = existing.join(touched, list(partition_by), "left_semi")
        combined = existing.select(*updates.columns).unionByName(updates)
    merge = f"{path.rstrip('/')}_merges/{uuid.uuid4().hex}"
    latest_per_key(combined, keys, order).write.option("compression", "zstd").parquet(merge)
    _put_merge(spark, merge, path, fmt, partition_by)
    fs, folder = _hadoop_path(spark, merge)
    fs.delete(_hadoop_path(spark, f"{merge}/{WRITTEN}")[1], False)  # first, so that a half-removed folder is never put in
    fs.delete(folder, True)


def finish_merges(spark: SparkSession, path: str, *, fmt: str = "parquet",
                  partition_by: Sequence[str] | None = None) -> None:
    """Put merges into the table at ``path`` that were written in full when their run stopped.

    Their folders stay, marked as done; those that were not written in full have changed
    nothing and are passed over.
    """
    fs, merges = _hadoop_path(spark, f"{path.rstrip('/')}_merges")
    for status in fs.listStatus(merges) if fs.exists(merges) else []:
        merge = status.getPath().toString()
        written, done = (_hadoop_path(spark, f"{merge}/{mark}")[1] for mark in (WRITTEN, DONE))
        if fs.exists(written) and not fs.exists(done):
            _put_merge(spark, merge, path, fmt, partition_by)
            fs.create(done).close()


def _put_merge(spark: SparkSession, merge: str, path: str, fmt: str, partition_by: Sequence[str] | None) -> None:
    """Replace the table, or those of its partitions that the merge holds, by the merged rows."""
    writer = spark.read.parquet(merge).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found
