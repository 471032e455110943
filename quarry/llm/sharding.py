"""Assign documents to shards so that adding a shard moves as few of them as possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import running_total


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Jump consistent hashing of unsigned 64-bit ``keys``: a shard from 0 to ``shards`` - 1 each.

    Every key jumps ahead by pseudo-random steps; the last place before ``shards`` is its shard. A
    further shard therefore only takes keys to itself, and no table of shards is kept.
    """
    state, at, ahead = keys.astype(np.uint64), np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.ones(len(keys), bool)
    while moving.any():
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((at[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = ahead < shards
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each ``key``, a column of longs without nulls."""

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(key)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``grown_shard`` and ``slot``.

    The id alone decides the shard; ``grown_shard`` is the shard with one more of them. ``size`` is
    the text's UTF-8 bytes plus 16 for the record around it; a null text counts as empty. ``slot``
    numbers the documents of a shard from 0 without gaps. Rows that repeat an id share its shard and
    get slots of their own, and so do rows without an id. An empty table gives an empty result.
    """
    key = F.xxhash64(F.col(id_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"))
    return running_total(placed, "shard", F.xxhash64(F.col(id_col), F.lit("slot")), F.lit(1), "slot")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` with all their columns below ``path``, one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(F.xxhash64(F.col(id_col)), shards)).write.partitionBy("shard").parquet(path)
