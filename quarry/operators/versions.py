"""Row versions: table order and the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.columns import quoted

ORDER_COL = "_table_order"


def with_table_order(df: DataFrame, name: str = ORDER_COL) -> DataFrame:
    """Tag each row of a file scan with its position: (file path, row index in file).

    Must be applied directly to a file-source DataFrame; the position comes from the
    scan's hidden metadata, so no shuffle or global numbering is needed.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.row_index").alias("row")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that is greatest under ``order`` (nulls lowest).

    Implemented as a ``max_by`` aggregate: it combines map-side before the shuffle, so a
    key with very many versions costs no more than any other, and no window sort is
    needed. ``order`` should end in a unique tiebreak such as the table order.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(F.struct(*[quoted(c) for c in others]), F.struct(*order)).alias("__latest")
    )
    return picked.select(*[quoted(c) if c in keys else F.col("__latest").getField(c).alias(c)
                           for c in df.columns])
