"""Nesting and flattening: documents with child arrays, and back to flat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import quoted


def nested_join(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                nested_col: str, how: str = "inner") -> DataFrame:
    """One row per parent row, carrying its matching children as a sorted array of structs.

    Children are grouped first (a partial-then-final aggregate, so a busy key is combined
    map-side before the shuffle) and the one-row-per-key result is joined to the parents:
    parent rows are never merged, even when they share a key. ``how="inner"`` keeps
    parents with at least one child; ``how="left"`` keeps all, with ``[]`` when childless.
    Children are sorted by all their fields in order, nulls first.

    All children of one key end up in one row, so a single key's array must fit in an
    executor's memory; this is inherent to the one-document-per-parent output.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    # Children without a key never match; dropping them first also keeps a large null group
    # out of the aggregation.
    grouped = children.where(quoted(child_key).isNotNull()).groupBy(quoted(child_key).alias("__key")).agg(
        F.sort_array(F.collect_list(F.struct(*[quoted(c) for c in children.columns]))).alias(nested_col)
    )
    joined = parents.join(grouped, quoted(parent_key) == F.col("__key"), how)
    out = joined.drop("__key")
    if how == "left":
        empty = F.array().cast(grouped.schema[nested_col].dataType)
        out = out.withColumn(nested_col, F.coalesce(F.col(nested_col), empty))
    return out


def _has_nesting(schema: T.StructType) -> bool:
    return any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in schema.fields)


def flatten_nested(df: DataFrame, sep: str = "_", outer: bool = False) -> DataFrame:
    """Flatten every struct and array until only scalar columns remain.

    Each pass replaces every struct column by its fields, named ``parent<sep>child`` and
    appended at the end, and explodes every array column in place (one row per item).
    Sibling arrays therefore multiply. A null or empty array drops its row unless
    ``outer`` is set. Two flattened columns with the same name raise an error instead of
    overwriting each other.
    """
    while _has_nesting(df.schema):
        kept, appended = [], []
        for field in df.schema.fields:
            if isinstance(field.dataType, T.StructType):
                for child in field.dataType.fields:
                    appended.append((f"{field.name}{sep}{child.name}",
                                     quoted(field.name).getField(child.name)))
            else:
                kept.append((field.name, quoted(field.name)))
        names = [n for n, _ in kept + appended]
        lowered = [n.lower() for n in names]
        dupes = sorted({n for n in names if lowered.count(n.lower()) > 1})
        if dupes:
            raise ValueError(f"flattening produces duplicate column names: {dupes}")
        df = df.select(*[c.alias(n) for n, c in kept + appended])
        for field in df.schema.fields:
            if isinstance(field.dataType, T.ArrayType):
                gen = F.explode_outer if outer else F.explode
                df = df.withColumn(field.name, gen(quoted(field.name)))
    return df


def expand_struct(df: DataFrame, column: str, prefix: str | None = None, sep: str = "_") -> DataFrame:
    """Replace one struct column by its fields, optionally prefixed ``prefix<sep>``."""
    field = df.schema[column]
    if not isinstance(field.dataType, T.StructType):
        raise ValueError(f"{column!r} is not a struct")
    cols = []
    for f in df.schema.fields:
        if f.name == column:
            for child in field.dataType.fields:
                name = f"{prefix}{sep}{child.name}" if prefix else child.name
                cols.append(quoted(column).getField(child.name).alias(name))
        else:
            cols.append(quoted(f.name))
    return df.select(*cols)


def rows_to_json(spark: SparkSession, df: DataFrame, key_cols: Sequence[str], json_cols: Sequence[str],
                 schemas: dict[str, T.StructType] | None = None, out_col: str = "json") -> DataFrame:
    """Serialise each row to one JSON object, lifting the members of embedded JSON columns.

    Plain columns become members under their own names; each column in ``json_cols`` is
    parsed (with the given schema, or one inferred from all rows) and its top-level members
    are added beside them. Text is escaped properly and nulls are written as JSON null.
    A lifted member whose name equals a plain column raises an error.
    """
    schemas = dict(schemas or {})
    plain = [c for c in df.columns if c not in json_cols]
    members = [quoted(c).alias(c) for c in plain]
    taken = {c.lower() for c in plain}
    for jc in json_cols:
        schema = schemas.get(jc)
        if schema is None:
            from quarry.sources.files import infer_json_schema
            schema = infer_json_schema(spark, df, jc)
        parsed = F.from_json(quoted(jc), schema)
        for field in schema.fields:
            if field.name.lower() in taken:
                raise ValueError(f"embedded member {field.name!r} clashes with a column of the same name")
            taken.add(field.name.lower())
            members.append(parsed.getField(field.name).alias(field.name))
    body = F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
    return df.select(*[quoted(c) for c in key_cols], body.alias(out_col))
