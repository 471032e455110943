"""Column-level operators: layouts, renames, sanitising and conforming records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> Column:
    """A column reference that tolerates dots, spaces and other symbols in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_layout(df: DataFrame, layout: T.StructType, mapping: Mapping[str, Column | str | None]) -> DataFrame:
    """Map a source onto a target layout in one ``select``.

    ``mapping`` gives, per target field, a Column, a source column name, or None for a
    typed null. Every field is cast to the layout's type, so unions of several sources
    line up by name and type instead of relying on implicit widening.
    """
    cols = []
    for field in layout.fields:
        src = mapping.get(field.name)
        if src is None:
            c = F.lit(None)
        elif isinstance(src, str):
            c = quoted(src)
        else:
            c = src
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def sanitize_column_names(df: DataFrame, remove: str = " ") -> DataFrame:
    """Strip ``remove`` characters from every column name; fail if two names collide."""
    names = [c.replace(remove, "") if len(remove) == 1 else "".join(ch for ch in c if ch not in remove)
             for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} both become {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace listed codes by others, leaving every other value (and null) unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for src, dst in mapping.items():
        out = F.when(col == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def conform(df: DataFrame, converters: Mapping[str, Column]) -> DataFrame:
    """Replace some columns by converted values, keeping column order and names."""
    return df.select(*[converters[c].alias(c) if c in converters else quoted(c) for c in df.columns])
