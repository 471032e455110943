"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 10) -> list:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, duck_con, sql: str, digits: int = 10, ordered: bool = False) -> None:
    """The Spark DataFrame and the DuckDB query hold the same rows (as multisets)."""
    got_rows = spark_df.collect()
    want_rows = duck_con.execute(sql).fetchall()
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        want = [tuple(_norm(v, digits) for v in r) for r in want_rows]
    else:
        got, want = normalized(got_rows, digits), normalized(want_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
