"""Named SQL functions, callable from SQL text and from the DataFrame API.

They are SQL-bodied temporary functions, so the optimizer inlines them as native
expressions: no Python worker is involved when they run.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.functions.schedule import SCHEDULE_PATTERN
from quarry.functions.text import BLANKS

# 64-bit sum of an array of values; null when any value is null.
ROW_SUM_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION row_sum(vals ARRAY<BIGINT>)
RETURNS BIGINT
RETURN aggregate(vals, CAST(0 AS BIGINT), (acc, x) -> acc + x)
"""

# Loyalty score of one order line: its quantity raised to at least 3 (null scores 3).
FLOOR_POINTS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION floor_points(q INT)
RETURNS INT
RETURN greatest(coalesce(q, 3), 3)
"""

# Weekly schedule test, Monday first; see quarry.functions.schedule for the rules.
IS_OPEN_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION is_open(
  mon STRING, tue STRING, wed STRING, thu STRING, fri STRING, sat STRING, sun STRING,
  at TIMESTAMP)
RETURNS BOOLEAN
RETURN CASE
  WHEN lower(btrim(get(array(mon, tue, wed, thu, fri, sat, sun), weekday(at)), '{BLANKS}')) = 'closed' THEN false
  WHEN get(array(mon, tue, wed, thu, fri, sat, sun), weekday(at)) RLIKE '{SCHEDULE_PATTERN}' THEN
    exists(
      split(get(array(mon, tue, wed, thu, fri, sat, sun), weekday(at)), ' and '),
      r -> int(substr(r, 1, 2)) * 3600 + int(substr(r, 4, 2)) * 60
             <= hour(at) * 3600 + minute(at) * 60 + int(floor(second(at)))
           AND hour(at) * 3600 + minute(at) * 60 + int(floor(second(at)))
             <= int(substr(r, 7, 2)) * 3600 + int(substr(r, 10, 2)) * 60)
END
"""


def register_functions(spark: SparkSession) -> None:
    """Create (or replace) the named functions in this session."""
    for ddl in (ROW_SUM_SQL, FLOOR_POINTS_SQL, IS_OPEN_SQL):
        spark.sql(ddl)


def floor_points_sum(quantity: Column | str) -> Column:
    """Aggregate: sum of each row's quantity raised to at least 3 (null counts as 3).

    A native expression, so it merges map-side like any built-in aggregate and can sit
    beside built-ins in the same ``agg`` call.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.sum(F.greatest(F.coalesce(q, F.lit(3)), F.lit(3)))


def capped_points_sum(quantity: Column | str, cap: int = 3) -> Column:
    """Aggregate: sum of each row's quantity capped at ``cap``; null quantities add nothing."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.sum(F.when(q > cap, F.lit(cap)).otherwise(q))
