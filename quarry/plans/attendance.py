"""Daily school attendance from three file layouts, unified into one master table.

Layouts: the 2018 files lack ``school_year`` (their year is 2018) and write dates as
``yyyyMMdd``; the 2015 files write ``MM/dd/yyyy``; every other year uses ``yyyyMMdd``.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.registry import register_functions
from quarry.functions.text import parse_date
from quarry.operators.relational import distinct_count, top_ranked
from quarry.operators.reuse import materialize
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table

# Functions of this module run inside tasks; ship them by value so workers need not
# have the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS = [T.StructField(c, T.IntegerType()) for c in ["enrolled", "present", "absent", "released"]]
LAYOUT_2018 = T.StructType([T.StructField("school_id", T.StringType()), T.StructField("date", T.StringType())]
                           + _COUNTS)
LAYOUT_WITH_YEAR = T.StructType([T.StructField("school_id", T.StringType()), T.StructField("date", T.StringType()),
                                 T.StructField("school_year", T.StringType())] + _COUNTS)

# Declared schema and date pattern of each file layout.
LAYOUTS = {
    "2018": (LAYOUT_2018, "yyyyMMdd"),
    "2015": (LAYOUT_WITH_YEAR, "MM/dd/yyyy"),
    "other": (LAYOUT_WITH_YEAR, "yyyyMMdd"),
}
YEAR_WITHOUT_COLUMN = "2018"

MASTER_SCHEMA = T.StructType([
    T.StructField("schoolId", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("schoolYear", T.StringType()),
] + _COUNTS)


def _to_master(raw: DataFrame, date_col) -> DataFrame:
    year = F.substring("school_year", 1, 4) if "school_year" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        F.col("school_id").alias("schoolId"), date_col.alias("date"),
        F.coalesce(year, F.lit(YEAR_WITHOUT_COLUMN)).alias("schoolYear"),
        "enrolled", "present", "absent", "released")


def master_rows(raw: DataFrame) -> DataFrame:
    """Unify raw rows of any layout: dates with '/' read as MM/dd/yyyy, else yyyyMMdd."""
    date = F.when(F.col("date").contains("/"), parse_date(F.col("date"), "MM/dd/yyyy")) \
            .otherwise(parse_date(F.col("date"), "yyyyMMdd"))
    return _to_master(raw, date)


def read_layouts(spark: SparkSession, files: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Read each layout's file set (globs allowed) with its declared schema and date
    pattern, and union them into master rows."""
    parts = []
    for layout, paths in files.items():
        schema, pattern = LAYOUTS[layout]
        raw = read_csv(spark, paths, header=True, schema=schema)
        parts.append(_to_master(raw, parse_date(F.col("date"), pattern)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attendance_master_job(spark: SparkSession, files: Mapping[str, str | Sequence[str]],
                          mode: str = "cache") -> tuple[DataFrame, int, int]:
    """Build the master table, keep it for the reports that follow, and report its row
    count and number of distinct schools. Unpersist the result when done."""
    master = materialize(read_layouts(spark, files), mode)
    stats = master.agg(F.count(F.lit(1)).alias("n"), distinct_count("schoolId").alias("schools")).collect()[0]
    return master, stats["n"], stats["schools"]


def attendance_by_school_year(master: DataFrame) -> DataFrame:
    """Per school and year: mean enrolled, present, absent; max enrolled; min absent."""
    return master.groupBy("schoolId", "schoolYear").agg(
        F.avg("enrolled").alias("avg_enrolled"), F.avg("present").alias("avg_present"),
        F.avg("absent").alias("avg_absent"), F.max("enrolled").alias("max_enrolled"),
        F.min("absent").alias("min_absent"))


def attendance_daily_rate(master: DataFrame) -> DataFrame:
    """Per school day: schools reporting, students enrolled and present, attendance rate."""
    rows = master.where(F.col("date").isNotNull() & F.col("present").isNotNull())
    daily = rows.groupBy("date").agg(
        F.count_distinct("schoolId").alias("schools"),
        F.sum("enrolled").cast("long").alias("enrolled"), F.sum("present").cast("long").alias("present"))
    return daily.withColumn("rate", F.try_divide(F.col("present"), F.col("enrolled")).cast("double"))


def _exact_floor_of_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """One school year, one row per distinct day count: floor(sum(total / days)), exactly."""
    total = sum((Fraction(int(s), int(c)) for s, c in zip(pdf["total"], pdf["days"])), Fraction(0))
    return pd.DataFrame({"schoolYear": [pdf["schoolYear"].iloc[0]], "enrolled": [total.__floor__()]})


def enrollment_trend(master: DataFrame) -> DataFrame:
    """Students served per year (floor of the sum of school means, exactly) and the gap
    to the peak year.

    School means are rationals, so they are summed as exact fractions. Schools are first
    combined natively per (year, number of reporting days), which leaves at most one row
    per distinct day count for the small exact step; that step sees a bounded group
    whatever the data volume.
    """
    per_school = master.groupBy("schoolId", "schoolYear").agg(
        F.sum("enrolled").cast("long").alias("total"), F.count("enrolled").alias("days"))
    by_days = (per_school.where(F.col("days") > 0).groupBy("schoolYear", "days")
               .agg(F.sum("total").cast("long").alias("total")))
    yearly = by_days.groupBy("schoolYear").applyInPandas(_exact_floor_of_sums, "schoolYear string, enrolled long")
    peak = F.max("enrolled").over(Window.partitionBy(F.lit(1)))
    return yearly.withColumn("delta", (peak - F.col("enrolled")).cast("long"))


def attendance_balance_check(spark: SparkSession, attendance: DataFrame) -> DataFrame:
    """Per row: present + absent + released as a 64-bit total, and whether it equals
    enrolled. The total uses the named SQL function ``row_sum``."""
    register_functions(spark)
    total = F.call_function("row_sum", F.array("present", "absent", "released"))
    return attendance.select("school_id", "date", "school_year", "enrolled", total.alias("total"),
                             (total == F.col("enrolled")).alias("balanced"))


def attendance_balance_check_sql(spark: SparkSession, attendance: DataFrame, view: str = "attendance_rows") -> DataFrame:
    """The same check in SQL text over a named view."""
    register_functions(spark)
    attendance.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT school_id, date, school_year, enrolled,
               row_sum(array(present, absent, released)) AS total,
               row_sum(array(present, absent, released)) = enrolled AS balanced
        FROM {view}""")


def absenteeism_ranking(master: DataFrame, min_enrolled: float = 10, k: int = 5) -> DataFrame:
    """Schools with the lowest and highest absenteeism.

    Per school: the mean over its years of each year's maximum enrolled, and the mean over
    its years of each year's average absent (two chained aggregates, so every year weighs
    the same); pct = avg_absent / avg_enrolled * 100. Schools averaging ``min_enrolled`` or
    fewer students are left out. The ``k`` lowest and ``k`` highest, ties by school id.
    """
    yearly = master.groupBy("schoolId", "schoolYear").agg(
        F.max("enrolled").alias("max_enrolled"), F.avg("absent").alias("avg_absent"))
    per_school = yearly.groupBy("schoolId").agg(
        F.avg("max_enrolled").alias("avg_enrolled"), F.avg("avg_absent").alias("avg_absent"))
    scored = per_school.where(F.col("avg_enrolled") > min_enrolled).withColumn(
        "pct", F.try_divide(F.col("avg_absent"), F.col("avg_enrolled")) * F.lit(100))
    scored = scored.where(F.col("pct").isNotNull())
    low = top_ranked(scored, [F.col("pct").asc(), F.col("schoolId").asc()], k, "lowest")
    high = top_ranked(scored, [F.col("pct").desc(), F.col("schoolId").asc()], k, "highest")
    cols = ["ranking", F.col("rank").cast("int").alias("rank"), "schoolId", "avg_enrolled", "avg_absent", "pct"]
    return low.select(*cols).unionByName(high.select(*cols))


# ---------------------------------------------------------------- queries over a table folder

def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_rows(read_table(spark, tables_dir, "attendance"))


def attendance_by_school_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_by_school_year(_master(spark, tables_dir))


def attendance_daily_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_daily_rate(_master(spark, tables_dir))


def enrollment_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_trend(_master(spark, tables_dir))


def absenteeism_ranking_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absenteeism_ranking(_master(spark, tables_dir))


def attendance_balance_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attendance_balance_check(spark, read_table(spark, tables_dir, "attendance"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ATTENDANCE_MASTER_SQL = """
SELECT school_id AS schoolId,
       CASE WHEN contains(date, '/') THEN TRY_CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
            ELSE TRY_CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS date,
       coalesce(substr(school_year, 1, 4), '2018') AS schoolYear,
       enrolled, present, absent, released
FROM attendance
"""

ATTENDANCE_BY_SCHOOL_YEAR_SQL = f"""
SELECT schoolId, schoolYear, AVG(enrolled) AS avg_enrolled, AVG(present) AS avg_present, AVG(absent) AS avg_absent,
       MAX(enrolled) AS max_enrolled, MIN(absent) AS min_absent
FROM ({ATTENDANCE_MASTER_SQL}) GROUP BY schoolId, schoolYear
"""

ATTENDANCE_DAILY_RATE_SQL = f"""
SELECT date, CAST(COUNT(DISTINCT schoolId) AS BIGINT) AS schools, CAST(SUM(enrolled) AS BIGINT) AS enrolled,
       CAST(SUM(present) AS BIGINT) AS present,
       CASE WHEN SUM(enrolled) <> 0 THEN SUM(present) / SUM(enrolled) END AS rate
FROM ({ATTENDANCE_MASTER_SQL}) WHERE date IS NOT NULL AND present IS NOT NULL GROUP BY date
"""

ATTENDANCE_BALANCE_CHECK_SQL = """
SELECT school_id, date, school_year, enrolled,
       CAST(present AS BIGINT) + absent + released AS total,
       CAST(present AS BIGINT) + absent + released = enrolled AS balanced
FROM attendance
"""

ABSENTEEISM_RANKING_SQL = f"""
WITH y AS (SELECT schoolId, schoolYear, MAX(enrolled) AS max_enrolled, AVG(absent) AS avg_absent
           FROM ({ATTENDANCE_MASTER_SQL}) GROUP BY schoolId, schoolYear),
s AS (SELECT schoolId, AVG(max_enrolled) AS avg_enrolled, AVG(avg_absent) AS avg_absent FROM y GROUP BY schoolId),
p AS (SELECT *, avg_absent / avg_enrolled * 100 AS pct FROM s WHERE avg_enrolled > 10 AND avg_absent IS NOT NULL)
SELECT * FROM (SELECT 'lowest' AS ranking, CAST(row_number() OVER (ORDER BY pct, schoolId) AS INTEGER) AS rank,
                      schoolId, avg_enrolled, avg_absent, pct FROM p) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'highest' AS ranking, CAST(row_number() OVER (ORDER BY pct DESC, schoolId) AS INTEGER) AS rank,
                      schoolId, avg_enrolled, avg_absent, pct FROM p) WHERE rank <= 5
"""
