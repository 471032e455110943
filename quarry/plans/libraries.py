"""Public libraries and their weekly opening hours: who is open at given times?"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.registry import register_functions
from quarry.functions.schedule import is_open
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table

WEEKDAY_COLUMNS = [f"Opening_Hours_{d}" for d in
                   ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")]

# The probe times of the weekly report: a Monday afternoon, a Saturday, a Sunday night.
PROBES = ("2019-03-11 14:30:00", "2019-04-27 16:00:00", "2020-01-26 05:00:00")


def read_libraries_csv(spark: SparkSession, path: str) -> DataFrame:
    """The libraries export: header CSV decoded as Windows-1252, every column text."""
    return read_csv(spark, path, header=True, encoding="cp1252")


def _day_columns() -> list:
    # The export has no Sunday column; libraries are taken as closed on Sundays.
    return [F.col(c) for c in WEEKDAY_COLUMNS] + [F.lit("Closed")]


def with_probes(libraries: DataFrame, probes: Sequence[str]) -> DataFrame:
    """One row per library and probe time (a generator over a literal list, no join)."""
    stamps = F.array(*[F.to_timestamp(F.lit(p)) for p in probes])
    return libraries.withColumn("probe", F.explode(stamps))


def libraries_open_at(spark: SparkSession, libraries: DataFrame, probes: Sequence[str] = PROBES) -> DataFrame:
    """Whether each library is open at each probe time, via the named function ``is_open``."""
    register_functions(spark)
    probed = with_probes(libraries.select("library_id", "Name", *WEEKDAY_COLUMNS), probes)
    opened = F.call_function("is_open", *_day_columns(), F.col("probe"))
    return probed.select(F.col("library_id").cast("long"), "Name", "probe", opened.alias("opened"))


def libraries_open_at_columns(libraries: DataFrame, probes: Sequence[str] = PROBES,
                              precision: str = "minute") -> DataFrame:
    """The same answer from the Column expression, without registering functions."""
    probed = with_probes(libraries.select("library_id", "Name", *WEEKDAY_COLUMNS), probes)
    return probed.select(F.col("library_id").cast("long"), "Name", "probe",
                         is_open(_day_columns(), F.col("probe"), precision).alias("opened"))


def libraries_open_at_sql(spark: SparkSession, libraries: DataFrame, probes: Sequence[str] = PROBES,
                          view: str = "library_hours") -> DataFrame:
    """The same answer through SQL text calling ``is_open``."""
    register_functions(spark)
    with_probes(libraries, probes).createOrReplaceTempView(view)
    days = ", ".join(f"`{c}`" for c in WEEKDAY_COLUMNS)
    return spark.sql(f"SELECT CAST(library_id AS BIGINT) AS library_id, Name, probe, "
                     f"is_open({days}, 'Closed', probe) AS opened FROM {view}")


def library_open_counts(open_at: DataFrame) -> DataFrame:
    """Per probe: libraries open, closed, and with hours that cannot be read."""
    return open_at.groupBy("probe").agg(
        F.count_if(F.col("opened")).alias("open_count"),
        F.count_if(~F.col("opened")).alias("closed_count"),
        F.count_if(F.col("opened").isNull()).alias("unknown_count"))


def libraries_open_at_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return libraries_open_at(spark, read_table(spark, tables_dir, "libraries"))


def library_open_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library_open_counts(libraries_open_at_query(spark, tables_dir))


def probe_datetimes(probes: Sequence[str] = PROBES) -> list[dt.datetime]:
    return [dt.datetime.strptime(p, "%Y-%m-%d %H:%M:%S") for p in probes]


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIBRARIES_OPEN_AT_SQL = r"""
WITH probes AS (
  SELECT * FROM (VALUES (TIMESTAMP '2019-03-11 14:30:00'), (TIMESTAMP '2019-04-27 16:00:00'),
                        (TIMESTAMP '2020-01-26 05:00:00')) t(probe)),
x AS (
  SELECT l.library_id, l.Name, p.probe,
         CASE isodow(p.probe) WHEN 1 THEN Opening_Hours_Monday WHEN 2 THEN Opening_Hours_Tuesday
              WHEN 3 THEN Opening_Hours_Wednesday WHEN 4 THEN Opening_Hours_Thursday
              WHEN 5 THEN Opening_Hours_Friday WHEN 6 THEN Opening_Hours_Saturday ELSE 'Closed' END AS h,
         hour(p.probe) * 3600 + minute(p.probe) * 60 + second(p.probe) AS t
  FROM libraries l CROSS JOIN probes p)
SELECT CAST(library_id AS BIGINT) AS library_id, Name, probe,
       CASE WHEN lower(trim(h, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) = 'closed' THEN false
            WHEN regexp_full_match(h, '[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}( and [0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2})*')
            THEN len(list_filter(string_split(h, ' and '),
                   lambda r: CAST(substr(r, 1, 2) AS INTEGER) * 3600 + CAST(substr(r, 4, 2) AS INTEGER) * 60 <= t
                             AND t <= CAST(substr(r, 7, 2) AS INTEGER) * 3600 + CAST(substr(r, 10, 2) AS INTEGER) * 60)) > 0
       END AS opened
FROM x
"""

LIBRARY_OPEN_COUNTS_SQL = f"""
SELECT probe, CAST(COUNT(*) FILTER (WHERE opened) AS BIGINT) AS open_count,
       CAST(COUNT(*) FILTER (WHERE NOT opened) AS BIGINT) AS closed_count,
       CAST(COUNT(*) FILTER (WHERE opened IS NULL) AS BIGINT) AS unknown_count
FROM ({LIBRARIES_OPEN_AT_SQL}) GROUP BY probe
"""
