"""Column profiles of source tables: which columns are complete, and which could serve as keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip
from quarry.operators.columns import quoted
from quarry.sources.tables import read_table

SOURCES = ("meetings", "purchases", "attendance", "restaurant_exports", "restaurant_feed", "inspections", "cities", "libraries",
           "county_estimates", "zip_counties", "campuses", "shipments", "departments")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per top-level column: rows, nulls, blank texts and the exact number of distinct values.

    One scan serves all columns. Spark spreads each distinct count over the values, so a value that fills most rows is
    combined before the shuffle. Structs and arrays are compared whole; ``blanks`` is null for columns that are no text.
    """
    def profile(field):
        c = quoted(field.name)
        blanks = F.count_if(strip(c) == "") if field.dataType.simpleString() == "string" else F.lit(None).cast("long")
        return F.struct(F.lit(field.name).alias("column_name"), F.count_if(c.isNull()).alias("nulls"), blanks.alias("blanks"),
                        F.count_distinct(c).alias("distinct_values"))

    counted = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[profile(f) for f in table.schema.fields]).alias("profiles"))
    return counted.select(F.lit(name).alias("table_name"), "rows", F.inline("profiles")).select(
        "table_name", "column_name", "rows", "nulls", "blanks", "distinct_values")


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The column profiles of all ``tables``, by name."""
    return reduce(DataFrame.unionByName, [profile_columns(table, name) for name, table in tables.items()])


def source_quality_report_query(spark: SparkSession, tables_dir: str, names: Sequence[str] = SOURCES) -> DataFrame:
    return source_quality_report({name: read_table(spark, tables_dir, name) for name in names})


# ---------------------------------------------------------------- reference SQL (DuckDB)

PROFILE_COLUMN_SQL = r"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT("{column}") AS nulls,
       {blanks} AS blanks, (SELECT COUNT(*) FROM (SELECT DISTINCT "{column}" FROM {table} WHERE "{column}" IS NOT NULL)) AS distinct_values
FROM {table}
"""
