"""Staff rows whose employees arrive as an embedded JSON column of a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.nested import rows_to_json
from quarry.sources.files import infer_json_schema, read_csv


def read_staff_csv(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-separated staff export, with inferred column types."""
    return read_csv(spark, path, header=True, infer_schema=True, sep="|")


def employee_records(spark: SparkSession, staff: DataFrame, json_col: str = "emp_json",
                     schema: T.StructType | None = None) -> DataFrame:
    """One row per employee of the embedded JSON, with full name, address and city.

    Without ``schema`` the JSON schema is inferred from every row of the column.
    """
    schema = schema or infer_json_schema(spark, staff, json_col)
    parsed = staff.withColumn("__doc", F.from_json(json_col, schema))
    keep = [c for c in staff.columns if c != json_col]
    emp = parsed.select(*keep, F.explode("__doc.employee").alias("e"))
    return emp.select(
        *keep,
        F.concat(F.col("e.name.firstName"), F.lit(" "), F.col("e.name.lastName")).alias("emp_name"),
        F.concat(F.col("e.address.street"), F.lit(" "), F.col("e.address.unit")).alias("emp_address"),
        F.col("e.address.city").alias("emp_city"))


def employee_records_job(spark: SparkSession, path: str) -> DataFrame:
    staff = read_staff_csv(spark, path)
    out = employee_records(spark, staff)
    return out.withColumn("n_nationkey", F.col("n_nationkey").cast("int"))


def employee_rows_to_json(spark: SparkSession, staff: DataFrame, key: str = "n_nationkey",
                          json_col: str = "emp_json") -> DataFrame:
    """Each staff row as one JSON object, the embedded members lifted to the top level."""
    return rows_to_json(spark, staff, [key], [json_col])


def employee_rows_to_json_job(spark: SparkSession, path: str) -> DataFrame:
    staff = read_staff_csv(spark, path).withColumn("n_nationkey", F.col("n_nationkey").cast("int"))
    return employee_rows_to_json(spark, staff)
