"""Order lines of a book seller: per-customer statistics, loyalty points and rankings.

A customer is the triple (firstName, lastName, state) exactly as stored, with nulls
grouping together. All aggregates are native, so they combine map-side before the
shuffle and a handful of very large customers cost no more than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import utc_date
from quarry.functions.numbers import exact_avg, exact_sum
from quarry.functions.registry import capped_points_sum, floor_points_sum
from quarry.functions.text import strip
from quarry.operators.relational import distinct_count, top_ranked
from quarry.operators.reuse import repartition_profile
from quarry.sources.files import read_csv, read_orc, write_orc
from quarry.sources.tables import read_table

CUSTOMER = ["firstName", "lastName", "state"]

PURCHASES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("ordered_at", T.TimestampType()),
])


def typed_purchases(df: DataFrame) -> DataFrame:
    """Cast an inferred or text source to the declared purchase types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PURCHASES_SCHEMA.fields])


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines from header CSV with inferred types."""
    return typed_purchases(read_csv(spark, path, header=True, infer_schema=True,
                                    timestamp_format="yyyy-MM-dd HH:mm:ss[.SSSSSS]"))


# ---------------------------------------------------------------- per-customer reports

def order_statistics(purchases: DataFrame) -> DataFrame:
    """Per customer: total quantity, total revenue and average revenue."""
    return purchases.groupBy(*CUSTOMER).agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        exact_sum(F.col("revenue")).alias("total_revenue"),
        exact_avg(F.col("revenue")).alias("avg_revenue"),
    )


# The same report in SQL text over a named view; it must give the same rows.
ORDER_STATISTICS_SPARK_SQL = """
SELECT firstName, lastName, state,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) / COUNT(revenue) AS avg_revenue
FROM {view}
GROUP BY firstName, lastName, state
"""


def order_statistics_sql(spark: SparkSession, purchases: DataFrame, view: str = "order_lines") -> DataFrame:
    """``order_statistics`` through SQL text over a temporary view."""
    purchases.createOrReplaceTempView(view)
    return spark.sql(ORDER_STATISTICS_SPARK_SQL.format(view=view))


def order_statistics_job(spark: SparkSession, csv_path: str, via_sql: bool = False) -> DataFrame:
    """Read order lines from header CSV with inferred types and report per customer,
    through the DataFrame API or (``via_sql``) SQL text over a named view."""
    lines = read_purchases_csv(spark, csv_path)
    return order_statistics_sql(spark, lines) if via_sql else order_statistics(lines)


def loyalty_points(purchases: DataFrame) -> DataFrame:
    """Per customer: total quantity and points, one per unit and at most 3 per line."""
    return purchases.groupBy(*CUSTOMER).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        capped_points_sum("quantity").cast("long").alias("point"),
    )


def points_floor_aggregate(purchases: DataFrame) -> DataFrame:
    """Per customer: the sum of each line's quantity raised to at least 3 points."""
    return purchases.groupBy(*CUSTOMER).agg(floor_points_sum("quantity").cast("long").alias("point"))


def top_customers_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total revenue (customers with none left out)."""
    totals = purchases.groupBy(*CUSTOMER).agg(exact_sum(F.col("revenue")).alias("total_revenue"))
    totals = totals.where(F.col("total_revenue").isNotNull())
    order = [F.col("total_revenue").desc()] + [F.col(c).asc_nulls_first() for c in CUSTOMER]
    return top_ranked(totals, order, k).select(F.col("rank").cast("int"), *CUSTOMER, "total_revenue")


def purchases_state_totals(purchases: DataFrame) -> DataFrame:
    """Per normalised state code: customers, lines, units and revenue."""
    return (
        purchases.withColumn("state_code", F.upper(strip("state")))
        .groupBy("state_code")
        .agg(
            distinct_count("firstName", "lastName").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("quantity"),
            exact_sum(F.col("revenue")).alias("revenue"),
        )
    )


def approx_revenue_quantiles_per_state(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per state as stored.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates map-side
    and never gathers a group's values in one place.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (
        purchases.groupBy("state").agg(q.alias("q"))
        .where(F.col("q").isNotNull())
        .select("state", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def customer_names(purchases: DataFrame) -> DataFrame:
    """Order lines with a display name 'last, first' (null when either part is null)."""
    return purchases.select("order_id", "firstName", "lastName", "state",
                            F.concat("lastName", F.lit(", "), "firstName").alias("name"))


def customer_names_to_table(spark: SparkSession, csv_path: str, target: str, *,
                            jdbc_url: str | None = None, properties: dict | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Read order lines as header CSV, add names, and replace the target table.

    With ``jdbc_url`` the target is a database table, replaced through JDBC; otherwise it
    is a stored table at the path ``target``. Returns the rows now in the target.
    """
    from quarry.sources import jdbc
    from quarry.sources.tables import overwrite_table, read_stored_table

    raw = read_csv(spark, csv_path, header=True)
    named = customer_names(raw.select(F.col("order_id").cast("long").alias("order_id"),
                                      "firstName", "lastName", "state"))
    if jdbc_url:
        jdbc.overwrite(named, jdbc_url, target, properties or {})
        return jdbc.read_table(spark, jdbc_url, target, properties or {})
    overwrite_table(named, target, fmt=fmt)
    return read_stored_table(spark, target, fmt=fmt)


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month (UTC), how many order again in each later month.

    A customer's rows shrink to a set of months before the shuffle, so a customer with very many orders costs
    no more than any other.
    """
    active = purchases.where(F.col("ordered_at").isNotNull()).groupBy(*CUSTOMER).agg(
        F.collect_set(F.trunc(utc_date(F.col("ordered_at")), "month")).alias("months"))
    seen = active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = seen.groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def orc_roundtrip(spark: SparkSession, purchases: DataFrame, path: str) -> DataFrame:
    """Write order lines as ORC files to ``path`` and read them back."""
    write_orc(purchases, path)
    return read_orc(spark, path)


def monthly_sales_report(purchases: DataFrame) -> DataFrame:
    """Customers, order lines, units and revenue per state and UTC month, with subtotals per state, per month and in total.

    ``level`` names what a row covers, so that a subtotal and the group without a state stay apart. Rows that repeat an
    ``order_id`` count once. All levels come from one pass.
    """
    lines = purchases.dropDuplicates(["order_id"]).select(
        F.upper(strip("state")).alias("state_code"), F.trunc(utc_date(F.col("ordered_at")), "month").alias("month"),
        F.struct("firstName", "lastName").alias("customer"), "quantity", "revenue")
    level = F.element_at(F.array(*map(F.lit, ["state_month", "state", "month", "total"])), F.grouping_id().cast("int") + 1)
    return lines.cube("state_code", "month").agg(
        level.alias("level"), F.count_distinct("customer").alias("customers"), F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"), exact_sum(F.col("revenue")).alias("revenue")).select(
        "level", "state_code", "month", "customers", "lines", "units", "revenue")


# ---------------------------------------------------------------- queries over a table folder

def monthly_sales_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_sales_report(read_table(spark, tables_dir, "purchases"))



def order_statistics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_statistics(read_table(spark, tables_dir, "purchases"))


def loyalty_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_points(read_table(spark, tables_dir, "purchases"))


def points_floor_aggregate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_floor_aggregate(read_table(spark, tables_dir, "purchases"))


def top_customers_by_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_revenue(read_table(spark, tables_dir, "purchases"))


def purchases_state_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases_state_totals(read_table(spark, tables_dir, "purchases"))


def approx_revenue_quantiles_per_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_revenue_quantiles_per_state(read_table(spark, tables_dir, "purchases"))


def customer_retention_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "purchases"))


def repartition_profile_query(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    _, report = repartition_profile(read_table(spark, tables_dir, "purchases"), partitions)
    return report


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_STATISTICS_SQL = """
SELECT firstName, lastName, state,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) / COUNT(revenue) AS avg_revenue
FROM purchases GROUP BY firstName, lastName, state
"""

LOYALTY_POINTS_SQL = """
SELECT firstName, lastName, state,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(CASE WHEN quantity > 3 THEN 3 ELSE quantity END) AS BIGINT) AS point
FROM purchases GROUP BY firstName, lastName, state
"""

POINTS_FLOOR_AGGREGATE_SQL = """
SELECT firstName, lastName, state,
       CAST(SUM(greatest(coalesce(quantity, 3), 3)) AS BIGINT) AS point
FROM purchases GROUP BY firstName, lastName, state
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH t AS (
  SELECT firstName, lastName, state,
         CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
  FROM purchases GROUP BY firstName, lastName, state)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, firstName ASC NULLS FIRST,
            lastName ASC NULLS FIRST, state ASC NULLS FIRST) AS INTEGER) AS rank,
       firstName, lastName, state, total_revenue
FROM t WHERE total_revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""

PURCHASES_STATE_TOTALS_SQL = """
SELECT upper(trim(state)) AS state_code,
       CAST(COUNT(DISTINCT {'f': firstName, 'l': lastName}) AS BIGINT) AS customers,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM purchases GROUP BY upper(trim(state))
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT firstName, lastName, state, date_trunc('month', timezone('UTC', ordered_at)) AS month FROM purchases),
cohorts AS (SELECT month, MIN(month) OVER (PARTITION BY firstName, lastName, state) AS cohort FROM months),
counts AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, COUNT(*) AS active
  FROM cohorts GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort, months_since, active AS customers, cohort_size,
       active / cohort_size AS retention
FROM counts JOIN (SELECT cohort, active AS cohort_size FROM counts WHERE months_since = 0) USING (cohort)
"""

REPARTITION_PROFILE_SQL = """
SELECT CAST(4 AS INTEGER) AS partitions, CAST(COUNT(*) AS BIGINT) AS total FROM purchases
"""


def orc_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write purchases as ORC to a fresh folder under the shared folder, read back."""
    from quarry.session import fresh_path

    return orc_roundtrip(spark, read_table(spark, tables_dir, "purchases"), fresh_path(spark, "orc"))


ORC_ROUNDTRIP_SQL = "SELECT * FROM purchases"

MONTHLY_SALES_REPORT_SQL = r"""
WITH p AS (
  SELECT upper(trim(any_value(state), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS state_code,
         CAST(date_trunc('month', any_value(ordered_at)) AS DATE) AS month, {'f': any_value(firstName), 'l': any_value(lastName)} AS customer,
         any_value(quantity) AS quantity, any_value(CAST(revenue AS DECIMAL(38, 10))) AS revenue
  FROM purchases GROUP BY order_id)
SELECT ['state_month', 'state', 'month', 'total'][grouping(state_code, month) + 1] AS level, state_code, month,
       COUNT(DISTINCT customer) AS customers, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM p GROUP BY CUBE (state_code, month)
"""
