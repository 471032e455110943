"""Place populations by year: threshold rankings and the largest changes.

The rankings are top-k queries: each keeps only ``k`` rows per partition before the
final merge, so no global sort of the table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_ranked, union_all

# The two threshold rankings, in SQL text over a view shared across sessions.
THRESHOLD_RANKING_SPARK_SQL = """
SELECT ranking, CAST(row_number() OVER (PARTITION BY ranking ORDER BY yr1980, geo NULLS FIRST, c_custkey) AS INT) AS rank,
       geo, yr1980
FROM (
  (SELECT 'below' AS ranking, geo, yr1980, c_custkey FROM global_temp.{view}
   WHERE yr1980 < {threshold} ORDER BY yr1980, geo NULLS FIRST, c_custkey LIMIT {k})
  UNION ALL
  (SELECT 'at_least' AS ranking, geo, yr1980, c_custkey FROM global_temp.{view}
   WHERE yr1980 >= {threshold} ORDER BY yr1980, geo NULLS FIRST, c_custkey LIMIT {k}))
"""


def threshold_ranking(spark: SparkSession, population: DataFrame, view: str = "population",
                      threshold: float = 1.0, k: int = 5) -> DataFrame:
    """The ``k`` smallest places below ``threshold`` and the ``k`` smallest at or above it.

    The population is shared as a global temporary view and queried from a second
    session, as another application in the same cluster would.
    """
    population.createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql(THRESHOLD_RANKING_SPARK_SQL.format(view=view, threshold=threshold, k=k))


def population_change(population: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` largest declines (evolution <= 0) and ``k`` largest gains (> 999999).

    evolution = (yr2010 - yr1980) * 1000000 rounded half up (away from zero), computed on
    exact decimals so that a value that is exactly on a half is not pushed either way by
    floating-point error.
    """
    def exact(c: str):
        return F.col(c).cast("decimal(20,10)")

    evo = F.round((exact("yr2010") - exact("yr1980")) * F.lit(1_000_000).cast("decimal(7,0)"), 0).cast("long")
    scored = population.where(F.col("geo").isNotNull()).withColumn("evolution", evo)
    decline = top_ranked(scored.where(F.col("evolution") <= 0),
                         [F.col("evolution").asc(), F.col("geo").asc(), F.col("c_custkey").asc()], k, "decline")
    growth = top_ranked(scored.where(F.col("evolution") > 999_999),
                        [F.col("evolution").desc(), F.col("geo").asc(), F.col("c_custkey").asc()], k, "growth")
    cols = ["ranking", F.col("rank").cast("int").alias("rank"), "geo", "yr1980", "yr2010", "evolution"]
    return union_all([decline.select(*cols), growth.select(*cols)])
