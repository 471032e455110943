"""Municipal statistics rolled up per state, and rankings over that summary.

The per-state summary is one native aggregate; the reports that follow are small top-k
queries over it. ``state_reports`` materialises the summary once in the chosen reuse
mode (none, cache, eager or lazy checkpoint) so the reports do not rescan the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import truncated_rate
from quarry.functions.text import parse_decimal_comma, parse_grouped_number
from quarry.operators.reuse import materialize
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated municipal export, with inferred types."""
    return read_csv(spark, path, header=True, infer_schema=True, sep=";")


def state_summary(cities: DataFrame) -> DataFrame:
    """One row per state: its capital, fourteen totals and GDP per capita."""
    def total(c: Column | str) -> Column:
        return F.sum(F.col(c) if isinstance(c, str) else c).cast("long")

    capital_rank = F.struct(F.col("CAPITAL").isNull(), -F.col("CAPITAL"), F.col("CITY"))
    summary = cities.groupBy("STATE").agg(
        F.min_by("CITY", capital_rank).alias("capital"),
        total("IBGE_RES_POP_BRAS").alias("pop_brazil"),
        total("IBGE_RES_POP_ESTR").alias("pop_foreign"),
        total("POP_GDP").alias("pop_2016"),
        F.sum(parse_decimal_comma(F.col("GDP"))).cast("double").alias("gdp_2016"),
        total("POST_OFFICES").alias("post_offices_ct"),
        total(F.coalesce(F.col("WAL_MART"), F.lit(0))).alias("wal_mart_ct"),
        total(F.coalesce(F.col("MAC"), F.lit(0))).alias("mc_donalds_ct"),
        total("Cars").alias("cars_ct"),
        total("Motorcycles").alias("moto_ct"),
        F.sum(parse_grouped_number(F.col("AREA"))).cast("double").alias("area"),
        (F.sum("IBGE_PLANTED_AREA") / F.lit(100)).cast("double").alias("agr_area"),
        total("IBGE_CROP_PRODUCTION").alias("agr_prod"),
        total("HOTELS").alias("hotels_ct"),
        total("BEDS").alias("beds_ct"),
    )
    return summary.withColumn("gdp_capita", F.try_divide(F.col("gdp_2016"), F.col("pop_2016")) * F.lit(1000))


def _rankings(summary: DataFrame, values: dict[str, tuple[Column, int]], *extra: Column) -> DataFrame:
    """The top states of several rankings, each (value, length), from one pass over the summary.

    Every state becomes one row per ranking; ties go by state, null values last.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("ranking"), value.cast("double").alias("value"), F.lit(k).alias("k"))
                        for name, (value, k) in values.items()])
    rows = summary.select("STATE", F.explode(entries).alias("of"), *extra).select("of.*", "STATE", *[
        c for c in summary.select(*extra).columns])
    order = Window.partitionBy("ranking").orderBy(F.col("value").desc_nulls_last(), "STATE")
    return rows.withColumn("rank", F.row_number().over(order)).where("rank <= k").select(
        "ranking", "rank", "STATE", "value", *summary.select(*extra).columns)


def state_size_rankings(summary: DataFrame) -> DataFrame:
    """Top 30 by population, top 30 by area (2 decimals), top 5 by whole GDP per capita."""
    return _rankings(summary, {"population": (F.col("pop_2016"), 30), "area": (F.round("area", 2), 30),
                               "gdp_capita": (F.col("gdp_capita").try_cast("long"), 5)})


def state_per_capita_rates(summary: DataFrame) -> DataFrame:
    """Top 5 states per rate: outlets and post offices per million, vehicles per thousand."""
    pop = F.col("pop_2016")
    return _rankings(summary, {
        "mcd_1m_inh": (truncated_rate(F.col("mc_donalds_ct"), pop, 100_000_000, 100), 5),
        "walmart_1m_inh": (truncated_rate(F.col("wal_mart_ct"), pop, 100_000_000, 100), 5),
        "post_office_1m_inh": (truncated_rate(F.col("post_offices_ct"), pop, 100_000_000, 100), 5),
        "veh_1k_inh": (truncated_rate(F.col("cars_ct") + F.col("moto_ct"), pop, 100_000, 100), 5)})


def state_per_area_rates(summary: DataFrame) -> DataFrame:
    """Top 5 states by post offices per 100,000 km2 and by planted share, with whole area."""
    area = F.col("area")
    return _rankings(summary, {
        "post_office_100k_km2": (truncated_rate(F.col("post_offices_ct"), area, 10_000_000, 100), 5),
        "agr_area_pct": (truncated_rate(F.col("agr_area"), area, 1000, 10), 5)}, area.try_cast("long").alias("area_km2"))


def state_reports(cities: DataFrame, mode: str = "none") -> dict[str, DataFrame]:
    """The summary, materialised in ``mode``, and the three reports built on it.

    With ``cache`` the caller should ``unpersist`` the summary after the reports ran.
    """
    summary = materialize(state_summary(cities), mode)
    return {
        "state_summary": summary,
        "state_size_rankings": state_size_rankings(summary),
        "state_per_capita_rates": state_per_capita_rates(summary),
        "state_per_area_rates": state_per_area_rates(summary),
    }


# ---------------------------------------------------------------- queries over a table folder

def state_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_summary(read_table(spark, tables_dir, "cities"))


def state_size_rankings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_size_rankings(state_summary_query(spark, tables_dir))


def state_per_capita_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_per_capita_rates(state_summary_query(spark, tables_dir))


def state_per_area_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_per_area_rates(state_summary_query(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEC = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
_GDP = f"CASE WHEN regexp_matches(trim(replace(GDP, ',', '.')), {_DEC}) THEN TRY_CAST(trim(replace(GDP, ',', '.')) AS DECIMAL(38,10)) END"
_AREA = f"CASE WHEN regexp_matches(trim(replace(AREA, ',', '')), {_DEC}) THEN TRY_CAST(trim(replace(AREA, ',', '')) AS DECIMAL(38,10)) END"

STATE_SUMMARY_SQL = f"""
SELECT STATE,
       arg_min(CITY, (CAPITAL IS NULL, -CAPITAL, CITY)) AS capital,
       CAST(SUM(IBGE_RES_POP_BRAS) AS BIGINT) AS pop_brazil,
       CAST(SUM(IBGE_RES_POP_ESTR) AS BIGINT) AS pop_foreign,
       CAST(SUM(POP_GDP) AS BIGINT) AS pop_2016,
       CAST(SUM({_GDP}) AS DOUBLE) AS gdp_2016,
       CAST(SUM(POST_OFFICES) AS BIGINT) AS post_offices_ct,
       CAST(SUM(coalesce(WAL_MART, 0)) AS BIGINT) AS wal_mart_ct,
       CAST(SUM(coalesce(MAC, 0)) AS BIGINT) AS mc_donalds_ct,
       CAST(SUM(Cars) AS BIGINT) AS cars_ct,
       CAST(SUM(Motorcycles) AS BIGINT) AS moto_ct,
       CAST(SUM({_AREA}) AS DOUBLE) AS area,
       CAST(SUM(IBGE_PLANTED_AREA) / 100 AS DOUBLE) AS agr_area,
       CAST(SUM(IBGE_CROP_PRODUCTION) AS BIGINT) AS agr_prod,
       CAST(SUM(HOTELS) AS BIGINT) AS hotels_ct,
       CAST(SUM(BEDS) AS BIGINT) AS beds_ct,
       CASE WHEN SUM(POP_GDP) <> 0 THEN CAST(SUM({_GDP}) AS DOUBLE) / SUM(POP_GDP) * 1000 END AS gdp_capita
FROM cities GROUP BY STATE
"""


def _rank_sql(label: str, value: str, k: int, extra: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT '{label}' AS ranking,
         CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, STATE ASC) AS INTEGER) AS rank,
         STATE, v AS value{extra}
  FROM (SELECT STATE, CAST({value} AS DOUBLE) AS v, area FROM s)) WHERE rank <= {k}"""


STATE_SIZE_RANKINGS_SQL = f"""
WITH s AS ({STATE_SUMMARY_SQL})
{_rank_sql('population', 'pop_2016', 30)}
UNION ALL {_rank_sql('area', 'round(area, 2)', 30)}
UNION ALL {_rank_sql('gdp_capita', 'trunc(gdp_capita)', 5)}
"""


def _rate(num: str, den: str, scale: int, div: int) -> str:
    return f"CASE WHEN {den} <> 0 THEN trunc(CAST({num} AS DOUBLE) / {den} * {scale}) / {div} END"


STATE_PER_CAPITA_RATES_SQL = f"""
WITH s AS ({STATE_SUMMARY_SQL})
{_rank_sql('mcd_1m_inh', _rate('mc_donalds_ct', 'pop_2016', 100000000, 100), 5)}
UNION ALL {_rank_sql('walmart_1m_inh', _rate('wal_mart_ct', 'pop_2016', 100000000, 100), 5)}
UNION ALL {_rank_sql('post_office_1m_inh', _rate('post_offices_ct', 'pop_2016', 100000000, 100), 5)}
UNION ALL {_rank_sql('veh_1k_inh', _rate('cars_ct + moto_ct', 'pop_2016', 100000, 100), 5)}
"""

STATE_PER_AREA_RATES_SQL = f"""
WITH s AS ({STATE_SUMMARY_SQL})
{_rank_sql('post_office_100k_km2', _rate('post_offices_ct', 'area', 10000000, 100), 5, ', CAST(trunc(area) AS BIGINT) AS area_km2')}
UNION ALL {_rank_sql('agr_area_pct', _rate('agr_area', 'area', 1000, 10), 5, ', CAST(trunc(area) AS BIGINT) AS area_km2')}
"""
