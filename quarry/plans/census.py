"""County census estimates, the zip-to-county crosswalk and higher-education campuses.

The census and the crosswalk are reference tables that do not grow with the feeds, so Spark
broadcasts them by their size; the campus table is the side that scales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_part
from quarry.operators.graph import resolve_roots
from quarry.sources.files import read_csv
from quarry.sources.tables import read_table


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """The census export: CSV decoded as Windows-1252, with inferred types."""
    return read_csv(spark, path, header=True, infer_schema=True, encoding="cp1252")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, header=True, infer_schema=True)


def county_growth(census: DataFrame) -> DataFrame:
    """Per county: codes and names from the label and id, census gap and 2010-2017 growth."""
    gid = F.col("GEO_id2").cast("long")
    label = F.col("GEO_display_label")
    out = census.select(
        ((gid - gid % 1000) / 1000).cast("int").alias("stateId"),
        (gid % 1000).cast("int").alias("countyId"),
        split_part(label, ", ", 1).alias("state"),
        split_part(label, ", ", 0).alias("county"),
        (F.col("respop72010").cast("long") - F.col("rescen42010").cast("long")).alias("diff"),
        (F.col("respop72017").cast("long") - F.col("respop72010").cast("long")).alias("growth"),
    )
    return out.orderBy(F.col("growth").desc_nulls_first(), "stateId", "countyId")


def address_zip(address: Column) -> Column:
    """The zip code at the end of an address: last word, cut at '-', as int when digits."""
    last = F.element_at(F.split(address, " "), -1)
    code = F.substring_index(last, "-", 1)
    return F.when(code.rlike("^[0-9]+$"), code.try_cast("int"))


def institution_counties(campuses: DataFrame, zip_counties: DataFrame) -> DataFrame:
    """Institutions paired with every crosswalk row of their address zip."""
    inst = campuses.where(F.col("LocationType") == "Institution").select(
        "DapipId", "LocationName", address_zip(F.col("Address")).alias("zip"))
    crosswalk = zip_counties.select(F.col("zip").cast("int").alias("zip"),
                                                    F.col("county").cast("long").alias("county"))
    return inst.join(crosswalk, "zip")


def _census_lookup(census: DataFrame) -> DataFrame:
    return census.select(F.col("GEO_id2").cast("long").alias("county"),
                                         F.col("GEO_display_label").alias("county_label"),
                                         F.col("respop72017").cast("long").alias("pop2017"))


def institutions_by_county(campuses: DataFrame, zip_counties: DataFrame, census: DataFrame) -> DataFrame:
    """Each institution placed in its counties by zip code, with the 2017 population."""
    paired = institution_counties(campuses, zip_counties).join(_census_lookup(census), "county", "left")
    return paired.select(F.col("LocationName").alias("location"), "zip",
                         F.col("county_label").alias("county"), "pop2017").distinct()


def institutions_per_county_counts(campuses: DataFrame, zip_counties: DataFrame, census: DataFrame) -> DataFrame:
    """Per county reached: distinct institutions, population and institutions per 100k."""
    per_county = institution_counties(campuses, zip_counties).groupBy("county").agg(
        F.count_distinct("DapipId").alias("institutions"))
    joined = per_county.join(_census_lookup(census), "county", "left")
    return joined.select(
        F.col("county").alias("countyId"), F.col("county_label").alias("county"), "institutions", "pop2017",
        (F.try_divide(F.col("institutions"), F.col("pop2017")) * F.lit(100000)).alias("per_100k"))


def institutions_job(spark: SparkSession, campuses_csv: str, zip_csv: str, census_csv: str) -> DataFrame:
    """Read campuses and crosswalk as inferred header CSV and the census as Windows-1252."""
    return institutions_by_county(read_inferred_csv(spark, campuses_csv), read_inferred_csv(spark, zip_csv),
                                  read_census_csv(spark, census_csv))


def zip_crosswalk_conflicts(zip_counties: DataFrame) -> DataFrame:
    """Zips assigned to two or more counties, with those counties and their ratio total."""
    per_zip = zip_counties.groupBy("zip").agg(
        F.array_sort(F.collect_set(F.col("county").cast("long"))).alias("counties"),
        F.sum("tot_ratio").alias("tot_ratio_sum"))
    return per_zip.where(F.size("counties") >= 2).select(
        "zip", "counties", F.size("counties").cast("int").alias("n"), "tot_ratio_sum")


def campus_root_institution(campuses: DataFrame) -> DataFrame:
    """Every campus location resolved to the top institution of its parent chain."""
    return resolve_roots(campuses, "DapipId", "ParentDapipId")


# ---------------------------------------------------------------- queries over a table folder

def county_growth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_growth(read_table(spark, tables_dir, "county_estimates"))


def institutions_by_county_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return institutions_by_county(read_table(spark, tables_dir, "campuses"),
                                  read_table(spark, tables_dir, "zip_counties"),
                                  read_table(spark, tables_dir, "county_estimates"))


def institutions_per_county_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return institutions_per_county_counts(read_table(spark, tables_dir, "campuses"),
                                          read_table(spark, tables_dir, "zip_counties"),
                                          read_table(spark, tables_dir, "county_estimates"))


def zip_crosswalk_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zip_crosswalk_conflicts(read_table(spark, tables_dir, "zip_counties"))


def campus_root_institution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campus_root_institution(read_table(spark, tables_dir, "campuses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNTY_GROWTH_SQL = """
SELECT CAST(GEO_id2 // 1000 AS INTEGER) AS stateId, CAST(GEO_id2 % 1000 AS INTEGER) AS countyId,
       CASE WHEN len(string_split(GEO_display_label, ', ')) >= 2 THEN string_split(GEO_display_label, ', ')[2] END AS state,
       string_split(GEO_display_label, ', ')[1] AS county,
       CAST(respop72010 - rescen42010 AS BIGINT) AS diff, CAST(respop72017 - respop72010 AS BIGINT) AS growth
FROM county_estimates ORDER BY growth DESC NULLS FIRST, stateId, countyId
"""

_INST = """
  SELECT DapipId, LocationName,
         CASE WHEN regexp_matches(split_part(string_split(Address, ' ')[-1], '-', 1), '^[0-9]+$')
              THEN TRY_CAST(split_part(string_split(Address, ' ')[-1], '-', 1) AS INTEGER) END AS zip
  FROM campuses WHERE LocationType = 'Institution'"""

INSTITUTIONS_BY_COUNTY_SQL = f"""
SELECT DISTINCT i.LocationName AS location, i.zip, c.GEO_display_label AS county, CAST(c.respop72017 AS BIGINT) AS pop2017
FROM ({_INST}) i JOIN zip_counties z ON i.zip = z.zip
LEFT JOIN county_estimates c ON c.GEO_id2 = z.county
"""

INSTITUTIONS_PER_COUNTY_COUNTS_SQL = f"""
SELECT z.county AS countyId, c.GEO_display_label AS county, CAST(COUNT(DISTINCT i.DapipId) AS BIGINT) AS institutions,
       CAST(c.respop72017 AS BIGINT) AS pop2017,
       CASE WHEN c.respop72017 <> 0 THEN COUNT(DISTINCT i.DapipId) / c.respop72017 * 100000 END AS per_100k
FROM ({_INST}) i JOIN zip_counties z ON i.zip = z.zip
LEFT JOIN county_estimates c ON c.GEO_id2 = z.county
GROUP BY z.county, c.GEO_display_label, c.respop72017
"""

ZIP_CROSSWALK_CONFLICTS_SQL = """
SELECT zip, list_sort(list(DISTINCT county)) AS counties, CAST(COUNT(DISTINCT county) AS INTEGER) AS n,
       SUM(tot_ratio) AS tot_ratio_sum
FROM zip_counties GROUP BY zip HAVING COUNT(DISTINCT county) >= 2
"""

CAMPUS_ROOT_INSTITUTION_SQL = """
WITH RECURSIVE walk AS (
  SELECT DapipId AS start, ParentDapipId AS parent, 0 AS steps, [DapipId] AS seen,
         CASE WHEN ParentDapipId IS NULL OR ParentDapipId = DapipId THEN 'root' END AS status,
         CASE WHEN ParentDapipId IS NULL OR ParentDapipId = DapipId THEN DapipId END AS root_id
  FROM campuses
  UNION ALL
  SELECT w.start, c.ParentDapipId, w.steps + 1, list_append(w.seen, w.parent),
         CASE WHEN c.DapipId IS NULL THEN 'dangling'
              WHEN c.ParentDapipId IS NULL OR c.ParentDapipId = c.DapipId THEN 'resolved'
              WHEN list_contains(w.seen, w.parent) THEN 'cycle' END,
         CASE WHEN c.DapipId IS NOT NULL AND (c.ParentDapipId IS NULL OR c.ParentDapipId = c.DapipId)
              THEN c.DapipId END
  FROM walk w LEFT JOIN campuses c ON c.DapipId = w.parent
  WHERE w.status IS NULL)
SELECT start AS DapipId, root_id, CAST(steps AS INTEGER) AS depth, status FROM walk WHERE status IS NOT NULL
"""
