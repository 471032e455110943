"""Food establishments from two sources, harmonised into one common layout.

The flat export (all text, header CSV) and the nested feed (JSON) are each mapped onto
the same 15-column layout by one declarative ``select`` and unioned by name. Inspections
are attached as nested documents or summarised per establishment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.arrays import zip_with_default
from quarry.functions.text import parse_date, parse_decimal, parse_int, split_part, strip
from quarry.operators.columns import conform, to_layout
from quarry.operators.nested import flatten_nested, nested_join
from quarry.sources.files import read_csv, read_json, read_xml
from quarry.sources.tables import read_table

EXPORT_COLUMNS = ["OBJECTID", "HSISID", "NAME", "ADDRESS1", "ADDRESS2", "CITY", "STATE", "POSTALCODE",
                  "PHONENUMBER", "RESTAURANTOPENDATE", "FACILITYTYPE", "PERMITID", "X", "Y", "GEOCODESTATUS"]
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
INSPECTION_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                                  for c in ["business_id", "score", "date", "type", "description"]])

# The common establishment layout both sources are mapped onto.
COMMON_LAYOUT = T.StructType([
    T.StructField("datasetId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address1", T.StringType()),
    T.StructField("address2", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("tel", T.StringType()),
    T.StructField("dateStart", T.DateType()),
    T.StructField("dateEnd", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("geoX", T.DoubleType()),
    T.StructField("geoY", T.DoubleType()),
    T.StructField("county", T.StringType()),
    T.StructField("id", T.StringType()),
])

_GEO = T.StructType([T.StructField("type", T.StringType()),
                     T.StructField("coordinates", T.ArrayType(T.DoubleType()))])
FEED_SCHEMA = T.StructType([
    T.StructField("recordid", T.StringType()),
    T.StructField("fields", T.StructType(
        [T.StructField(c, T.StringType()) for c in
         ["id", "premise_name", "premise_address1", "premise_address2", "premise_city", "premise_state",
          "premise_zip", "premise_phone", "opening_date", "closing_date", "type_description"]]
        + [T.StructField("geolocation", T.ArrayType(T.DoubleType()))])),
    T.StructField("geometry", _GEO),
    T.StructField("record_timestamp", T.StringType()),
])


def _dataset_key(state: str, county: str, dataset_id: str):
    return F.concat(F.col(state), F.lit("_"), F.col(county), F.lit("_"), F.col(dataset_id))


def normalize_exports(exports: DataFrame, county: str = "Wake") -> DataFrame:
    """Map the flat export onto the common layout."""
    mapped = to_layout(exports, COMMON_LAYOUT, {
        "datasetId": "HSISID", "name": "NAME", "address1": "ADDRESS1", "address2": "ADDRESS2",
        "city": "CITY", "state": "STATE", "zip": "POSTALCODE", "tel": "PHONENUMBER",
        "dateStart": parse_date(F.col("RESTAURANTOPENDATE"), "yyyy-MM-dd", prefix=10),
        "dateEnd": None, "type": "FACILITYTYPE",
        "geoX": parse_decimal(F.col("X")), "geoY": parse_decimal(F.col("Y")),
        "county": F.lit(county), "id": None,
    })
    return mapped.withColumn("id", _dataset_key("state", "county", "datasetId"))


def normalize_feed(feed: DataFrame, county: str = "Durham") -> DataFrame:
    """Map the nested feed onto the common layout."""
    f = F.col("fields")
    mapped = to_layout(feed, COMMON_LAYOUT, {
        "datasetId": f.getField("id"), "name": f.getField("premise_name"),
        "address1": f.getField("premise_address1"), "address2": f.getField("premise_address2"),
        "city": f.getField("premise_city"), "state": f.getField("premise_state"),
        "zip": f.getField("premise_zip"), "tel": f.getField("premise_phone"),
        "dateStart": parse_date(f.getField("opening_date"), "yyyy-MM-dd"),
        "dateEnd": parse_date(f.getField("closing_date"), "yyyy-MM-dd"),
        "type": split_part(f.getField("type_description"), " - ", 1),
        "geoX": F.get(f.getField("geolocation"), 0), "geoY": F.get(f.getField("geolocation"), 1),
        "county": F.lit(county), "id": None,
    })
    return mapped.withColumn("id", _dataset_key("state", "county", "datasetId"))


def harmonize(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """Every normalised row of both sources, matched by column name; nothing deduplicated."""
    return normalize_exports(exports).unionByName(normalize_feed(feed))


def read_exports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The flat export as header CSV, every column text."""
    return read_csv(spark, path, header=True)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """The feed as JSON lines with an inferred nested schema."""
    return read_json(spark, path, timestamp_format=None)


def harmonize_job(spark: SparkSession, exports_csv: str, feed_json: str) -> tuple[DataFrame, int]:
    """Read both sources in their own formats, harmonise, and report the row count."""
    out = harmonize(read_exports_csv(spark, exports_csv), read_feed_json(spark, feed_json))
    return out, out.count()


def restaurants_per_city(harmonized: DataFrame) -> DataFrame:
    """Rows and distinct establishments per county and normalised city name."""
    return (harmonized.withColumn("city_key", F.upper(strip("city")))
            .groupBy("county", "city_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("datasetId").alias("establishments")))


def conform_exports(exports: DataFrame) -> DataFrame:
    """Typed records from the all-text export; text that does not convert becomes null."""
    return conform(exports, {
        "OBJECTID": parse_int(F.col("OBJECTID"), "long"),
        "PERMITID": parse_int(F.col("PERMITID"), "long"),
        "X": parse_decimal(F.col("X")),
        "Y": parse_decimal(F.col("Y")),
        "RESTAURANTOPENDATE": parse_date(F.col("RESTAURANTOPENDATE"), "yyyy-MM-dd", prefix=10),
    })


def fact_sheets(exports: DataFrame, inspections: DataFrame) -> DataFrame:
    """One document per establishment row, holding all of its inspections."""
    return nested_join(exports, inspections, "HSISID", "business_id", "inspections", how="inner")


def fact_sheets_job(spark: SparkSession, exports_csv: str, inspections_csv: str) -> DataFrame:
    return fact_sheets(read_exports_csv(spark, exports_csv),
                       read_csv(spark, inspections_csv, header=True))


def inspection_summary(exports: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per establishment: inspections, mean numeric score and latest inspection date.

    Inspections are aggregated per business first (map-side combined), then joined to
    one row per establishment, so busy establishments do not widen the join.
    """
    places = exports.groupBy("HSISID").agg(
        F.max_by("NAME", parse_int(F.col("OBJECTID"), "long")).alias("name"))
    per_business = inspections.where(F.col("business_id").isNotNull()).groupBy(
        F.col("business_id").alias("HSISID")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.avg(parse_decimal(F.col("score"))).alias("avg_score"),
        F.max(parse_date(F.col("date"), "yyyyMMdd")).alias("last_inspection"))
    joined = places.join(per_business, "HSISID", "left")
    return joined.select("HSISID", "name", F.coalesce("inspections", F.lit(0)).cast("long").alias("inspections"),
                         "avg_score", "last_inspection")


def coordinate_pair_sums(feed: DataFrame) -> DataFrame:
    """Item-by-item sums of the two coordinate arrays, -1 where an item is missing."""
    return feed.select("recordid", zip_with_default(F.col("fields.geolocation"),
                                                    F.col("geometry.coordinates")).alias("sums"))


def flatten_feed(feed: DataFrame) -> DataFrame:
    """The feed flattened completely: parent_child columns, one row per array item."""
    return flatten_nested(feed)


def read_exports_xml(spark: SparkSession, path: str, row_tag: str = "row") -> DataFrame:
    """Establishment records from an XML export, every column declared as text."""
    return read_xml(spark, path, row_tag=row_tag, schema=EXPORT_SCHEMA)


EARTH_RADIUS = 6_371_000.0
#: Grid cells to a degree, in both directions.
CELLS = 100


def nearest_establishment(feed: DataFrame, exports: DataFrame, metres: float = 1000.0) -> DataFrame:
    """For each feed record the nearest export row at most ``metres`` away by great circle; ties go to the smallest id.

    Both sides are laid on a grid. A record looks into the cells that its circle touches, across the 180th meridian and the poles
    too, so only neighbours are compared. Rows without a usable position are left out.
    """
    lat, lng = F.get("fields.geolocation", 0), F.get("fields.geolocation", 1)
    here = feed.dropDuplicates(["recordid"]).select("recordid", lat.alias("lat"), lng.alias("lng")).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull())
    there = exports.select(parse_decimal("Y").alias("to_lat"), parse_decimal("X").alias("to_lng"), F.col("HSISID").alias("id")).where(
        F.col("to_lat").isNotNull() & F.col("to_lng").isNotNull()).groupBy("to_lat", "to_lng").agg(F.min("id").alias("id"))

    def cell(degrees: Column) -> Column:
        return F.floor(degrees * CELLS).cast("int")

    reach = metres / EARTH_RADIUS
    sine = F.lit(math.sin(reach)) / F.cos(F.radians("lat"))
    wide = F.when((F.abs("lat") + math.degrees(reach) < 90) & (sine < 1), F.degrees(F.asin(sine))).otherwise(F.lit(180.0)) + 1e-9
    high = math.degrees(reach) + 1e-9
    east = F.transform(F.sequence(cell(F.col("lng") - wide), cell(F.col("lng") + wide)), lambda c: F.pmod(c, F.lit(360 * CELLS)))
    looking = here.select("*", F.explode(F.sequence(cell(F.col("lat") - high), cell(F.col("lat") + high))).alias("north")).select(
        "recordid", "lat", "lng", "north", F.explode(F.array_distinct(east)).alias("east"))
    placed = there.select("*", cell(F.col("to_lat")).alias("north"), F.pmod(cell(F.col("to_lng")), F.lit(360 * CELLS)).alias("east"))
    half = F.pow(F.sin(F.radians(F.col("to_lat") - F.col("lat")) / 2), 2) + F.cos(F.radians("lat")) * F.cos(F.radians("to_lat")) * F.pow(
        F.sin(F.radians(F.col("to_lng") - F.col("lng")) / 2), 2)
    distance = 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    near = looking.join(placed, ["north", "east"]).withColumn("distance_m", distance).where(F.col("distance_m") <= metres)
    return near.groupBy("recordid").agg(F.min(F.struct("distance_m", "id")).alias("best")).select(
        "recordid", F.col("best.id").alias("nearest_id"), "best.distance_m")


# ---------------------------------------------------------------- queries over a table folder

def nearest_establishment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_establishment(read_table(spark, tables_dir, "restaurant_feed"), read_table(spark, tables_dir, "restaurant_exports"))


def normalize_restaurant_exports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_exports(read_table(spark, tables_dir, "restaurant_exports"))


def normalize_restaurant_feed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_feed(read_table(spark, tables_dir, "restaurant_feed"))


def restaurants_per_city_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurants_per_city(harmonize(read_table(spark, tables_dir, "restaurant_exports"),
                                          read_table(spark, tables_dir, "restaurant_feed")))


def conform_restaurant_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_exports(read_table(spark, tables_dir, "restaurant_exports"))


def restaurant_inspection_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inspection_summary(read_table(spark, tables_dir, "restaurant_exports"),
                              read_table(spark, tables_dir, "inspections"))


def coordinate_pair_sums_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coordinate_pair_sums(read_table(spark, tables_dir, "restaurant_feed"))


def flatten_restaurant_feed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_feed(read_table(spark, tables_dir, "restaurant_feed"))


def restaurant_fact_sheets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_sheets(read_table(spark, tables_dir, "restaurant_exports"),
                       read_table(spark, tables_dir, "inspections"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEC = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"

NORMALIZE_RESTAURANT_EXPORTS_SQL = f"""
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel,
       TRY_CAST(try_strptime(substr(RESTAURANTOPENDATE, 1, 10), '%Y-%m-%d') AS DATE) AS dateStart,
       CAST(NULL AS DATE) AS dateEnd, FACILITYTYPE AS type,
       CASE WHEN regexp_matches(trim(X), {_DEC}) THEN TRY_CAST(trim(X) AS DOUBLE) END AS geoX,
       CASE WHEN regexp_matches(trim(Y), {_DEC}) THEN TRY_CAST(trim(Y) AS DOUBLE) END AS geoY,
       'Wake' AS county, STATE || '_' || 'Wake' || '_' || HSISID AS id
FROM restaurant_exports
"""

NORMALIZE_RESTAURANT_FEED_SQL = """
SELECT fields.id AS datasetId, fields.premise_name AS name, fields.premise_address1 AS address1,
       fields.premise_address2 AS address2, fields.premise_city AS city, fields.premise_state AS state,
       fields.premise_zip AS zip, fields.premise_phone AS tel,
       TRY_CAST(try_strptime(fields.opening_date, '%Y-%m-%d') AS DATE) AS dateStart,
       TRY_CAST(try_strptime(fields.closing_date, '%Y-%m-%d') AS DATE) AS dateEnd,
       CASE WHEN len(string_split_regex(fields.type_description, ' - ')) >= 2
            THEN string_split_regex(fields.type_description, ' - ')[2] END AS type,
       fields.geolocation[1] AS geoX, fields.geolocation[2] AS geoY,
       'Durham' AS county, fields.premise_state || '_' || 'Durham' || '_' || fields.id AS id
FROM restaurant_feed
"""

HARMONIZE_RESTAURANTS_SQL = NORMALIZE_RESTAURANT_EXPORTS_SQL + " UNION ALL " + NORMALIZE_RESTAURANT_FEED_SQL

RESTAURANTS_PER_CITY_SQL = f"""
SELECT county, upper(trim(city)) AS city_key, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT datasetId) AS BIGINT) AS establishments
FROM ({HARMONIZE_RESTAURANTS_SQL}) GROUP BY county, upper(trim(city))
"""

CONFORM_RESTAURANT_RECORDS_SQL = f"""
SELECT CASE WHEN regexp_matches(trim(OBJECTID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(OBJECTID) AS BIGINT) END AS OBJECTID,
       HSISID, NAME, ADDRESS1, ADDRESS2, CITY, STATE, POSTALCODE, PHONENUMBER,
       TRY_CAST(try_strptime(substr(RESTAURANTOPENDATE, 1, 10), '%Y-%m-%d') AS DATE) AS RESTAURANTOPENDATE,
       FACILITYTYPE,
       CASE WHEN regexp_matches(trim(PERMITID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(PERMITID) AS BIGINT) END AS PERMITID,
       CASE WHEN regexp_matches(trim(X), {_DEC}) THEN TRY_CAST(trim(X) AS DOUBLE) END AS X,
       CASE WHEN regexp_matches(trim(Y), {_DEC}) THEN TRY_CAST(trim(Y) AS DOUBLE) END AS Y,
       GEOCODESTATUS
FROM restaurant_exports
"""

RESTAURANT_INSPECTION_SUMMARY_SQL = f"""
WITH places AS (
  SELECT HSISID, arg_max(NAME, TRY_CAST(trim(OBJECTID) AS BIGINT)) AS name FROM restaurant_exports GROUP BY HSISID),
ins AS (
  SELECT business_id, COUNT(*) AS n,
         AVG(CASE WHEN regexp_matches(trim(score), {_DEC}) THEN TRY_CAST(trim(score) AS DOUBLE) END) AS avg_score,
         MAX(TRY_CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS last_inspection
  FROM inspections GROUP BY business_id)
SELECT p.HSISID, p.name, CAST(coalesce(i.n, 0) AS BIGINT) AS inspections, i.avg_score, i.last_inspection
FROM places p LEFT JOIN ins i ON p.HSISID = i.business_id
"""

COORDINATE_PAIR_SUMS_SQL = """
SELECT recordid,
       CASE WHEN fields.geolocation IS NULL OR geometry.coordinates IS NULL THEN NULL
            ELSE list_transform(range(1, greatest(len(fields.geolocation), len(geometry.coordinates)) + 1),
                                lambda i: coalesce(fields.geolocation[i] + geometry.coordinates[i], -1)) END AS sums
FROM restaurant_feed
"""

FLATTEN_RESTAURANT_FEED_SQL = """
SELECT recordid, record_timestamp, fields.id AS fields_id, fields.premise_name AS fields_premise_name,
       fields.premise_address1 AS fields_premise_address1, fields.premise_address2 AS fields_premise_address2,
       fields.premise_city AS fields_premise_city, fields.premise_state AS fields_premise_state,
       fields.premise_zip AS fields_premise_zip, fields.premise_phone AS fields_premise_phone,
       fields.opening_date AS fields_opening_date, fields.closing_date AS fields_closing_date,
       fields.type_description AS fields_type_description, g.v AS fields_geolocation,
       geometry.type AS geometry_type, c.v AS geometry_coordinates
FROM restaurant_feed,
     LATERAL (SELECT unnest(fields.geolocation) AS v) g,
     LATERAL (SELECT unnest(geometry.coordinates) AS v) c
"""

XML_RESTAURANT_INGEST_SQL = "SELECT * FROM restaurant_exports"

RESTAURANT_FACT_SHEETS_SQL = """
SELECT e.*, i.inspections
FROM restaurant_exports e
JOIN (SELECT business_id,
             list({'business_id': business_id, 'score': score, 'date': date, 'type': type,
                   'description': description}
                  ORDER BY business_id NULLS FIRST, score NULLS FIRST, date NULLS FIRST, type NULLS FIRST,
                           description NULLS FIRST) AS inspections
      FROM inspections WHERE business_id IS NOT NULL GROUP BY business_id) i
  ON e.HSISID = i.business_id
"""

NEAREST_ESTABLISHMENT_SQL = """
WITH f AS (SELECT DISTINCT recordid, fields.geolocation[1] AS lat, fields.geolocation[2] AS lng FROM restaurant_feed),
e AS (SELECT HSISID, TRY_CAST(Y AS DOUBLE) AS lat, TRY_CAST(X AS DOUBLE) AS lng FROM restaurant_exports),
d AS (
  SELECT recordid, HSISID, 2 * 6371000 * asin(sqrt(pow(sin(radians(e.lat - f.lat) / 2), 2)
         + cos(radians(f.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lng - f.lng) / 2), 2))) AS m
  FROM f JOIN e ON abs(e.lat - f.lat) < 0.02)
SELECT recordid, arg_min(HSISID, {'m': m, 'id': HSISID}) AS nearest_id, MIN(m) AS distance_m FROM d WHERE m <= 1000 GROUP BY recordid
"""
