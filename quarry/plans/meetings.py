"""Public debate meetings announced by organisers: ingest, clean, store and report.

The feed repeats meetings when they are re-sent or edited (same ``id``, later
``updatedAt``), carries junk organiser zip codes, and has one organiser with a large
share of all rows. Reports therefore aggregate natively (map-side combine before the
shuffle), pick versions with ``max_by`` rather than window sorts, and never gather one
organiser's rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import epoch_seconds, epoch_to_text, utc_date
from quarry.functions.numbers import null_outside
from quarry.functions.text import contains_any, parse_int, strip
from quarry.operators.relational import top_ranked
from quarry.operators.versions import ORDER_COL, latest_per_key, with_table_order
from quarry.sources.files import TIMESTAMP_PATTERN, read_json
from quarry.sources.tables import merge_into, overwrite_table, read_stored_table, read_table

# The feed's declared record layout.
MEETINGS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("authorId", T.StringType()),
    T.StructField("authorType", T.StringType()),
    T.StructField("authorZipCode", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("endAt", T.TimestampType()),
    T.StructField("fullAddress", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("link", T.StringType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("startAt", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("updatedAt", T.TimestampType()),
    T.StructField("url", T.StringType()),
])

# Fields the declared schema requires, in reporting order.
REQUIRED_FIELDS = ("authorId", "createdAt", "id", "startAt")

# Organiser zip codes outside [1000, 99999) are not real French postcodes.
ZIP_LOW, ZIP_HIGH = 1000, 99999


def read_meetings_json(spark: SparkSession, path: str, corrupt_column: str | None = None) -> DataFrame:
    """Read JSON lines with the declared schema; timestamps like ``yyyy-MM-dd HH:mm:ss``."""
    schema = MEETINGS_SCHEMA
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    return read_json(spark, path, schema=schema, timestamp_format=TIMESTAMP_PATTERN,
                     corrupt_column=corrupt_column)


def department_of(zip_text: Column) -> tuple[Column, Column]:
    """(cleaned zip as int, department = zip divided by 1000, truncated)."""
    zip_code = null_outside(parse_int(zip_text), ZIP_LOW, ZIP_HIGH)
    return zip_code, F.floor(zip_code / F.lit(1000)).cast("int")


def clean_meetings(meetings: DataFrame) -> DataFrame:
    """Clean the organiser zip code and derive its department; other columns unchanged."""
    zip_code, dept = department_of(F.col("authorZipCode"))
    cols = [zip_code.alias("authorZipCode") if c == "authorZipCode" else F.col(c) for c in meetings.columns]
    return meetings.select(*cols, dept.alias("authorDept"))


def clean_meetings_to_table(spark: SparkSession, json_path: str, table_path: str,
                            fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Ingest the JSON feed, clean it and overwrite the stored table.

    Returns the stored table and the number of rows written.
    """
    cleaned = clean_meetings(read_meetings_json(spark, json_path))
    overwrite_table(cleaned, table_path, fmt=fmt)
    stored = read_stored_table(spark, table_path, fmt=fmt)
    return stored, stored.count()


def meetings_per_department(stored: DataFrame) -> DataFrame:
    """Rows per organiser department, largest first; ties by department, null first."""
    return (stored.groupBy("authorDept").agg(F.count(F.lit(1)).alias("COUNT"))
            .orderBy(F.col("COUNT").desc(), F.col("authorDept").asc_nulls_first()))


def meetings_per_organizer(stored: DataFrame) -> DataFrame:
    """Rows per organiser type exactly as stored, sorted by type with null last."""
    return (stored.groupBy("authorType").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("authorType").asc_nulls_last()))


def missing_required(fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """The required fields that are null in a row, in declared order."""
    flags = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return F.filter(flags, lambda x: x.isNotNull())


def validate_meetings(meetings: DataFrame) -> DataFrame:
    """Rows that break the declared schema, with the list of missing required fields."""
    checked = meetings.withColumn("missing", missing_required())
    return checked.where(F.size("missing") > 0).select("id", "authorId", "createdAt", "startAt", "missing")


def validate_meetings_job(spark: SparkSession, json_path: str, output_path: str,
                          fmt: str = "parquet", mode: str = "errorifexists") -> tuple[DataFrame, int]:
    """Split the feed in one pass: passing rows to ``<output>/status=passed``, failing
    rows (missing required fields, or not parseable at all, with their raw text) to the
    quarantine location ``<output>/status=quarantined``.

    The source is scanned once; nothing is cached. An existing output is replaced only
    with ``mode="overwrite"``. Returns the failing parsed rows with their missing fields,
    and the number of records that could not be parsed.
    """
    raw = read_meetings_json(spark, json_path, corrupt_column="_corrupt_record")
    checked = raw.withColumn("missing", missing_required())
    broken = F.col("_corrupt_record").isNotNull()
    status = F.when(broken | (F.size("missing") > 0), F.lit("quarantined")).otherwise(F.lit("passed"))
    checked.withColumn("status", status).write.format(fmt).mode(mode).partitionBy("status").save(output_path)
    layout = T.StructType([*checked.schema.fields, T.StructField("status", T.StringType())])
    quarantined = spark.read.format(fmt).schema(layout).load(output_path).where("status = 'quarantined'")
    unparseable = quarantined.where(F.col("_corrupt_record").isNotNull()).count()
    failing = quarantined.where(F.col("_corrupt_record").isNull()).select(
        "id", "authorId", "createdAt", "startAt", "missing")
    return failing, unparseable


def passed_meetings(spark: SparkSession, output_path: str, fmt: str = "parquet") -> DataFrame:
    """The rows that passed validation, in the feed's declared layout."""
    return read_stored_table(spark, output_path, fmt=fmt).where("status = 'passed'").select(MEETINGS_SCHEMA.fieldNames())


# ---------------------------------------------------------------- latest versions

def latest_versions(meetings: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """The latest version of each meeting: greatest ``updatedAt`` (null lowest), ties to
    the last in table order. ``meetings`` must carry the table-order column."""
    return latest_per_key(meetings, ["id"], [F.col("updatedAt"), F.col(order_col)])


BUCKET_COL = "_id_bucket"


def _in_buckets(batch: DataFrame, buckets: int, run: int) -> DataFrame:
    """Put the run's number before the table order, and add the hash bucket of ``id``."""
    order = F.struct(F.lit(run).cast("long").alias("run"), F.col(f"{ORDER_COL}.file"), F.col(f"{ORDER_COL}.row"))
    return batch.withColumn(ORDER_COL, order).withColumn(BUCKET_COL, F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))


def upsert_meetings(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int, fmt: str = "parquet",
                    run: int = 0) -> None:
    """Merge a batch of feed rows (tagged with their table order) into the stored table.

    New ids are inserted and older versions replaced; a row is never replaced by an older
    one whatever the arrival order, and re-running a batch leaves the table unchanged.
    The table is partitioned into ``buckets`` hash buckets of ``id``, and a merge rewrites
    only the buckets its batch touches, so small increments rewrite a small share of it.
    Choose ``buckets`` so that one fits a few tasks, and keep it fixed for a table.

    Between versions with the same ``updatedAt`` the one of the greater ``run`` wins, then
    the later in table order. Number the runs upwards, and repeat a stopped run under its
    own number.
    """
    merge_into(spark, _in_buckets(batch, buckets, run), table_path, ["id"], [F.col("updatedAt"), F.col(ORDER_COL)],
               fmt=fmt, partition_by=[BUCKET_COL])


def read_upserted(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    return read_stored_table(spark, table_path, fmt=fmt).drop(ORDER_COL, BUCKET_COL)


def add_to_history(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int, fmt: str = "parquet",
                   run: int = 0) -> None:
    """Add the versions in a batch of feed rows (tagged with their table order) to the stored history.

    A version is one (``id``, ``updatedAt``) pair; of rows that share it the last stands for it. A repeated batch adds
    nothing. ``buckets`` and ``run`` are as for ``upsert_meetings``.
    """
    merge_into(spark, _in_buckets(batch, buckets, run), table_path, ["id", "updatedAt"], [F.col(ORDER_COL)], fmt=fmt,
               partition_by=[BUCKET_COL])


def read_history(spark: SparkSession, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored version, with ``valid_to``, when the next one replaced it, and whether it is ``current``.

    Both follow from the versions when the table is read, so a late older version takes its place by itself. A null
    ``updatedAt`` is the oldest.
    """
    versions = Window.partitionBy("id").orderBy(F.col("updatedAt").asc_nulls_first())
    stored = read_stored_table(spark, table_path, fmt=fmt).drop(ORDER_COL, BUCKET_COL)
    return stored.withColumn("valid_to", F.lead("updatedAt").over(versions)).withColumn("current", F.col("valid_to").isNull())


# ---------------------------------------------------------------- reports

def approx_distinct_authors_per_department(meetings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct organisers per department with a HyperLogLog++ sketch."""
    _, dept = department_of(F.col("authorZipCode"))
    return (meetings.withColumn("authorDept", dept).groupBy("authorDept")
            .agg(F.approx_count_distinct("authorId", rsd).cast("double").alias("authors")))


def title_keyword_match(meetings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rows whose title contains any keyword (case ignored), with the keywords found."""
    matches, found = contains_any(F.col("title"), list(keywords))
    return meetings.where(matches).select("id", "title", found.alias("matched"))


def geocoded(lat: Column, lng: Column) -> Column:
    """A usable location: both set, not the 0/0 failure marker, inside mainland bounds."""
    return (lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))
            & lat.between(41, 52) & lng.between(-5.5, 10))


def meetings_geocoded_rate(meetings: DataFrame) -> DataFrame:
    """Hit count, total and rate of rows with a usable location (a map-reduce count)."""
    return meetings.agg(
        F.count_if(geocoded(F.col("lat"), F.col("lng"))).alias("hits"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("rate", F.col("hits") / F.col("total"))


def epoch_timestamps(meetings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Creation time as epoch seconds, and back to text in an explicit time zone."""
    epoch = epoch_seconds(F.col("createdAt"))
    return meetings.select("id", epoch.alias("created_epoch"),
                           epoch_to_text(epoch, zone=zone).alias("created_text"))


def meeting_duration_by_type(meetings: DataFrame) -> DataFrame:
    """Per normalised organiser type: meetings, timed ones, mean and longest minutes."""
    needed = with_table_order(meetings).select("id", "updatedAt", ORDER_COL, "authorType", "startAt", "endAt")
    latest = latest_versions(needed)
    minutes = (F.unix_micros("endAt") - F.unix_micros("startAt")) / F.lit(60_000_000.0)
    timed = F.col("startAt").isNotNull() & F.col("endAt").isNotNull() & (F.col("endAt") >= F.col("startAt"))
    return (latest.withColumn("organizer", F.lower(strip("authorType")))
            .withColumn("minutes", F.when(timed, minutes))
            .groupBy("organizer")
            .agg(F.count(F.lit(1)).alias("meetings"), F.count_if(timed).alias("timed"),
                 F.avg("minutes").alias("avg_minutes"), F.max("minutes").alias("max_minutes")))


def top_meeting_authors(meetings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organisers with the most distinct meetings, with first and last times."""
    per_author = (meetings.where(F.col("authorId").isNotNull()).groupBy("authorId")
                  .agg(F.count_distinct("id").alias("meetings"),
                       F.min("createdAt").alias("first_created"), F.max("createdAt").alias("last_created")))
    ranked = top_ranked(per_author, [F.col("meetings").desc(), F.col("authorId").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "authorId", "meetings", "first_created", "last_created")


def meetings_daily_counts(meetings: DataFrame) -> DataFrame:
    """Per UTC creation day: rows, distinct meetings and distinct organisers."""
    return (meetings.withColumn("day", utc_date(F.col("createdAt"))).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("meetings"),
                 F.count_distinct("authorId").alias("authors")))


def distinct_meetings(meetings: DataFrame) -> DataFrame:
    """Exact repeats removed; every distinct version kept (nulls compare equal)."""
    return meetings.distinct()


def bernoulli_sample(meetings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeatable by seed."""
    return meetings.sample(withReplacement=False, fraction=fraction, seed=seed)


def double_booked_meetings(meetings: DataFrame) -> DataFrame:
    """Meetings that overlap in time with others of the same organiser, and with how many. ``meetings`` carries its table order.

    Only latest versions with an organiser and a positive span count. No pairs are made: a meeting clashes with those that start
    before it ends, less those that have ended when it starts. Both counts are running sums over the organiser's starts and ends,
    taken day by day, so that an organiser with very many meetings is spread over many tasks.
    """
    held = latest_versions(meetings.select("id", "authorId", "startAt", "endAt", "updatedAt", ORDER_COL)).where(
        F.col("authorId").isNotNull() & (F.col("endAt") > F.col("startAt"))).select("id", "authorId", "startAt", "endAt")
    start, end = F.unix_micros("startAt"), F.unix_micros("endAt")

    def point(at: Column, started: int, ended: int, sign: int) -> Column:
        return F.struct(at.alias("at"), F.lit(started).alias("started"), F.lit(ended).alias("ended"), F.lit(sign).alias("sign"))

    points = held.withColumn("point", F.explode(F.array(
        point(start, 1, 0, 0), point(end, 0, 1, 1), point(start + 1, 0, 0, -1)))).select("*", "point.*").drop("point").withColumn(
        "day", F.floor(F.col("at") / F.lit(86_400_000_000)))
    day_before = Window.partitionBy("authorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("authorId", "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended")).select(
        "authorId", "day", *[F.coalesce(F.sum(c).over(day_before), F.lit(0)).alias(f"{c}_before") for c in ("started", "ended")])
    earlier = Window.partitionBy("authorId", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = points.withColumns({f"{c}_today": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("started", "ended")}).join(
        days, ["authorId", "day"])
    clashes = F.sum(F.when(F.col("sign") == 1, F.col("started_before") + F.col("started_today")).when(
        F.col("sign") == -1, -F.col("ended_before") - F.col("ended_today"))) - 1
    return counted.groupBy("id", "authorId", "startAt", "endAt").agg(clashes.alias("clashes")).where("clashes > 0")


# ---------------------------------------------------------------- queries over a table folder

def double_booked_meetings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_booked_meetings(with_table_order(_meetings(spark, tables_dir)))



KEYWORDS = ("ostca", "delu", "zorpri")


def _meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meetings")


def approx_distinct_authors_per_department_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_authors_per_department(_meetings(spark, tables_dir))


def title_keyword_match_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_keyword_match(_meetings(spark, tables_dir), KEYWORDS)


def meetings_geocoded_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meetings_geocoded_rate(_meetings(spark, tables_dir))


def epoch_timestamps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epoch_timestamps(_meetings(spark, tables_dir))


def meeting_duration_by_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meeting_duration_by_type(_meetings(spark, tables_dir))


def top_meeting_authors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_meeting_authors(_meetings(spark, tables_dir))


def meetings_daily_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meetings_daily_counts(_meetings(spark, tables_dir))


def distinct_meetings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_meetings(_meetings(spark, tables_dir))


def bernoulli_sample_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bernoulli_sample(_meetings(spark, tables_dir))


def validate_meetings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_meetings(_meetings(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN_ZIP_SQL = """CASE WHEN regexp_full_match(trim(authorZipCode), '[+-]?[0-9]+')
            AND TRY_CAST(trim(authorZipCode) AS INTEGER) >= 1000
            AND TRY_CAST(trim(authorZipCode) AS INTEGER) < 99999
          THEN TRY_CAST(trim(authorZipCode) AS INTEGER) END"""

CLEAN_MEETINGS_SQL = f"""
SELECT id, authorId, authorType, {_CLEAN_ZIP_SQL} AS authorZipCode, body, createdAt, enabled, endAt,
       fullAddress, lat, link, lng, startAt, title, updatedAt, url,
       CAST(floor({_CLEAN_ZIP_SQL} / 1000) AS INTEGER) AS authorDept
FROM meetings
"""

MEETINGS_PER_DEPARTMENT_SQL = f"""
SELECT authorDept, CAST(COUNT(*) AS BIGINT) AS "COUNT"
FROM (SELECT CAST(floor({_CLEAN_ZIP_SQL} / 1000) AS INTEGER) AS authorDept FROM meetings)
GROUP BY authorDept ORDER BY "COUNT" DESC, authorDept ASC NULLS FIRST
"""

MEETINGS_PER_ORGANIZER_SQL = """
SELECT authorType, CAST(COUNT(*) AS BIGINT) AS count FROM meetings
GROUP BY authorType ORDER BY authorType ASC NULLS LAST
"""

VALIDATE_MEETINGS_SQL = """
SELECT id, authorId, createdAt, startAt,
       list_filter([CASE WHEN authorId IS NULL THEN 'authorId' END,
                    CASE WHEN createdAt IS NULL THEN 'createdAt' END,
                    CASE WHEN id IS NULL THEN 'id' END,
                    CASE WHEN startAt IS NULL THEN 'startAt' END], lambda x: x IS NOT NULL) AS missing
FROM meetings
WHERE authorId IS NULL OR createdAt IS NULL OR id IS NULL OR startAt IS NULL
"""

TITLE_KEYWORD_MATCH_SQL = """
SELECT id, title,
       list_filter([CASE WHEN contains(lower(title), 'ostca') THEN 'ostca' END,
                    CASE WHEN contains(lower(title), 'delu') THEN 'delu' END,
                    CASE WHEN contains(lower(title), 'zorpri') THEN 'zorpri' END], lambda x: x IS NOT NULL) AS matched
FROM meetings
WHERE contains(lower(title), 'ostca') OR contains(lower(title), 'delu') OR contains(lower(title), 'zorpri')
"""

MEETINGS_GEOCODED_RATE_SQL = """
SELECT CAST(hits AS BIGINT) AS hits, CAST(total AS BIGINT) AS total, hits / total AS rate FROM (
  SELECT COUNT(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)
                          AND lat BETWEEN 41 AND 52 AND lng BETWEEN -5.5 AND 10) AS hits,
         COUNT(*) AS total
  FROM meetings)
"""

EPOCH_TIMESTAMPS_SQL = """
SELECT id, CAST(floor(epoch_us(createdAt) / 1000000) AS BIGINT) AS created_epoch,
       strftime(to_timestamp(floor(epoch_us(createdAt) / 1000000)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
         AS created_text
FROM meetings
"""

MEETING_DURATION_BY_TYPE_SQL = """
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM meetings),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, pos DESC) AS rn
                 FROM ordered) WHERE rn = 1),
timed AS (
  SELECT lower(trim(authorType)) AS organizer,
         startAt IS NOT NULL AND endAt IS NOT NULL AND endAt >= startAt AS ok,
         (epoch_us(endAt) - epoch_us(startAt)) / 60000000.0 AS minutes
  FROM latest)
SELECT organizer, CAST(COUNT(*) AS BIGINT) AS meetings, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS timed,
       AVG(minutes) FILTER (WHERE ok) AS avg_minutes, MAX(minutes) FILTER (WHERE ok) AS max_minutes
FROM timed GROUP BY organizer
"""

TOP_MEETING_AUTHORS_SQL = """
WITH a AS (SELECT authorId, COUNT(DISTINCT id) AS meetings, MIN(createdAt) AS first_created,
                  MAX(createdAt) AS last_created
           FROM meetings WHERE authorId IS NOT NULL GROUP BY authorId)
SELECT CAST(row_number() OVER (ORDER BY meetings DESC, authorId ASC) AS INTEGER) AS rank,
       authorId, CAST(meetings AS BIGINT) AS meetings, first_created, last_created
FROM a ORDER BY rank LIMIT 10
"""

MEETINGS_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', createdAt) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS meetings, CAST(COUNT(DISTINCT authorId) AS BIGINT) AS authors
FROM meetings GROUP BY 1
"""

DISTINCT_MEETINGS_SQL = "SELECT DISTINCT * FROM meetings"

MEETINGS_UPSERT_SQL = """
SELECT id, authorId, authorType, authorZipCode, body, createdAt, enabled, endAt, fullAddress, lat, link,
       lng, startAt, title, updatedAt, url
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, pos DESC) AS rn
      FROM (SELECT *, row_number() OVER () AS pos FROM meetings))
WHERE rn = 1
"""


def meetings_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole feed into a fresh stored table, then merge it again (a rerun)."""
    from quarry.session import fresh_path

    path = fresh_path(spark, "meetings-upsert")
    feed = with_table_order(_meetings(spark, tables_dir))
    upsert_meetings(spark, feed, path, buckets=64)
    upsert_meetings(spark, feed, path, buckets=64)
    return read_upserted(spark, path)


MEETINGS_HISTORY_SQL = """
SELECT id, authorId, authorType, authorZipCode, body, createdAt, enabled, endAt, fullAddress, lat, link,
       lng, startAt, title, updatedAt, url, lead(updatedAt) OVER w AS valid_to, lead(updatedAt) OVER w IS NULL AS current
FROM (SELECT *, row_number() OVER (PARTITION BY id, updatedAt ORDER BY pos DESC) AS rn
      FROM (SELECT *, row_number() OVER () AS pos FROM meetings))
WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY updatedAt NULLS FIRST)
"""


def meetings_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole feed's versions in a fresh table and read their history."""
    from quarry.session import fresh_path

    path = fresh_path(spark, "meetings-history")
    add_to_history(spark, with_table_order(_meetings(spark, tables_dir)), path, buckets=64)
    return read_history(spark, path)

DOUBLE_BOOKED_MEETINGS_SQL = """
WITH ordered AS (SELECT *, row_number() OVER () AS n FROM meetings),
held AS (
  SELECT * FROM ordered QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedAt DESC NULLS LAST, n DESC) = 1)
SELECT a.id, a.authorId, a.startAt, a.endAt, COUNT(*) AS clashes
FROM held a JOIN held b ON a.authorId = b.authorId AND a.id <> b.id AND a.startAt < b.endAt AND b.startAt < a.endAt
WHERE a.endAt > a.startAt AND b.endAt > b.startAt GROUP BY ALL
"""
