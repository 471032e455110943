"""User events: visits, what led to an event, and active users from stored daily summaries.

One user may own a large share of all events. Windows therefore cover one user's day, never all of a user's events, and what
earlier days contribute comes from tables with few rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sources.tables import overwrite_table, read_stored_table, read_table


def user_visits(events: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events with less than ``minutes`` between neighbours.

    A visit may cross midnight any number of times. Events without a user or time are left out; repeated rows change nothing.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.to_date("ts").alias("day"), "ts", "event_id", "event_type")
    silence = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    by_day = Window.partitionBy("user_id").orderBy("day")
    last_seen = rows.groupBy("user_id", "day").agg(F.max("ts").alias("last")).select(
        "user_id", "day", F.lag("last").over(by_day).alias("last_before"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    previous = F.coalesce(F.lag("ts").over(in_day), F.col("last_before"))
    begins = previous.isNull() | (F.col("ts") >= previous + silence)
    marked = rows.join(last_seen, ["user_id", "day"]).withColumn("begin", F.when(begins, F.col("ts"))).withColumn(
        "begin", F.max("begin").over(in_day))
    # A visit that began on an earlier day has no begin of its own; it is the latest of the days before.
    carried = marked.groupBy("user_id", "day").agg(F.max("begin").alias("latest")).select(
        "user_id", "day", F.max("latest").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    visits = marked.join(carried, ["user_id", "day"]).groupBy("user_id", F.coalesce("begin", "carried").alias("visit_start")).agg(
        F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases"))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("visit_start"))
    return visits.select("user_id", "visit_start", "visit_end", number.alias("visit"), "events", "purchases")


def _latest_of_another_type(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``found``: the greatest ``event`` of the same ``keys`` at a smaller ``at`` with another ``event_type``.

    ``event`` is a struct that orders the events. It is the greatest earlier event, or if that has the row's own type, the one
    before the unbroken series of that type.
    """
    order = Window.partitionBy(*keys).orderBy("event")
    before = F.lag("event").over(order)
    broken = rows.withColumn("turn", F.when(before["type"] != F.col("event.type"), before))
    series = broken.withColumn("turn", F.last("turn", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    top = series.withColumn("top", F.max(F.struct("event", "turn")).over(earlier))
    return top.withColumn("found", F.when(F.col("top.event.type") != F.col("event.type"), F.col("top.event")).otherwise(
        F.col("top.turn"))).drop("turn", "top")


def preceding_events(events: DataFrame) -> DataFrame:
    """Every event with the same user's latest earlier event of another type; ties go to the greatest id, then type.

    Repeated rows stay. Events without a user, time or type have no preceding event and are none.
    """
    whole = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isNotNull()
    rows = events.where(whole).select(
        "user_id", F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("id"), F.col("event_type").alias("type")).alias("event"),
        F.datediff("ts", F.lit("1970-01-01")).alias("day"))
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event.ts"))
    same_day = _latest_of_another_type(rows.withColumn("at", at), ["user_id", "day"])
    # What earlier days hold: the last event of each type and day answers for all events of a type on a later day.
    daily = rows.groupBy("user_id", "day", "event.type").agg(F.max("event").alias("event")).withColumn("at", F.col("day").cast("long"))
    carried = _latest_of_another_type(daily, ["user_id"]).select("user_id", "day", "type", F.col("found").alias("carried"))
    found = same_day.withColumn("type", F.col("event.type")).join(carried, ["user_id", "day", "type"]).withColumn(
        "previous", F.coalesce("found", "carried"))
    columns = [F.col("event.id").alias("event_id"), "user_id", F.col("event.ts").alias("ts"), F.col("event.type").alias("event_type"),
               F.col("previous.id").alias("previous_id"), F.col("previous.type").alias("previous_type"), F.col("previous.ts").alias("previous_ts")]
    alone = events.where(~whole).select("event_id", "user_id", "ts", "event_type")
    return found.select(*columns).unionByName(alone, allowMissingColumns=True)


def store_daily_users(events: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store one summary of the distinct users of each day, a sketch of a few kilobytes, as the table at ``path``."""
    users = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    overwrite_table(users.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", 14).alias("users")), path, fmt=fmt)


def active_users(daily: DataFrame) -> DataFrame:
    """Estimated distinct users of every calendar day and of the 7 and 30 days that end with it, from stored summaries.

    The standard error is below 1 %. Days without events are included, from the first to the last day stored.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    reach = daily.select("users", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("back", "day"))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("users")))).alias(name)
              for name, n in (("daily", 1), ("weekly", 7), ("monthly", 30))]
    return days.select("day").join(reach.groupBy("day").agg(*counts), "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("daily", "weekly", "monthly")])


# ---------------------------------------------------------------- queries over a table folder

def user_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_visits(read_table(spark, tables_dir, "events"))


def preceding_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preceding_events(read_table(spark, tables_dir, "events"))


def active_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_path(spark, "daily-users")
    store_daily_users(read_table(spark, tables_dir, "events"), path)
    return active_users(read_stored_table(spark, path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

USER_VISITS_SQL = """
WITH marked AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE AS goes_on
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, SUM(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, CAST(visit AS INTEGER) AS visit,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) AS purchases
FROM numbered GROUP BY user_id, visit
"""

PRECEDING_EVENTS_SQL = """
WITH e AS (SELECT row_number() OVER () AS n, * FROM events),
found AS (
  SELECT a.n, max({'ts': b.ts, 'id': b.event_id, 'type': b.event_type}) AS p
  FROM e a JOIN e b ON a.user_id = b.user_id AND b.ts < a.ts AND b.event_type <> a.event_type GROUP BY a.n)
SELECT event_id, user_id, ts, event_type, p.id AS previous_id, p.type AS previous_type, p.ts AS previous_ts
FROM e LEFT JOIN found USING (n)
"""

ACTIVE_USERS_EXACT_SQL = """
WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT days.day, COUNT(DISTINCT CASE WHEN e.day = days.day THEN user_id END) AS daily,
       COUNT(DISTINCT CASE WHEN e.day > days.day - 7 THEN user_id END) AS weekly, COUNT(DISTINCT user_id) AS monthly
FROM days LEFT JOIN e ON e.day <= days.day AND e.day > days.day - 30 GROUP BY days.day
"""
