"""Book shipments from publishers to bookstores, as nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.nested import expand_struct
from quarry.operators.relational import with_running_sum
from quarry.sources.files import read_avro, read_json, write_avro
from quarry.sources.tables import read_table

_PARTY = T.StructType([T.StructField(c, T.StringType()) for c in ["name", "city", "state", "country"]])
SHIPMENTS_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("supplier", _PARTY),
    T.StructField("customer", _PARTY),
    T.StructField("books", T.ArrayType(T.StructType([T.StructField("qty", T.IntegerType()),
                                                     T.StructField("title", T.StringType())]))),
    T.StructField("shipped_at", T.TimestampType()),
])


def read_shipments_json(spark: SparkSession, path: str) -> DataFrame:
    """Shipment documents stored as multi-line JSON (one array of documents per file)."""
    return read_json(spark, path, schema=SHIPMENTS_SCHEMA, multiline=True)


def shipment_lines(shipments: DataFrame) -> DataFrame:
    """One row per shipped book with the supplier and customer fields beside it."""
    lines = shipments.select("shipment_id", "supplier", "customer", F.explode("books").alias("book"))
    lines = expand_struct(expand_struct(lines, "supplier", prefix="supplier"), "customer", prefix="customer")
    return lines.select(*[c for c in lines.columns if c != "book"],
                        F.col("book.qty").alias("qty"), F.col("book.title").alias("title"))


def book_count(spark: SparkSession, lines: DataFrame, view: str = "shipment_lines") -> DataFrame:
    """The number of book rows (not the sum of quantities), through SQL over a view."""
    lines.createOrReplaceTempView(view)
    return spark.sql(f"SELECT COUNT(*) AS bookCount FROM {view}")


def shipment_lines_job(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    lines = shipment_lines(read_shipments_json(spark, path))
    return lines, book_count(spark, lines)


def shipment_totals_per_supplier(shipments: DataFrame) -> DataFrame:
    """Per supplier name: shipments, book lines, units shipped and distinct titles.

    ``posexplode_outer`` keeps shipments without books (position null), so shipments are
    counted from the first position without a distinct aggregate; only titles need one.
    """
    items = shipments.select(F.col("supplier.name").alias("supplier_name"),
                             F.posexplode_outer("books").alias("pos", "book"))
    return items.groupBy("supplier_name").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("shipments"),
        F.count("pos").alias("lines"),
        F.sum("book.qty").cast("long").alias("quantity"),
        F.count_distinct("book.title").alias("titles"),
    )


def title_sales_curve(shipments: DataFrame) -> DataFrame:
    """All titles by copies shipped, largest first, with the running share of the total.

    It shows how few titles carry the trade. Books without a title or a quantity count nowhere.
    """
    books = shipments.select(F.explode("books").alias("book")).select("book.title", "book.qty")
    titles = books.where(F.col("title").isNotNull() & F.col("qty").isNotNull()).groupBy("title").agg(
        F.sum("qty").cast("long").alias("quantity"))
    ranked = with_running_sum(titles, [F.col("quantity").desc(), F.col("title").asc()], "quantity", "position",
                              "running_quantity", "total")
    return ranked.select("title", "quantity", "position", "running_quantity",
                         F.try_divide(F.col("running_quantity").cast("double"), F.col("total")).alias("running_share"))


def avro_roundtrip(spark: SparkSession, shipments: DataFrame, path: str) -> DataFrame:
    """Write shipment documents as Avro container files to ``path`` and read them back."""
    write_avro(shipments, path)
    return read_avro(spark, path)


def titles_shipped_together(shipments: DataFrame) -> DataFrame:
    """Pairs of titles that at least two shipments hold together, with the share of each and the lift over chance.

    A pair cannot be more frequent than its titles. So titles of a single shipment go first, and pairs are only made of what is
    left in each shipment, from its array of titles. Repeated items of a shipment count once.
    """
    titles = F.array_distinct(F.filter(F.col("books.title"), lambda t: t.isNotNull()))
    held = shipments.select("shipment_id", titles.alias("titles")).where(F.size("titles") > 0)
    items = held.select("shipment_id", F.explode("titles").alias("title"))
    frequent = items.groupBy("title").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    baskets = items.join(frequent, "title").groupBy("shipment_id").agg(F.sort_array(F.collect_list("title")).alias("titles"))
    first = baskets.select("titles", F.posexplode("titles").alias("at", "title_a"))
    pairs = first.select("title_a", F.explode(F.slice("titles", F.col("at") + 2, F.size("titles"))).alias("title_b")).groupBy(
        "title_a", "title_b").agg(F.count(F.lit(1)).alias("shipments")).where("shipments > 1")
    a, b = (frequent.select(F.col("title").alias(f"title_{x}"), F.col("times").alias(f"times_{x}")) for x in "ab")
    total = held.agg(F.count(F.lit(1)).alias("all")).first()["all"]
    return pairs.join(a, "title_a").join(b, "title_b").select(
        "title_a", "title_b", "shipments", (F.col("shipments") / F.col("times_a")).alias("share_a"),
        (F.col("shipments") / F.col("times_b")).alias("share_b"),
        (F.col("shipments") * F.lit(float(total)) / (F.col("times_a") * F.col("times_b"))).alias("lift"))


# ---------------------------------------------------------------- queries over a table folder

def titles_shipped_together_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_shipped_together(read_table(spark, tables_dir, "shipments"))


def shipment_totals_per_supplier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipment_totals_per_supplier(read_table(spark, tables_dir, "shipments"))


def title_sales_curve_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_sales_curve(read_table(spark, tables_dir, "shipments"))


def avro_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quarry.session import fresh_path

    return avro_roundtrip(spark, read_table(spark, tables_dir, "shipments"), fresh_path(spark, "avro"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHIPMENT_LINES_SQL = """
SELECT shipment_id, supplier.name AS supplier_name, supplier.city AS supplier_city,
       supplier.state AS supplier_state, supplier.country AS supplier_country,
       customer.name AS customer_name, customer.city AS customer_city, customer.state AS customer_state,
       customer.country AS customer_country, b.book.qty AS qty, b.book.title AS title
FROM shipments, LATERAL (SELECT unnest(books) AS book) b
"""

SHIPMENT_TOTALS_PER_SUPPLIER_SQL = """
WITH s AS (SELECT supplier.name AS supplier_name, books FROM shipments)
SELECT supplier_name, CAST(COUNT(*) AS BIGINT) AS shipments,
       CAST(SUM(coalesce(len(books), 0)) AS BIGINT) AS lines,
       CAST((SELECT SUM(b.qty) FROM shipments x, LATERAL (SELECT unnest(x.books) AS b)
             WHERE x.supplier.name IS NOT DISTINCT FROM s.supplier_name) AS BIGINT) AS quantity,
       CAST((SELECT COUNT(DISTINCT b.title) FROM shipments x, LATERAL (SELECT unnest(x.books) AS b)
             WHERE x.supplier.name IS NOT DISTINCT FROM s.supplier_name) AS BIGINT) AS titles
FROM s GROUP BY supplier_name
"""

TITLE_SALES_CURVE_SQL = """
WITH t AS (
  SELECT book.title AS title, CAST(SUM(book.qty) AS BIGINT) AS quantity
  FROM (SELECT unnest(books) AS book FROM shipments)
  WHERE book.title IS NOT NULL AND book.qty IS NOT NULL GROUP BY book.title)
SELECT title, quantity, row_number() OVER w AS position, CAST(SUM(quantity) OVER w AS BIGINT) AS running_quantity,
       SUM(quantity) OVER w / nullif(SUM(quantity) OVER (), 0) AS running_share
FROM t WINDOW w AS (ORDER BY quantity DESC, title ROWS UNBOUNDED PRECEDING)
"""

AVRO_ROUNDTRIP_SQL = "SELECT * FROM shipments"

TITLES_SHIPPED_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT shipment_id, book.title AS title FROM (SELECT shipment_id, unnest(books) AS book FROM shipments) WHERE book.title IS NOT NULL),
t AS (SELECT title, COUNT(*) AS times FROM i GROUP BY title),
p AS (SELECT a.title AS title_a, b.title AS title_b, COUNT(*) AS shipments FROM i a JOIN i b USING (shipment_id) WHERE a.title < b.title GROUP BY ALL HAVING COUNT(*) > 1)
SELECT title_a, title_b, shipments, shipments / ta.times AS share_a, shipments / tb.times AS share_b,
       shipments * (SELECT COUNT(DISTINCT shipment_id) FROM i) / (ta.times * tb.times) AS lift
FROM p JOIN t ta ON title_a = ta.title JOIN t tb ON title_b = tb.title
"""
