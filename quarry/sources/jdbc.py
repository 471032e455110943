"""Relational databases through JDBC.

Connection URL, credentials and driver class are always arguments; nothing is built in.
Reads can be split over a numeric column so that a large table is fetched by many tasks
in parallel instead of one connection.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], *,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, optionally split into ranges of ``partition_column``.

    The bounds only decide the split points; rows outside them are still read.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str],
               alias: str = "q") -> DataFrame:
    """Run a subquery inside the database and read only its result."""
    return spark.read.jdbc(url, f"({query}) {alias}", properties=dict(properties))


def keyword_filter_query(table: str, text_column: str, keywords: Sequence[str],
                         number_column: str | None = None, threshold: float | None = None,
                         columns: Sequence[str] = ("*",)) -> str:
    """SQL text selecting rows whose text contains any keyword (case ignored).

    The keywords are bound as SQL string literals with quotes doubled; the filter runs
    inside the database so only matching rows cross the network.
    """
    def lit(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    def escaped(s: str) -> str:
        return re.sub("([!%_])", r"!\1", s)

    likes = " OR ".join(f"LOWER({text_column}) LIKE {lit('%' + escaped(k.lower()) + '%')} ESCAPE '!'" for k in keywords)
    where = f"({likes})"
    if number_column is not None and threshold is not None:
        where += f" AND {number_column} > {float(threshold)!r}"
    return f"SELECT {', '.join(columns)} FROM {table} WHERE {where}"


# Vendor types that Spark cannot map by itself, read as the listed Spark types:
# serial is an integer, the opaque vendor types are raw bytes.
VENDOR_TYPE_MAP = {
    "serial": "int",
    "calendar": "binary",
    "calendarpattern": "binary",
    "se_metadata": "binary",
    "sysbldsqltext": "binary",
    "timeseries": "binary",
    "st_point": "binary",
    "tspartitiondesc_t": "binary",
}


def custom_schema(column_types: Mapping[str, str], type_map: Mapping[str, str] = VENDOR_TYPE_MAP) -> str:
    """DDL for the ``customSchema`` option from each column's vendor type name.

    Type names compare case-insensitively; any ``timeseries*`` type is binary. Columns
    whose type is not in the map are left for the driver's default mapping.
    """
    parts = []
    for col, vendor in column_types.items():
        v = vendor.lower()
        spark_type = type_map.get(v) or ("binary" if v.startswith("timeseries") else None)
        if spark_type:
            parts.append(f"`{col}` {spark_type}")
    return ", ".join(parts)


def read_with_type_map(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                       column_types: Mapping[str, str]) -> DataFrame:
    """Read a table whose vendor column types need the custom map above."""
    ddl = custom_schema(column_types)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if ddl:
        reader = reader.option("customSchema", ddl)
    return reader.load()


def overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str], *,
              column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table with the rows of ``df``.

    ``column_types`` (for example ``"name VARCHAR(200)"``) overrides the column types
    Spark would create.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties))
