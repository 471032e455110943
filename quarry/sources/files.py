"""File readers and writers: CSV dialects, JSON, XML, text, Parquet, ORC and Avro.

Writers refuse to replace an existing path unless ``mode="overwrite"`` is passed.

Each reader is a thin, option-complete call into Spark's own data sources, so scans stay
vectorised, splittable where the format allows, and eligible for column pruning and
filter pushdown. The only extra logic is Windows-1252 decoding, which Spark's CSV reader
does not accept as a charset: the bytes are read as ISO-8859-1 (a one-to-one byte
mapping) and the 32 code points where the two encodings differ are translated back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark names the Avro source by class; the short name needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Text written with microseconds survives a round trip; the bracket makes the fraction
# optional so that second-precision feeds read with the same pattern.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# A null marker that never occurs in text, so only unquoted empty fields read as null.
_NO_NULL_TEXT = "\u0000"

_WINDOWS_1252 = {"cp1252", "windows-1252", "windows1252", "cp-1252"}


def _windows_1252_translation() -> tuple[str, str]:
    """Characters that ISO-8859-1 and Windows-1252 decode differently (bytes 0x80-0x9F)."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


def decode_windows_1252(col: Column) -> Column:
    """Re-map text that was decoded as ISO-8859-1 to its Windows-1252 meaning."""
    src, dst = _windows_1252_translation()
    return F.translate(col, src, dst)


def _fix_windows_1252(df: DataFrame) -> DataFrame:
    src, dst = _windows_1252_translation()
    table = str.maketrans(src, dst)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = decode_windows_1252(c)
        cols.append(c.alias(field.name.translate(table)))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    header: bool = True,
    infer_schema: bool = False,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    quote: str = '"',
    escape: str | None = None,
    multiline: bool = False,
    date_format: str | None = None,
    timestamp_format: str | None = None,
    encoding: str = "UTF-8",
    null_value: str | None = None,
    sampling_ratio: float | None = None,
    keep_empty_strings: bool = True,
) -> DataFrame:
    """Read delimited text.

    With neither ``schema`` nor ``infer_schema`` every column is a string (header-only
    mode). A declared schema binds by position, and values that do not parse become null
    (PERMISSIVE mode). ``encoding="cp1252"`` is honoured for both values and header names.
    ``paths`` may hold several globs, read as one table.

    With ``keep_empty_strings`` (the default) an unquoted empty field is null and a quoted
    empty field (``""``) is empty text, which is how Spark's CSV writer tells them apart;
    Spark's reader would otherwise turn both into null.
    """
    cp1252 = encoding.lower() in _WINDOWS_1252
    reader = spark.read.option("header", header).option("sep", sep).option("quote", quote)
    reader = reader.option("multiLine", multiline).option("mode", "PERMISSIVE")
    reader = reader.option("encoding", "ISO-8859-1" if cp1252 else encoding)
    if escape is not None:
        reader = reader.option("escape", escape)
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    elif keep_empty_strings:
        reader = reader.option("nullValue", _NO_NULL_TEXT)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
        if sampling_ratio:
            reader = reader.option("samplingRatio", sampling_ratio)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return _fix_windows_1252(df) if cp1252 else df


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
    mode: str = "errorifexists",
) -> None:
    """Write delimited text, keeping null (unquoted empty) apart from '' (quoted).

    Leading and trailing spaces are kept: Spark's CSV writer trims them by default.
    """
    (
        df.write.mode(mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    timestamp_format: str | None = TIMESTAMP_PATTERN,
    time_zone: str = "UTC",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON lines (or pretty-printed documents with ``multiline=True``).

    Without a schema Spark infers a nested one in an extra pass. ``corrupt_column`` keeps
    the raw text of unparseable records in that column when a schema is declared.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", "PERMISSIVE")
    reader = reader.option("timeZone", time_zone)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def write_json(
    df: DataFrame,
    path: str,
    *,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write JSON lines; null fields are written as JSON null so the schema survives."""
    (
        df.write.mode(mode)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
        .option("ignoreNullFields", False)
        .option("compression", compression or "none")
        .json(path)
    )


def _variant_schema_to_ddl(schema: str) -> str:
    """Spark DDL for a variant schema string: objects become structs, null-only fields
    strings, and non-integral numbers doubles (as JSON file inference gives)."""
    ddl = re.sub(r"(^|: |<)OBJECT<", r"\1STRUCT<", schema)
    ddl = re.sub(r"(^|: |<)VOID\b", r"\1STRING", ddl)
    return re.sub(r"(^|: |<)DECIMAL\(\d+,\s*\d+\)", r"\1DOUBLE", ddl)


def infer_json_schema(spark: SparkSession, df: DataFrame, column: str) -> T.StructType:
    """Infer one schema that covers every row of a JSON text column.

    Each row is parsed to a variant and the per-row schemas are merged by a native
    aggregate (partial per partition, then final), so the full pass stays in the JVM.
    Text that is not valid JSON is ignored.
    """
    merged = df.select(F.schema_of_variant_agg(F.try_parse_json(F.col(column))).alias("s")).first()["s"]
    if merged is None or not merged.startswith("OBJECT<"):
        return T.StructType([])
    return T.StructType.fromDDL(_variant_schema_to_ddl(merged))


def read_xml(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    row_tag: str,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read one row per ``row_tag`` element with Spark's built-in XML source.

    Element text is kept exactly, surrounding spaces included.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", "PERMISSIVE")
    reader = reader.option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(list(paths) if not isinstance(paths, str) else paths)


def write_xml(df: DataFrame, path: str, *, row_tag: str = "row", root_tag: str = "rows",
              mode: str = "errorifexists") -> None:
    """Write one element per row; null columns are left out of their element."""
    df.write.mode(mode).format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line in ``value``; lines end at \\n, \\r\\n or \\r."""
    return spark.read.text(list(paths) if not isinstance(paths, str) else paths)


def read_parquet(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([paths] if isinstance(paths, str) else paths))


def read_orc(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ORC with Spark's native vectorised reader."""
    return spark.read.orc(list(paths) if not isinstance(paths, str) else paths)


def write_orc(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_avro(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(list(paths) if not isinstance(paths, str) else paths)


def write_avro(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)
