"""Population per administrative department: clean an export and store it as a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_int
from quarry.operators.columns import quoted, recode, sanitize_column_names
from quarry.sources.files import read_csv
from quarry.sources.tables import overwrite_table, read_stored_table

# The two Corsican department codes are reported under the former single code 20.
CODE_RECODES = {"2A": "20", "2B": "20"}


def clean_population(df: DataFrame, code_col: str, count_cols: Sequence[str],
                     recodes: Mapping[str, str] = CODE_RECODES, drop: Sequence[str] = ("_c9",)) -> DataFrame:
    """Recode department codes (rows are not merged) and parse them and comma-grouped counts to
    integers, null where the text is none, drop unwanted columns, and strip spaces from every column name."""
    converted = {code_col: parse_int(recode(quoted(code_col).cast("string"), recodes))}
    for c in count_cols:
        converted[c] = parse_int(F.regexp_replace(quoted(c).cast("string"), ",", ""))
    cols = [converted[c].alias(c) if c in converted else quoted(c) for c in df.columns if c not in drop]
    return sanitize_column_names(df.select(*cols))


def department_meeting_rates(meetings: DataFrame, population: DataFrame) -> DataFrame:
    """Distinct meetings per 100,000 inhabitants of every department that either table names.

    Takes the cleaned tables of meetings and of population. Both shrink to a row per department before they are joined.
    """
    held = meetings.where(F.col("authorDept").isNotNull()).groupBy(F.col("authorDept").alias("department")).agg(
        F.count_distinct("id").alias("meetings"))
    people = population.where(F.col("Codedepartement").isNotNull()).groupBy(F.col("Codedepartement").alias("department")).agg(
        F.sum("Populationmunicipale").cast("long").alias("population"))
    return held.join(people, "department", "full").select(
        "department", F.coalesce("meetings", F.lit(0)).cast("long").alias("meetings"), "population",
        (F.try_divide(F.coalesce("meetings", F.lit(0)).cast("double"), "population") * 100000).alias("per_100k"))


def department_meeting_rates_job(spark: SparkSession, meetings_path: str, population_path: str,
                                 fmt: str = "parquet") -> DataFrame:
    """The rates from the two tables that the ingestion jobs stored at these paths."""
    return department_meeting_rates(read_stored_table(spark, meetings_path, fmt=fmt),
                                    read_stored_table(spark, population_path, fmt=fmt))


def clean_population_to_table(spark: SparkSession, csv_path: str, table_path: str, code_col: str,
                              count_cols: Sequence[str], drop: Sequence[str] = ("_c9",),
                              fmt: str = "parquet") -> DataFrame:
    """Read the export (header CSV, inferred types), clean it and replace the stored table.

    Unnamed header cells are read as ``_c<position>``; ``drop`` names those to remove.
    """
    raw = read_csv(spark, csv_path, header=True, infer_schema=True)
    overwrite_table(clean_population(raw, code_col, count_cols, drop=drop), table_path, fmt=fmt)
    return read_stored_table(spark, table_path, fmt=fmt)
