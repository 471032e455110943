"""Streaming jobs over folders of Parquet files.

Every micro-batch writes its own partial aggregates to a folder of its own, ``batch=N`` below the output table,
and the reports add them up on reading. A batch that is repeated after a stop replaces only its own folder, so no row is
lost or counted twice, and rows count however late they arrive. No state is kept and nothing stored is rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.attendance import master_rows
from quarry.plans.meetings import MEETINGS_SCHEMA, clean_meetings
from quarry.sources.tables import read_stored_table

ATTENDANCE_RAW_SCHEMA = T.StructType([
    T.StructField("school_id", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("school_year", T.StringType()), T.StructField("enrolled", T.IntegerType()),
    T.StructField("present", T.IntegerType()), T.StructField("absent", T.IntegerType()),
    T.StructField("released", T.IntegerType()),
])


def watch(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear in ``folder``, oldest first.

    A micro-batch takes all new files unless ``files_per_batch`` sets a limit.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def _run(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool):
    """Start a query that stores ``partial`` of every micro-batch in the batch's own folder."""
    def store(batch: DataFrame, number: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{table}/batch={number}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def meetings_per_department_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                                   available_now: bool = True, files_per_batch: int | None = None):
    """Count meetings per organiser department as they arrive; ``department_counts`` reports. Returns the query."""
    def count(batch: DataFrame) -> DataFrame:
        return clean_meetings(batch).groupBy("authorDept").agg(F.count(F.lit(1)).alias("n"))

    return _run(watch(spark, folder, MEETINGS_SCHEMA, files_per_batch), count, table, checkpoint, available_now)


def department_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per organiser department so far."""
    return read_stored_table(spark, table).groupBy("authorDept").agg(F.sum("n").alias("COUNT"))


def meetings_hourly_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None):
    """Count rows per UTC hour of creation and meeting id as they arrive; ``hourly_counts`` reports. Returns the query."""
    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("createdAt", "1 hour").alias("w"), "id").agg(F.count(F.lit(1)).alias("n")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "n")

    return _run(watch(spark, folder, MEETINGS_SCHEMA, files_per_batch), count, table, checkpoint, available_now)


def hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per hour: rows, and distinct meeting ids that are not null."""
    return read_stored_table(spark, table).groupBy("window_start", "window_end").agg(
        F.sum("n").alias("meetings"), F.count_distinct("id").alias("distinct_ids"))


def attendance_by_school_year_stream(spark: SparkSession, folder: str, table: str, checkpoint: str,
                                     available_now: bool = True, files_per_batch: int | None = None):
    """Sum attendance per school and year as files arrive; ``attendance_statistics`` reports. Returns the query."""
    def add(batch: DataFrame) -> DataFrame:
        counts = ("enrolled", "present", "absent")
        return master_rows(batch).groupBy("schoolId", "schoolYear").agg(
            *[F.sum(c).alias(f"sum_{c}") for c in counts], *[F.count(c).alias(f"n_{c}") for c in counts],
            F.max("enrolled").alias("max_enrolled"), F.min("absent").alias("min_absent"))

    return _run(watch(spark, folder, ATTENDANCE_RAW_SCHEMA, files_per_batch), add, table, checkpoint, available_now)


def attendance_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Per school and year: mean enrolled, present and absent, greatest enrolled, least absent."""
    def mean(c: str) -> Column:
        return F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"avg_{c}")

    return read_stored_table(spark, table).groupBy("schoolId", "schoolYear").agg(
        mean("enrolled"), mean("present"), mean("absent"), F.max("max_enrolled").alias("max_enrolled"),
        F.min("min_absent").alias("min_absent"))


def run_to_end(query) -> None:
    """Wait for an available-now query to process everything, then surface any error."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
