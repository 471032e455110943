"""Streaming jobs: restart after a stop neither loses nor double-counts rows."""

import math

from pyspark.sql import functions as F

from quarry.operators.versions import ORDER_COL, with_table_order
from quarry.plans import attendance as A
from quarry.plans import meetings as M
from quarry.streaming import jobs as J
from tests.compare import normalized


def _write_chunks(spark, src, folder, first, last, chunks):
    df = with_table_order(spark.read.parquet(src))
    size = math.ceil(df.count() / chunks)
    row = F.col(f"{ORDER_COL}.row")
    for i in range(first, last):
        df.where((row >= i * size) & (row < (i + 1) * size)).drop(ORDER_COL).coalesce(1) \
            .write.mode("append").parquet(folder)


def test_department_counts_survive_restart(spark, tables_dir, workdir):
    src = f"{tables_dir}/meetings.parquet"
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    _write_chunks(spark, src, folder, 0, 2, 4)
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp))
    _write_chunks(spark, src, folder, 2, 4, 4)          # new files arrive while stopped
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp))
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp))   # nothing new: no change
    batch = M.clean_meetings(spark.read.parquet(src)).groupBy("authorDept").agg(F.count(F.lit(1)).alias("COUNT"))
    assert normalized(J.department_counts(spark, table).collect()) == normalized(batch.collect())


def test_hourly_counts_equal_batch(spark, tables_dir, workdir):
    src = f"{tables_dir}/meetings.parquet"
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    _write_chunks(spark, src, folder, 0, 3, 3)
    J.run_to_end(J.meetings_hourly_stream(spark, folder, table, cp))
    m = spark.read.parquet(src)
    w = F.window("createdAt", "1 hour")
    batch = m.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("meetings"), F.count_distinct("id").alias("d")) \
        .select(F.col("w.start"), F.col("w.end"), "meetings", "d")
    assert normalized(J.hourly_counts(spark, table).collect()) == normalized(batch.collect())


def test_attendance_stream_equals_batch(spark, tables_dir, workdir):
    src = f"{tables_dir}/attendance.parquet"
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    _write_chunks(spark, src, folder, 0, 3, 3)
    J.run_to_end(J.attendance_by_school_year_stream(spark, folder, table, cp))
    batch = A.attendance_by_school_year(A.master_rows(spark.read.parquet(src)))
    assert normalized(J.attendance_statistics(spark, table).collect()) == normalized(batch.collect())


def test_hourly_counts_keep_repeats_and_skip_null_ids(spark, workdir):
    from datetime import datetime

    from quarry.plans.meetings import MEETINGS_SCHEMA

    # Made-up rows: a repeated id, a row without an id, and a row three months late.
    def row(meeting_id, created):
        values = {f.name: None for f in MEETINGS_SCHEMA.fields}
        values.update(id=meeting_id, createdAt=created)
        return tuple(values[f.name] for f in MEETINGS_SCHEMA.fields)

    first = [row("a", datetime(2020, 3, 4, 10, 5)), row("a", datetime(2020, 3, 4, 10, 40)),
             row(None, datetime(2020, 3, 4, 10, 50)), row("b", datetime(2020, 6, 7, 9, 0))]
    late = [row("c", datetime(2020, 3, 4, 10, 59))]
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    spark.createDataFrame(first, MEETINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    J.run_to_end(J.meetings_hourly_stream(spark, folder, table, cp))
    spark.createDataFrame(late, MEETINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    J.run_to_end(J.meetings_hourly_stream(spark, folder, table, cp))
    got = {(r["window_start"], r["meetings"], r["distinct_ids"]) for r in J.hourly_counts(spark, table).collect()}
    assert got == {(datetime(2020, 3, 4, 10), 4, 2), (datetime(2020, 6, 7, 9), 1, 1)}


def test_department_counts_with_several_files_per_batch(spark, tables_dir, workdir):
    src = f"{tables_dir}/meetings.parquet"
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    _write_chunks(spark, src, folder, 0, 4, 4)
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp, files_per_batch=3))
    batch = M.clean_meetings(spark.read.parquet(src)).groupBy("authorDept").agg(F.count(F.lit(1)).alias("COUNT"))
    assert normalized(J.department_counts(spark, table).collect()) == normalized(batch.collect())


def test_repeated_batch_replaces_only_itself(spark, tables_dir, workdir):
    """A batch that was written but not committed runs again after a restart."""
    import os

    src = f"{tables_dir}/meetings.parquet"
    folder, table, cp = f"{workdir}/in", f"{workdir}/out", f"{workdir}/cp"
    _write_chunks(spark, src, folder, 0, 3, 3)
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp, files_per_batch=1))
    before = normalized(J.department_counts(spark, table).collect())
    for name in ("2", ".2.crc"):
        os.remove(f"{cp}/commits/{name}")
    J.run_to_end(J.meetings_per_department_stream(spark, folder, table, cp, files_per_batch=1))
    assert normalized(J.department_counts(spark, table).collect()) == before
