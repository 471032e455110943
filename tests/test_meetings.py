import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.versions import with_table_order
from quarry.plans import meetings as M
from quarry.sources import tables
from quarry.sources.files import write_json
from tests.compare import assert_same_rows

QUERIES = [
    (M.title_keyword_match_query, M.TITLE_KEYWORD_MATCH_SQL),
    (M.meetings_geocoded_rate_query, M.MEETINGS_GEOCODED_RATE_SQL),
    (M.epoch_timestamps_query, M.EPOCH_TIMESTAMPS_SQL),
    (M.meeting_duration_by_type_query, M.MEETING_DURATION_BY_TYPE_SQL),
    (M.top_meeting_authors_query, M.TOP_MEETING_AUTHORS_SQL),
    (M.meetings_daily_counts_query, M.MEETINGS_DAILY_COUNTS_SQL),
    (M.distinct_meetings_query, M.DISTINCT_MEETINGS_SQL),
    (M.validate_meetings_query, M.VALIDATE_MEETINGS_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, duck, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_clean_zip_codes(spark):
    zips = [" 13002 ", "06100", "999", "1000", "75001", "99998", "99999", "100000", "2A004", "abc", "",
            "-1", "75O11", None, "2147483648"]
    df = spark.createDataFrame([(z,) for z in zips], "authorZipCode string")
    got = [(r.authorZipCode, r.authorDept) for r in M.clean_meetings(df).collect()]
    assert got == [(13002, 13), (6100, 6), (None, None), (1000, 1), (75001, 75), (99998, 99),
                   (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (None, None)]


def test_clean_to_table_and_reports(spark, duck, tables_dir, workdir):
    src = spark.read.parquet(f"{tables_dir}/meetings.parquet")
    write_json(src, f"{workdir}/feed")
    stored, n = M.clean_meetings_to_table(spark, f"{workdir}/feed", f"{workdir}/table")
    assert n == src.count()
    assert_same_rows(stored, duck, M.CLEAN_MEETINGS_SQL)
    # a second run replaces, never appends
    stored, n2 = M.clean_meetings_to_table(spark, f"{workdir}/feed", f"{workdir}/table")
    assert n2 == n
    assert_same_rows(M.meetings_per_department(stored), duck, M.MEETINGS_PER_DEPARTMENT_SQL, ordered=True)
    assert_same_rows(M.meetings_per_organizer(stored), duck, M.MEETINGS_PER_ORGANIZER_SQL, ordered=True)


def test_json_files_can_be_compressed(spark, workdir):
    write_json(spark.range(5), f"{workdir}/small", compression="gzip")
    found = spark.read.json(f"{workdir}/small")
    assert found.count() == 5 and all(f.endswith(".json.gz") for f in found.inputFiles())


def test_upsert_in_two_runs_equals_latest(spark, duck, tables_dir, workdir):
    src = with_table_order(spark.read.parquet(f"{tables_dir}/meetings.parquet"))
    path = f"{workdir}/upsert"
    later = src.where(F.col("_table_order.row") >= 1500)
    earlier = src.where(F.col("_table_order.row") < 1500)
    M.upsert_meetings(spark, later, path, buckets=8)      # arrives out of order
    M.upsert_meetings(spark, earlier, path, buckets=8)
    M.upsert_meetings(spark, later, path, buckets=8)      # a rerun changes nothing
    assert_same_rows(M.read_upserted(spark, path), duck, M.MEETINGS_UPSERT_SQL)


def test_history_in_several_runs_equals_one(spark, duck, tables_dir, workdir):
    src = with_table_order(spark.read.parquet(f"{tables_dir}/meetings.parquet"))
    path = f"{workdir}/history"
    for part in (src.where("_table_order.row >= 1500"), src.where("_table_order.row < 1500"), src):  # late rows, a rerun
        M.add_to_history(spark, part, path, buckets=8)
    assert_same_rows(M.read_history(spark, path), duck, M.MEETINGS_HISTORY_SQL)


def test_upsert_tie_goes_to_the_later_run(spark, workdir):
    def batch(title, file):
        return spark.sql(f"SELECT 'm1' AS id, TIMESTAMP '2024-01-01' AS updatedAt, '{title}' AS title, "
                         f"named_struct('file', '{file}', 'row', 0L) AS _table_order")

    path = f"{workdir}/ties"
    M.upsert_meetings(spark, batch("first", "z"), path, buckets=8, run=1)
    M.upsert_meetings(spark, batch("second", "a"), path, buckets=8, run=2)
    M.upsert_meetings(spark, batch("first", "z"), path, buckets=8, run=1)    # a repeated run
    assert [r.title for r in M.read_upserted(spark, path).collect()] == ["second"]


def test_merge_survives_a_stop_while_the_table_is_replaced(spark, workdir, monkeypatch):
    def merge(low, high, version):
        rows = spark.range(low, high).selectExpr("id", "id % 3 AS part", f"{version} AS version")
        tables.merge_into(spark, rows, path, ["id"], [F.col("version")], partition_by=["part"])

    def stop(*_):
        """One partition has lost its rows when the run ends."""
        spark.range(0).selectExpr("id", "1 AS version").write.mode("overwrite").parquet(f"{path}/part=0")
        raise KeyboardInterrupt

    path = f"{workdir}/stopped"
    merge(0, 30, 1)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_put_merge", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(10, 40, 2)
    merge(40, 41, 3)
    found = {r.id: r.version for r in spark.read.parquet(path).collect()}
    assert found == {i: 1 if i < 10 else 2 if i < 40 else 3 for i in range(41)}


def test_validate_job_quarantines_and_counts_broken_lines(spark, workdir):
    path = f"{workdir}/feed"
    import os
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w") as fh:
        # made-up records for the test, one of them cut short
        fh.write('{"id": "a", "authorId": "u", "createdAt": "2019-01-01 10:00:00", "startAt": "2019-01-02 10:00:00"}\n')
        fh.write('{"id": "b", "createdAt": "2019-01-01 10:00:00"}\n')
        fh.write('{"id": "c", "authorId": "u", "createdAt": "2019-01-0\n')
    failing, broken = M.validate_meetings_job(spark, path, f"{workdir}/out")
    assert broken == 1
    assert [(r.id, r.missing) for r in failing.collect()] == [("b", ["authorId", "startAt"])]
    passed = M.passed_meetings(spark, f"{workdir}/out")
    assert [r.id for r in passed.collect()] == ["a"] and passed.columns == M.MEETINGS_SCHEMA.names


def test_bernoulli_sample_size_and_repeatability(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/meetings.parquet")
    n = df.count()
    a = M.bernoulli_sample(df, 0.1, seed=7)
    b = M.bernoulli_sample(df, 0.1, seed=7)
    k = a.count()
    assert abs(k - n * 0.1) <= 4 * (n * 0.09) ** 0.5 + 1
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(df).count() == 0


def test_approx_distinct_within_tolerance(spark, duck, tables_dir):
    got = {r.authorDept: r.authors for r in M.approx_distinct_authors_per_department_query(spark, tables_dir).collect()}
    exact = {r.authorDept: r.n for r in M.clean_meetings(spark.read.parquet(f"{tables_dir}/meetings.parquet"))
             .groupBy("authorDept").agg(F.count_distinct("authorId").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.1 * v, 2 if v < 20 else 0)


def test_epoch_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2019, 3, 11, 14, 30, 0, tzinfo=dt.timezone.utc),)], "createdAt timestamp")
        df = df.withColumn("id", F.lit("x"))
        got = M.epoch_timestamps(df).collect()[0]
        assert got.created_epoch == 1552314600 and got.created_text == "2019-03-11 14:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_small_upsert_rewrites_only_touched_buckets(spark, tables_dir, workdir):
    import os

    src = with_table_order(spark.read.parquet(f"{tables_dir}/meetings.parquet"))
    path = f"{workdir}/bucketed"
    M.upsert_meetings(spark, src, path, buckets=16)
    before = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith(M.BUCKET_COL)}
    one_id = src.select("id").first().id
    M.upsert_meetings(spark, src.where(F.col("id") == one_id), path, buckets=16)
    after = {d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith(M.BUCKET_COL)}
    assert len(before) == 16 and sum(before[d] != after[d] for d in before) == 1


def test_validation_of_clean_and_of_broken_feeds(spark, workdir):
    good = '{"id": "a", "authorId": "b", "createdAt": "2020-01-01 00:00:00", "startAt": "2020-01-02 00:00:00"}'
    for name, line, failing in (("clean", good, 0), ("broken", '{"id": "a"}', 1)):
        with open(f"{workdir}/{name}.json", "w") as fh:
            fh.write(line + "\n")
        rows, unparseable = M.validate_meetings_job(spark, f"{workdir}/{name}.json", f"{workdir}/{name}-out")
        assert (rows.count(), unparseable) == (failing, 0)
        assert M.passed_meetings(spark, f"{workdir}/{name}-out").count() == 1 - failing
