import contextlib
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.arrays import zip_with_default
from quarry.functions.schedule import is_open
from quarry.operators.nested import flatten_nested, nested_join
from quarry.plans import libraries as L
from quarry.plans import meetings as M
from quarry.plans import purchases as P
from quarry.plans import states as SS
from tests.compare import normalized

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_native_jobs_run_no_python(spark, tables_dir):
    for df in (L.libraries_open_at_query(spark, tables_dir), P.order_statistics_query(spark, tables_dir),
               M.meeting_duration_by_type_query(spark, tables_dir), SS.state_summary_query(spark, tables_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


def test_top_k_has_no_global_sort(spark, tables_dir):
    for df in (P.top_customers_by_revenue_query(spark, tables_dir), M.top_meeting_authors_query(spark, tables_dir)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan.lower()


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(M.top_meeting_authors_query(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(authorId)]" in plan
    assert "ReadSchema: struct<id:string,authorId:string,createdAt:timestamp>" in plan


def test_flattened_nested_join_is_the_plain_join(spark, tables_dir):
    exports = spark.read.parquet(f"{tables_dir}/restaurant_exports.parquet").select("OBJECTID", "HSISID")
    inspections = spark.read.parquet(f"{tables_dir}/inspections.parquet")
    flat = flatten_nested(nested_join(exports, inspections, "HSISID", "business_id", "i"))
    plain = exports.join(inspections, exports.HSISID == inspections.business_id).select(
        "OBJECTID", "HSISID", *[F.col(c).alias(f"i_{c}") for c in inspections.columns])
    assert normalized(flat.collect()) == normalized(plain.collect())


arrays = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), max_size=5))


@SETTINGS
@given(st.lists(st.tuples(arrays, arrays), min_size=1, max_size=8))
def test_zip_with_default_matches_model(spark, pairs):
    df = spark.createDataFrame(pairs, "a array<int>, b array<int>")
    got = [r.s for r in df.select(zip_with_default(F.col("a"), F.col("b")).alias("s")).collect()]
    want = []
    for a, b in pairs:
        if a is None or b is None:
            want.append(None)
            continue
        n = max(len(a), len(b))
        want.append([(a[i] + b[i]) if i < len(a) and i < len(b) and a[i] is not None and b[i] is not None else -1
                     for i in range(n)])
    assert got == want


hhmm = st.tuples(st.integers(0, 23), st.integers(0, 59)).map(lambda t: f"{t[0]:02d}:{t[1]:02d}")
schedule = st.one_of(
    st.none(), st.sampled_from(["Closed", " CLOSED ", "", "9-5", "09:00 - 17:00", "by appointment"]),
    st.lists(st.tuples(hhmm, hhmm).map(lambda t: f"{t[0]}-{t[1]}"), min_size=1, max_size=3).map(" and ".join))


@SETTINGS
@given(st.lists(st.tuples(schedule, st.integers(0, 6), st.integers(0, 86399)), min_size=1, max_size=10))
def test_is_open_matches_model(spark, cases):
    from tests.test_domains import _is_open_model

    monday = dt.datetime(2019, 3, 11)
    rows = [(text, monday + dt.timedelta(days=d, seconds=s)) for text, d, s in cases]
    df = spark.createDataFrame(rows, "h string, at timestamp")
    got = [r.o for r in df.select(is_open([F.col("h")] * 7, F.col("at")).alias("o")).collect()]
    assert got == [_is_open_model(text, at) for text, at in rows]


graphs = st.integers(1, 25).flatmap(lambda n: st.lists(
    st.one_of(st.none(), st.integers(1, n + 3)), min_size=n, max_size=n))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_resolve_roots_matches_walk_on_random_graphs(spark, parent_list):
    from quarry.operators.graph import resolve_roots
    from tests.test_operators import _walk

    parents = {i + 1: p for i, p in enumerate(parent_list)}
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.root_id, r.depth, r.status) for r in resolve_roots(df, "id", "parent").collect()}
    assert got == _walk(parents)


def test_command_line_lists_jobs(capsys):
    from quarry.__main__ import available_jobs, main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "order_statistics" in listed and "campus_root_institution" in listed
    assert listed == list(available_jobs())


def test_results_do_not_depend_on_session_time_zone(spark, tables_dir):
    from quarry.plans import attendance as A

    queries = [M.meetings_daily_counts_query, M.epoch_timestamps_query, M.meeting_duration_by_type_query,
               M.top_meeting_authors_query, A.attendance_daily_rate_query, L.libraries_open_at_query]
    base = [normalized(q(spark, tables_dir).collect()) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for q, want in zip(queries[:-1], base[:-1]):
            assert normalized(q(spark, tables_dir).collect()) == want, q.__name__
        # probe times are wall-clock times: the answers per library and probe stay the same
        opened = [(r[0], r[1], r[3]) for r in L.libraries_open_at_query(spark, tables_dir).collect()]
        assert sorted(opened, key=repr) == sorted([(r[0], r[1], r[3]) for r in base[-1]], key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
