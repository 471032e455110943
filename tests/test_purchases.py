import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.reuse import partition_sizes, repartition_profile
from quarry.plans import purchases as P
from quarry.sources.files import write_csv
from tests.compare import assert_same_rows

QUERIES = [
    (P.order_statistics_query, P.ORDER_STATISTICS_SQL),
    (P.loyalty_points_query, P.LOYALTY_POINTS_SQL),
    (P.points_floor_aggregate_query, P.POINTS_FLOOR_AGGREGATE_SQL),
    (P.top_customers_by_revenue_query, P.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (P.purchases_state_totals_query, P.PURCHASES_STATE_TOTALS_SQL),
    (P.customer_retention_query, P.CUSTOMER_RETENTION_SQL),
    (P.repartition_profile_query, P.REPARTITION_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, duck, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def _lines(spark):
    rows = [
        (1, "Ann", "Lee", "CA", 1, 10.5, dt.datetime(2020, 1, 1)),
        (2, "Ann", "Lee", "CA", 7, 1.25, dt.datetime(2020, 1, 2)),
        (2, "Ann", "Lee", "CA", 7, 1.25, dt.datetime(2020, 1, 2)),   # exact repeat
        (3, "Ann", "Lee", " ca", None, None, dt.datetime(2020, 1, 3)),  # padded state
        (4, "Bob", None, None, 3, -2.0, dt.datetime(2020, 1, 4)),
        (5, "Bob", None, None, 0, None, dt.datetime(2020, 1, 5)),
    ]
    return spark.createDataFrame(rows, P.PURCHASES_SCHEMA)


def test_points_cap_and_floor_disagree_on_small_and_null(spark):
    df = _lines(spark)
    cap = {(r.firstName, r.state): r.point for r in P.loyalty_points(df).collect()}
    floor = {(r.firstName, r.state): r.point for r in P.points_floor_aggregate(df).collect()}
    assert cap[("Ann", "CA")] == 1 + 3 + 3
    assert floor[("Ann", "CA")] == 3 + 7 + 7
    assert cap[("Ann", " ca")] is None          # a null quantity scores nothing capped
    assert floor[("Ann", " ca")] == 3           # and 3 under the floor
    assert floor[("Bob", None)] == 3 + 3


def test_state_totals_normalise_case_and_padding(spark):
    got = {r.state_code: r for r in P.purchases_state_totals(_lines(spark)).collect()}
    assert got["CA"].lines == 4 and got["CA"].customers == 1
    assert got[None].customers == 1 and got[None].quantity == 3
    assert got[None].revenue == -2.0


def test_sql_text_equals_api(spark, tables_dir):
    df = P.typed_purchases(spark.read.parquet(f"{tables_dir}/purchases.parquet"))
    api = P.order_statistics(df)
    sql = P.order_statistics_sql(spark, df)
    assert api.exceptAll(sql).count() == 0 and sql.exceptAll(api).count() == 0


def test_csv_source_round_trip_keeps_padding_and_nulls(spark, workdir):
    df = _lines(spark)
    write_csv(df, f"{workdir}/lines")
    back = P.read_purchases_csv(spark, f"{workdir}/lines")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    got = P.order_statistics_job(spark, f"{workdir}/lines")
    assert got.exceptAll(P.order_statistics(df)).count() == 0


def test_top_customers_ties_and_fewer_rows(spark):
    got = P.top_customers_by_revenue(_lines(spark)).collect()
    assert [r["rank"] for r in got] == [1, 2]
    assert got[0].firstName == "Ann" and got[0].total_revenue == 13.0


def test_repartition_is_balanced(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/purchases.parquet")
    spread, report = repartition_profile(df, 4)
    sizes = [r.rows for r in partition_sizes(spread).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert report.collect()[0].asDict() == {"partitions": 4, "total": df.count()}


def test_quantiles_within_tolerance(spark, duck, tables_dir):
    got = {r.state: (r.p50, r.p90) for r in P.approx_revenue_quantiles_per_state_query(spark, tables_dir).collect()}
    rows = duck.execute("SELECT state, list(revenue ORDER BY revenue) FROM purchases "
                        "WHERE revenue IS NOT NULL GROUP BY state").fetchall()
    assert len(rows) == len(got)
    for state, values in rows:
        n = len(values)
        for q, est in zip((0.5, 0.9), got[state]):
            exact = next(v for i, v in enumerate(values) if i + 1 >= q * n)
            assert est in values
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_orc_round_trip(spark, tables_dir, workdir):
    df = spark.read.parquet(f"{tables_dir}/purchases.parquet")
    back = P.orc_roundtrip(spark, df, f"{workdir}/orc")
    assert back.dtypes == df.dtypes
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_customer_names_to_table_replaces_content(spark, workdir):
    df = _lines(spark)
    write_csv(df, f"{workdir}/src")
    target = f"{workdir}/names"
    P.customer_names_to_table(spark, f"{workdir}/src", target)
    out = P.customer_names_to_table(spark, f"{workdir}/src", target)
    assert out.count() == 6
    names = {r.order_id: r.name for r in out.collect()}
    assert names[1] == "Lee, Ann" and names[4] is None


def test_csv_keeps_empty_text_apart_from_null(spark, workdir):
    from quarry.sources.files import read_csv

    df = spark.createDataFrame([("a", "", 1), ("b", None, None), ("c", " x ", 3)], "k string, v string, n int")
    write_csv(df, f"{workdir}/t")
    for kwargs in ({}, {"infer_schema": True}, {"schema": "k string, v string, n int"}):
        got = {r.k: (r.v, r.n) for r in read_csv(spark, f"{workdir}/t", **kwargs).collect()}
        assert got["a"][0] == "" and got["b"] == (None, None) and got["c"][0] == " x "
