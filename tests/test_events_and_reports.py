"""Reports over events, sales, meetings, establishments and shipments against reference SQL, on clean and on odd tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import events, meetings, profiles, purchases, restaurants, shipments
from tests.compare import assert_same_rows, normalized


@pytest.fixture()
def views(both_dirs):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(both_dirs)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(both_dirs, f)}')")
    yield con
    con.close()


@pytest.mark.parametrize("query, sql", [
    (events.user_visits_query, events.USER_VISITS_SQL),
    (events.preceding_events_query, events.PRECEDING_EVENTS_SQL),
    (purchases.monthly_sales_report_query, purchases.MONTHLY_SALES_REPORT_SQL),
    (meetings.double_booked_meetings_query, meetings.DOUBLE_BOOKED_MEETINGS_SQL),
    (restaurants.nearest_establishment_query, restaurants.NEAREST_ESTABLISHMENT_SQL),
    (shipments.titles_shipped_together_query, shipments.TITLES_SHIPPED_TOGETHER_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_reports_match_reference_sql(spark, both_dirs, views, query, sql):
    assert_same_rows(query(spark, both_dirs), views, sql, digits=7)


def test_active_users_are_close_to_the_exact_counts(spark, both_dirs, views):
    found = {r.day: r[1:] for r in events.active_users_query(spark, both_dirs).collect()}
    exact = {r[0]: r[1:] for r in views.execute(events.ACTIVE_USERS_EXACT_SQL).fetchall()}
    assert found.keys() == exact.keys()
    for day, counts in exact.items():
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[day], counts)), day


def test_column_profiles_match_reference_sql(spark, both_dirs, views):
    expected = []
    for table in profiles.SOURCES:
        for column, kind, *_ in views.execute(f"DESCRIBE {table}").fetchall():
            blanks = f"""COUNT(*) FILTER (WHERE trim("{column}", ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = '')"""
            expected += views.execute(profiles.PROFILE_COLUMN_SQL.format(
                table=table, column=column, blanks=blanks if kind == "VARCHAR" else "NULL")).fetchall()
    assert normalized(profiles.source_quality_report_query(spark, both_dirs).collect()) == normalized(expected)


def test_events_of_another_type_on_earlier_days(spark):
    at = [dt.datetime(2024, 1, d, h) for d, h in ((1, 9), (1, 10), (2, 9), (4, 9), (4, 9), (5, 1))]
    rows = [(1, at[0], 7, "view"), (2, at[1], 7, "click"), (3, at[2], 7, "click"), (4, at[3], 7, "click"), (5, at[4], 7, "view"),
            (6, at[5], 7, "view"), (7, at[5], 7, None), (8, None, 7, "view"), (9, at[5], None, "view")]
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    found = {r.event_id: r.previous_id for r in events.preceding_events(table).collect()}
    assert found == {1: None, 2: 1, 3: 1, 4: 1, 5: 3, 6: 4, 7: None, 8: None, 9: None}
    visits = events.user_visits(table.where("event_id < 4").withColumn("ts", F.expr("TIMESTAMP_NTZ'2024-01-01 23:40:00' + make_dt_interval(0, 0, event_id * 20)")))
    assert [r[3:] for r in visits.collect()] == [(1, 3, 0)]


def test_neighbours_across_the_180th_meridian_and_at_a_pole(spark):
    feed = spark.createDataFrame([(i, {"geolocation": g}) for i, g in (("a", [10.0, 179.999]), ("b", [89.9999, 0.0]), ("c", [1.0]), ("d", None))],
                                 "recordid string, fields struct<geolocation: array<double>>")
    exports = spark.createDataFrame([("x", "10.0", "-179.999"), ("y", "89.9999", "180"), ("z", None, "1"), ("x2", "10.0", "-179.999")],
                                    "HSISID string, Y string, X string")
    found = {r.recordid: (r.nearest_id, round(r.distance_m)) for r in restaurants.nearest_establishment(feed, exports).collect()}
    assert found == {"a": ("x", 219), "b": ("y", 22)}
