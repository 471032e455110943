import datetime as dt
import json
import os
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quarry.functions.registry import register_functions
from quarry.plans import attendance as A
from quarry.plans import libraries as L
from quarry.plans import populations as POP
from quarry.plans import replication as REP
from quarry.plans import restaurants as R
from quarry.plans import shipments as S
from quarry.plans import staff as ST
from quarry.plans import states as SS
from quarry.sources.files import read_csv, write_csv, write_json
from tests.compare import normalized

RANGE = re.compile(r"^\d{2}:\d{2}-\d{2}:\d{2}( and \d{2}:\d{2}-\d{2}:\d{2})*$")


def _is_open_model(text, at: dt.datetime, precision="minute"):
    if text is None:
        return None
    if text.strip().lower() == "closed":
        return False
    if not RANGE.match(text):
        return None
    now = at.hour * 3600 + at.minute * 60 + at.second
    for part in text.split(" and "):
        h1, m1, h2, m2 = int(part[0:2]), int(part[3:5]), int(part[6:8]), int(part[9:11])
        if precision == "hour":
            m1 = m2 = 0
        if h1 * 3600 + m1 * 60 <= now <= h2 * 3600 + m2 * 60:
            return True
    return False


def test_is_open_fixtures(spark):
    register_functions(spark)
    rows = [("09:45-16:30", "2019-03-11 09:15:00"), ("09:45-16:30", "2019-03-11 16:15:00"),
            ("09:45-16:30", "2019-03-11 16:30:00"), ("CLOSED", "2019-03-11 10:00:00"),
            (None, "2019-03-11 10:00:00"), ("junk", "2019-03-11 10:00:00"), ("18:00-02:00", "2019-03-11 23:00:00"),
            (" closed ", "2019-03-11 10:00:00"), ("", "2019-03-11 10:00:00"),
            ("08:00-12:00 and 13:00-17:00", "2019-03-11 12:30:00"), ("09:00 - 17:00", "2019-03-11 10:00:00"),
            ("Closed\t", "2019-03-11 10:00:00"), ("\u00a0closed\n", "2019-03-11 10:00:00")]
    df = spark.createDataFrame(rows, "h string, t string").withColumn("at", F.to_timestamp("t"))
    days = [F.col("h")] * 6 + [F.lit("Closed")]
    from quarry.functions.schedule import is_open
    got = df.select(is_open(days, F.col("at")).alias("m"), is_open(days, F.col("at"), "hour").alias("h"),
                    F.call_function("is_open", *days, F.col("at")).alias("f")).collect()
    minute = [r.m for r in got]
    assert minute == [False, True, True, False, None, None, False, False, None, False, None, False, False]
    assert [r.h for r in got][:3] == [True, False, False]
    assert [r.f for r in got] == minute


def test_libraries_three_ways_agree_with_model(spark, both_dirs):
    libs = spark.read.parquet(f"{both_dirs}/libraries.parquet")
    api = L.libraries_open_at(spark, libs)
    cols = L.libraries_open_at_columns(libs)
    sql = L.libraries_open_at_sql(spark, libs)
    a = normalized(api.collect())
    assert a == normalized(cols.collect()) == normalized(sql.collect())
    probes = L.probe_datetimes()
    expected = []
    for r in libs.collect():
        for p in probes:
            wd = p.weekday()
            text = "Closed" if wd == 6 else r[L.WEEKDAY_COLUMNS[wd]]
            expected.append((r.library_id, r.Name, p, _is_open_model(text, p)))
    assert a == normalized(expected)
    counts = {r.probe: r for r in L.library_open_counts(api).collect()}
    n = libs.count()
    for r in counts.values():
        assert r.open_count + r.closed_count + r.unknown_count == n
    assert counts[probes[2]].closed_count == n


def test_cp1252_header_and_values(spark, workdir):
    path = f"{workdir}/lib.csv"
    with open(path, "wb") as fh:
        # made-up rows for the test, encoded as Windows-1252 (euro sign and curly quotes)
        fh.write("library_id,Name,Opening_Hours_Monday\n1,Café € ‘x’,Closed\n".encode("cp1252"))
    df = read_csv(spark, path, header=True, encoding="cp1252")
    assert df.collect()[0].Name == "Café € ‘x’"


def test_enrollment_trend_is_exact(spark, both_dirs):
    import duckdb

    got = {r.schoolYear: (r.enrolled, r.delta) for r in A.enrollment_trend_query(spark, both_dirs).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW attendance AS SELECT * FROM read_parquet('{both_dirs}/attendance.parquet')")
    rows = con.execute(f"""SELECT schoolYear, SUM(enrolled), COUNT(enrolled) FROM ({A.ATTENDANCE_MASTER_SQL})
                            GROUP BY schoolId, schoolYear HAVING COUNT(enrolled) > 0""").fetchall()
    sums = {}
    for year, s, c in rows:
        sums[year] = sums.get(year, Fraction(0)) + Fraction(int(s), int(c))
    floors = {y: v.__floor__() for y, v in sums.items()}
    peak = max(floors.values())
    assert got == {y: (v, peak - v) for y, v in floors.items()}


def test_enrollment_trend_integer_sum_of_thirds(spark):
    rows = [("a", "2019", 1), ("a", "2019", 1), ("a", "2019", 2),     # mean 4/3
            ("b", "2019", 2), ("b", "2019", 3), ("b", "2019", 3)]     # mean 8/3 -> total exactly 4
    df = spark.createDataFrame([(s, dt.date(2019, 1, i + 1), y, e, 0, 0, 0) for i, (s, y, e) in enumerate(rows)],
                               A.MASTER_SCHEMA)
    assert [(r.enrolled, r.delta) for r in A.enrollment_trend(df).collect()] == [(4, 0)]


def test_master_from_layout_files_equals_rule(spark, tables_dir, workdir):
    raw = spark.read.parquet(f"{tables_dir}/attendance.parquet")
    slash = F.col("date").contains("/")
    write_csv(raw.where(slash), f"{workdir}/2015")
    write_csv(raw.where(~slash & F.col("school_year").isNull()).drop("school_year"), f"{workdir}/2018")
    write_csv(raw.where(~slash & F.col("school_year").isNotNull()), f"{workdir}/other")
    master, n, schools = A.attendance_master_job(
        spark, {k: f"{workdir}/{k}" for k in ("2015", "2018", "other")})
    try:
        rule = A.master_rows(raw)
        assert n == raw.count() and schools == raw.select("school_id").distinct().count()
        assert master.exceptAll(rule).count() == 0 and rule.exceptAll(master).count() == 0
    finally:
        master.unpersist()


def test_balance_check_sql_equals_api(spark, tables_dir):
    df = spark.read.parquet(f"{tables_dir}/attendance.parquet")
    api = A.attendance_balance_check(spark, df)
    sql = A.attendance_balance_check_sql(spark, df)
    assert api.exceptAll(sql).count() == 0 and sql.exceptAll(api).count() == 0


def test_state_reports_agree_in_every_mode(spark, tables_dir):
    cities = spark.read.parquet(f"{tables_dir}/cities.parquet")
    baseline = {k: normalized(v.collect()) for k, v in SS.state_reports(cities, "none").items()}
    for mode in ("cache", "eager_checkpoint", "lazy_checkpoint"):
        reports = SS.state_reports(cities, mode)
        assert {k: normalized(v.collect()) for k, v in reports.items()} == baseline
        reports["state_summary"].unpersist()


def test_state_summary_from_semicolon_csv(spark, tables_dir, workdir):
    cities = spark.read.parquet(f"{tables_dir}/cities.parquet")
    write_csv(cities, f"{workdir}/cities", sep=";")
    from_csv = SS.state_summary(SS.read_cities_csv(spark, f"{workdir}/cities"))
    assert normalized(from_csv.collect()) == normalized(SS.state_summary(cities).collect())


def test_shipment_lines_and_book_count(spark, tables_dir, workdir):
    ships = spark.read.parquet(f"{tables_dir}/shipments.parquet")
    lines = S.shipment_lines(ships)
    expected = sum(len(r.books or []) for r in ships.select("books").collect())
    assert lines.count() == expected
    assert S.book_count(spark, lines).collect()[0].bookCount == expected


def test_multiline_json_documents(spark, workdir):
    os.makedirs(f"{workdir}/docs")
    with open(f"{workdir}/docs/a.json", "w") as fh:
        # made-up shipment documents for the test
        json.dump([{"shipment_id": 1, "supplier": {"name": "P"}, "customer": {"name": "C"},
                    "books": [{"qty": 2, "title": "T"}, {"qty": None, "title": "U"}],
                    "shipped_at": "2020-01-02 03:04:05"},
                   {"shipment_id": 2, "supplier": None, "customer": {"name": "D"}, "books": [],
                    "shipped_at": "2020-01-02 03:04:05.000001"}], fh, indent=2)
    lines, count = S.shipment_lines_job(spark, f"{workdir}/docs")
    assert count.collect()[0].bookCount == 2
    assert sorted((r.title, r.qty) for r in lines.collect()) == [("T", 2), ("U", None)]
    totals = {r.supplier_name: r for r in S.shipment_totals_per_supplier(S.read_shipments_json(spark, f"{workdir}/docs")).collect()}
    assert totals[None].shipments == 1 and totals[None].lines == 0 and totals[None].quantity is None
    assert totals["P"].lines == 2 and totals["P"].quantity == 2 and totals["P"].titles == 2


def test_avro_round_trip(spark, tables_dir, workdir):
    ships = spark.read.parquet(f"{tables_dir}/shipments.parquet")
    back = S.avro_roundtrip(spark, ships, f"{workdir}/avro")
    assert back.schema.simpleString() == ships.schema.simpleString()
    assert back.exceptAll(ships).count() == 0 and ships.exceptAll(back).count() == 0


def test_fact_sheets_match_brute_force(spark, both_dirs):
    exports = spark.read.parquet(f"{both_dirs}/restaurant_exports.parquet")
    inspections = spark.read.parquet(f"{both_dirs}/inspections.parquet")
    got = {r.OBJECTID: [tuple(c) for c in r.inspections] for r in R.fact_sheets(exports, inspections).collect()}
    by_key = {}
    for r in inspections.collect():
        by_key.setdefault(r.business_id, []).append(tuple(r))
    key = lambda t: tuple((v is not None, v) for v in t)
    expected = {r.OBJECTID: sorted(by_key[r.HSISID], key=key) for r in exports.collect() if r.HSISID in by_key}
    assert got == expected


def test_xml_hand_written(spark, workdir):
    os.makedirs(f"{workdir}/xml")
    with open(f"{workdir}/xml/a.xml", "w") as fh:
        # made-up establishment records for the test, with escaped text and a missing child
        fh.write("<rows><row><OBJECTID>1</OBJECTID><NAME>A &amp; B &lt;C&gt;</NAME><CITY>RALEIGH </CITY></row>"
                 "<row><OBJECTID>2</OBJECTID></row></rows>")
    got = {r.OBJECTID: r for r in R.read_exports_xml(spark, f"{workdir}/xml").collect()}
    assert got["1"].NAME == "A & B <C>" and got["1"].CITY == "RALEIGH " and got["2"].NAME is None


def test_feed_from_inferred_json(spark, tables_dir, duck, workdir):
    feed = spark.read.parquet(f"{tables_dir}/restaurant_feed.parquet")
    write_json(feed, f"{workdir}/feed")
    got = R.normalize_feed(R.read_feed_json(spark, f"{workdir}/feed"))
    assert normalized(got.collect()) == normalized(duck.execute(R.NORMALIZE_RESTAURANT_FEED_SQL).fetchall())


def test_staff_records_and_json(spark):
    staff = spark.createDataFrame([
        (1, "N1", json.dumps({"employee": [{"name": {"firstName": "A", "lastName": "N1"},
                                            "address": {"street": "Street 7", "unit": "Unit 7", "city": "N1"}},
                                           {"name": {"firstName": "B", "lastName": None},
                                            "address": {"street": "Street 8", "unit": None, "city": "N1"}}]})),
        (2, "N2", json.dumps({"employee": []}))], "n_nationkey int, n_name string, emp_json string")
    recs = ST.employee_records(spark, staff).orderBy("emp_name").collect()
    assert [(r.emp_name, r.emp_address, r.emp_city) for r in recs] == [
        (None, None, "N1"), ("A N1", "Street 7 Unit 7", "N1")]
    docs = {r.n_nationkey: json.loads(r.json) for r in ST.employee_rows_to_json(spark, staff).collect()}
    assert docs[2] == {"n_nationkey": 2, "n_name": "N2", "employee": []}
    assert docs[1]["employee"][1]["name"]["lastName"] is None


def test_population_rankings(spark):
    pop = spark.createDataFrame([("g%02d" % i, i, i / 10.0, i / 10.0 + (2.0 if i % 2 else -0.5)) for i in range(30)]
                                + [(None, 99, 0.0, 5.0), ("g00", 100, 0.0, -0.5)],
                                "geo string, c_custkey long, yr1980 double, yr2010 double")
    t = POP.threshold_ranking(spark, pop, view="pop_test").collect()
    below = [r.geo for r in t if r.ranking == "below"]
    assert below == [None, "g00", "g00", "g01", "g02"]   # null geo sorts first
    assert [r["rank"] for r in t if r.ranking == "at_least"] == [1, 2, 3, 4, 5]
    ch = POP.population_change(pop).collect()
    growth = [r for r in ch if r.ranking == "growth"]
    assert all(r.evolution > 999999 for r in growth) and all(r.geo is not None for r in ch)
    assert [r.evolution for r in ch if r.ranking == "decline"][0] == -500000


def test_interval_midpoint_modes(spark, tables_dir):
    li = spark.read.parquet(f"{tables_dir}/lineitem.parquet")
    n = li.count()
    full = REP.interval_midpoint(li, "l_discount", "l_tax", 3, "default")
    assert full.count() == 3 * n
    assert full.columns[-3:] == ["avg", "lcl2", "ucl2"] and "lcl" in full.columns
    noop = REP.interval_midpoint(li, "l_discount", "l_tax", 3, "noop")
    dropped = REP.interval_midpoint(li, "l_discount", "l_tax", 3, "full")
    assert noop.columns == dropped.columns and dropped.count() == 3 * n
    row = full.where(F.col("lcl").isNotNull()).first()
    assert row.avg == (row.lcl + row.ucl) / 2


def test_copies_of_one_file_are_made_by_several_tasks(spark, workdir):
    spark.range(0, 500_000, 1, 1).select(F.rand(1).alias("x")).write.parquet(f"{workdir}/one_file")
    copies = REP.replicate(spark.read.parquet(f"{workdir}/one_file"), 3)
    tasks = copies.groupBy(F.spark_partition_id()).agg(F.count("x").alias("n"), F.sum("x")).collect()
    assert len(tasks) > 1 and sum(t.n for t in tasks) == 1_500_000


def test_department_population_cleaning(spark, workdir):
    from quarry.plans.departments import clean_population_to_table

    path = f"{workdir}/dep.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # made-up department rows for the test
        fh.write('Code département,Nom,Population municipale,Population totale,\n'
                 '01,Ain,"643,350","656,955",\n2A,Corse-du-Sud,"157,249","160,814",\n'
                 '2B,Haute-Corse,"177,689","181,933",x\n75,Paris,bad,"2,187,526",\n')
    out = clean_population_to_table(spark, path, f"{workdir}/table", "Code département",
                                    ["Population municipale", "Population totale"], drop=["_c4"])
    assert out.columns == ["Codedépartement", "Nom", "Populationmunicipale", "Populationtotale"]
    rows = {(r.Codedépartement, r.Nom): r for r in out.collect()}
    assert len(rows) == 4 and (20, "Corse-du-Sud") in rows and (20, "Haute-Corse") in rows
    assert rows[(1, "Ain")].Populationmunicipale == 643350
    assert rows[(75, "Paris")].Populationmunicipale is None
    assert rows[(75, "Paris")].Populationtotale == 2187526


def test_county_growth_row_order(spark, duck, tables_dir):
    from quarry.plans import census as C
    from tests.compare import assert_same_rows

    assert_same_rows(C.county_growth_query(spark, tables_dir), duck, C.COUNTY_GROWTH_SQL, ordered=True)


def test_population_change_rounds_exact_halves_away_from_zero(spark):
    # made-up places whose evolution is exactly on a half: -20417105.5 and 2.5
    pop = spark.createDataFrame([("a", 1, 23.9884126, 3.5713071), ("b", 2, 0.0, 1.0000025)],
                                "geo string, c_custkey long, yr1980 double, yr2010 double")
    got = {r.geo: r.evolution for r in POP.population_change(pop).collect()}
    assert got == {"a": -20417106, "b": 1000003}
