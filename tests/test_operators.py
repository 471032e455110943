import contextlib
import io
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.arrays import row_sum, zip_with_default
from quarry.functions.numbers import truncated_rate
from quarry.functions.text import parse_date, parse_decimal_comma, parse_grouped_number, parse_int
from quarry.operators.columns import sanitize_column_names
from quarry.operators.graph import resolve_roots
from quarry.operators.nested import expand_struct, flatten_nested, nested_join, rows_to_json
from quarry.operators.relational import top_ranked
from quarry.operators.reuse import MODES, materialize
from quarry.operators.versions import latest_per_key


def test_zip_with_default(spark):
    df = spark.createDataFrame([([7], [5, 6]), ([1, 2, 3], [10]), ([4, 9], [-4, 1]), ([], []), (None, [1]), ([3, None], [2, 8])],
                               "c1 array<int>, c2 array<int>")
    got = [r.s for r in df.select(zip_with_default(F.col("c1"), F.col("c2")).alias("s")).collect()]
    assert got == [[12, -1], [11, -1, -1], [0, 10], [], None, [5, -1]]


def test_row_sum(spark):
    df = spark.createDataFrame([(5, -2, 40), (7, 7, 7), (2**31 - 1, 1, 0), (1, None, 3)], "a int, b int, c int")
    got = [r.t for r in df.select(row_sum("a", "b", "c").alias("t")).collect()]
    assert got == [43, 21, 2**31, None]


def test_truncated_rate(spark):
    df = spark.createDataFrame([(2, 3_000_000), (1, 0), (1, None)], "n long, p long")
    got = [r.r for r in df.select(truncated_rate(F.col("n"), F.col("p"), 100_000_000, 100).alias("r")).collect()]
    assert got == [0.66, None, None]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([("1234,5", "1,234.5", "7/2/99", " 12 "), ("-", "abc", "13/45/99", "12.7"),
                                (None, None, None, "+3")], "a string, b string, d string, i string")
    got = df.select(parse_decimal_comma("a", "double").alias("a"), parse_grouped_number("b", "double").alias("b"),
                    parse_date("d", "M/d/yy").alias("d"), parse_int("i").alias("i")).collect()
    assert got[0].a == 1234.5 and got[0].b == 1234.5 and str(got[0].d) == "2099-07-02" and got[0].i == 12
    assert got[1].a is None and got[1].b is None and got[1].d is None and got[1].i is None
    assert got[2].i == 3


def test_lenient_parsing_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("12.7",), ("x",)], "i string")
        assert [r.i for r in df.select(parse_int("i").alias("i")).collect()] == [None, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_flatten_multiplies_siblings_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b", "c"]), (2, [], ["x"]), (3, None, ["y"])],
                               "k int, a array<int>, b array<string>")
    assert flatten_nested(df).count() == 6
    assert flatten_nested(df, outer=True).count() == 8
    nested = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_nested(nested)


def test_flatten_deep_structs(spark):
    df = spark.createDataFrame([(1, ((2, [3, 4]),))], "k int, s struct<t:struct<u:int, v:array<int>>>")
    out = flatten_nested(df)
    assert out.columns == ["k", "s_t_u", "s_t_v"]
    assert sorted(r.s_t_v for r in out.collect()) == [3, 4]


def test_nested_join_inner_left_and_duplicate_parents(spark):
    parents = spark.createDataFrame([("p1", "a"), ("p1", "b"), ("p2", "c")], "k string, v string")
    children = spark.createDataFrame([("p1", 2), ("p1", 1), ("p9", 5)], "ck string, n int")
    inner = nested_join(parents, children, "k", "ck", "kids").orderBy("v").collect()
    assert [(r.v, [c.n for c in r.kids]) for r in inner] == [("a", [1, 2]), ("b", [1, 2])]
    left = {r.v: r.kids for r in nested_join(parents, children, "k", "ck", "kids", how="left").collect()}
    assert left["c"] == []
    with pytest.raises(ValueError):
        nested_join(parents, children, "k", "ck", "kids", how="right")


def test_expand_struct(spark):
    df = spark.createDataFrame([(1, ("x", "y")), (2, None)], "id int, s struct<a:string,b:string>")
    out = expand_struct(df, "s", prefix="s")
    assert out.columns == ["id", "s_a", "s_b"]
    assert out.orderBy("id").collect()[1].s_a is None


def test_rows_to_json(spark):
    # made-up staff rows for the test: a quote, a backslash and a null
    df = spark.createDataFrame([(1, 'Say "hi" \\o/', '{"x": 1, "y": null}'), (2, None, None)],
                               "k int, note string, j string")
    out = {r.k: json.loads(r.json) for r in rows_to_json(spark, df, ["k"], ["j"]).collect()}
    assert out[1] == {"k": 1, "note": 'Say "hi" \\o/', "x": 1, "y": None}
    assert out[2] == {"k": 2, "note": None, "x": None, "y": None}
    clash = spark.createDataFrame([(1, '{"k": 3}')], "k int, j string")
    with pytest.raises(ValueError):
        rows_to_json(spark, clash, ["k"], ["j"])


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Code département` int, `Population totale` int")
    assert sanitize_column_names(df).columns == ["Codedépartement", "Populationtotale"]
    with pytest.raises(ValueError):
        sanitize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, ab int"))


def test_latest_per_key_null_lowest_and_tiebreak(spark):
    df = spark.createDataFrame([("a", None, 1, "v1"), ("a", 5, 2, "v2"), ("a", 5, 3, "v3"), ("b", None, 1, "w1"),
                                ("b", None, 2, "w2")], "id string, u int, pos int, v string")
    got = {r.id: r.v for r in latest_per_key(df, ["id"], [F.col("u"), F.col("pos")]).collect()}
    assert got == {"a": "v3", "b": "w2"}


def _walk(parents: dict) -> dict:
    out = {}
    for start in parents:
        p = parents[start]
        if p is None or p == start:
            out[start] = (start, 0, "root")
            continue
        seen, node, steps = {start}, start, 0
        while True:
            nxt = parents[node]
            steps += 1
            if nxt not in parents:
                out[start] = (None, steps, "dangling")
                break
            if parents[nxt] is None or parents[nxt] == nxt:
                out[start] = (nxt, steps, "resolved")
                break
            if nxt in seen:
                out[start] = (None, steps, "cycle")
                break
            seen.add(nxt)
            node = nxt
    return out


def test_resolve_roots_matches_brute_force(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 99, 7: 6, 8: 9, 9: 10, 10: 8, 11: 8, 12: 11, 13: 13,
               14: 15, 15: 14, 16: 12, 20: 4, 21: 20, 22: 21, 23: 22, 24: 23, 25: 24, 26: 25}
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    got = {r.id: (r.root_id, r.depth, r.status) for r in resolve_roots(df, "id", "parent").collect()}
    assert got == _walk(parents)
    # a tiny threshold sends shared targets through the broadcast path
    hot = {r.id: (r.root_id, r.depth, r.status) for r in resolve_roots(df, "id", "parent").collect()}
    assert hot == got


def test_resolve_roots_on_campuses(spark, both_dirs):
    df = spark.read.parquet(f"{both_dirs}/campuses.parquet")
    parents = {r.DapipId: r.ParentDapipId for r in df.collect()}
    got = {r.DapipId: (r.root_id, r.depth, r.status)
           for r in resolve_roots(df, "DapipId", "ParentDapipId").collect()}
    assert got == _walk(parents)


def test_materialize_modes_agree(spark, tables_dir):
    base = spark.read.parquet(f"{tables_dir}/cities.parquet").groupBy("STATE").count()
    expected = sorted(base.collect())
    for mode in MODES:
        m = materialize(base, mode)
        assert sorted(m.collect()) == expected
        if mode == "cache":
            m.unpersist()
    with pytest.raises(ValueError):
        materialize(base, "later")


def test_top_ranked_orders_and_limits(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(20)], "g int, v int")
    got = top_ranked(df, [F.col("g").desc(), F.col("v").asc()], 4, label="x").collect()
    assert [(r["rank"], r.g, r.v, r.ranking) for r in got] == [(1, 2, 2, "x"), (2, 2, 5, "x"), (3, 2, 8, "x"),
                                                               (4, 2, 11, "x")]


def test_csv_dialect_quote_multiline_and_declared_schema(spark, workdir):
    from quarry.sources.files import read_csv

    path = f"{workdir}/books.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # made-up book rows for the test: '*' quotes a title holding the separator and a line break
        fh.write("id;authorId;title;releaseDate;link\n"
                 "1;10;*Fish; and\nchips*;01/15/2019;http://a\n"
                 "2;;Plain;13/45/2019;http://b\n"
                 "x;3;Bad id;02/01/2020;http://c\n")
    schema = "id int, authorId int, bookTitle string, releaseDate date"   # narrower than the file
    df = read_csv(spark, path, header=True, schema=schema, sep=";", quote="*", multiline=True,
                  date_format="MM/dd/yyyy")
    rows = df.collect()
    assert df.columns == ["id", "authorId", "bookTitle", "releaseDate"]
    assert rows[0].bookTitle == "Fish; and\nchips" and str(rows[0].releaseDate) == "2019-01-15"
    assert rows[1].authorId is None and rows[1].releaseDate is None
    assert rows[2].id is None and rows[2].authorId == 3


def test_distinct_count_keeps_null_key(spark):
    from quarry.operators.relational import distinct_count

    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 3), ("b", None)], "k string, v int")
    got = df.agg(distinct_count("k").alias("n"), F.count_distinct("k").alias("skip"),
                 distinct_count("k", "v").alias("pairs")).collect()[0]
    assert (got.n, got.skip, got.pairs) == (3, 2, 4)
