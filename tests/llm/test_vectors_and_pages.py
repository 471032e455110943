"""Vectors against all pairs; links against a plain search; pages against texts that are known."""

import numpy as np

from quarry.llm.common import components
from quarry.llm.embeddings import near_duplicate_vectors, passes_for
from quarry.llm.webpages import extract_main_text, main_text


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 260)] + [(7, 7), (9, 8)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in [*range(200, 260), 500]}, 8: 8, 9: 8}


def test_vectors_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.1 * rng.standard_normal((20, 16)), np.repeat(centres[:1], 30, axis=0),
                              centres[5] + 0.15 * rng.standard_normal((40, 16))]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([group[a].min() for a in alike])
    assert [found[i].n_links for i in range(len(unit))] == (alike.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == group.tolist()
    assert all(found[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_neighbours_in_different_ranges_are_compared(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((400, 16))
    vectors = np.concatenate([centres, centres + 0.2 * rng.standard_normal((400, 16))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table, passes=1, window=800).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert [found[i] for i in range(800)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_links_in_a_dense_region_are_found(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(64)
    dense = 2 * centre / np.linalg.norm(centre) + rng.standard_normal((20_000, 64)) / 8  # any two have a cosine near 0.8
    vectors = np.concatenate([dense, dense[:1000] + 0.88 * rng.standard_normal((1000, 64)) / 8]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").repartition(8)
    found = near_duplicate_vectors(table).toPandas().sort_values("vec_id")["n_links"].to_numpy()
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    exact = np.concatenate([(unit[i:i + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for i in range(0, len(unit), 1000)])
    assert exact.min() == 0 and np.median(exact) <= 2  # sparse links in a region where all is close
    assert (found <= exact).all() and found.sum() >= 0.99 * exact.sum(), found.sum() / exact.sum()


def test_passes_grow_with_the_vectors():
    assert passes_for(0, 0.9, 128, 0.99) == passes_for(1000, 0.9, 128, 0.99) == 16
    assert 35 < passes_for(3_000_000, 0.9, 128, 0.99) < 50 < passes_for(100_000_000, 0.9, 128, 0.99)


def test_parts_beside_the_article_go():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>One<b> two</b>
      three<p>1 &lt; 2<br>and<script>if (a<b) x("</p>")</script> more<ul><li>x<li>y</ul><form><p>Mail</p></form>
      <div id="comments"><p>Nice!</p></div></article><aside>Side</aside><footer>End</footer>"""
    assert main_text(page, {}) == "A & B\n\nOne two three\n\n1 < 2 and more\n\nx\n\ny"
    assert main_text("", {}) == "" and main_text("just text", {}) == "just text"


def test_empty_drawings_doubtful_names_and_deep_nesting_lose_no_text(spark):
    assert main_text("<p>A</p><svg/><p>B</p><svg><text>x</text></svg><math />C", {}) == "A\n\nB\n\nC"
    page = "<article><p>A</p><section id='related-work'><p>B</p></section><div class='related-posts'><p>C</p></div></article>"
    assert main_text(page, {}) == "A\n\nB"
    deep = "<p>first" + "<div>" * 1500 + "inner {0}" + "</div>" * 1500 + "<p>last"
    rows = [(i, "https://a.example", deep.format(i)) for i in range(3)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(f"inner {r.page_id}" in r.text for r in found)


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    page = "<body><div><p>Story {0} {0}</p></div><div class=x>All rights reserved</div></body>"
    rows = [(i, "https://a.example/p", page.format(f"word{i} " * 9)) for i in range(30)]
    rows += [(100, None, None), (101, "http://b.example", "<p>All rights reserved</p>"), (102, "no url", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert all("rights" not in found[i] and found[i].startswith(f"Story word{i}") for i in range(30))
    assert (found[100], found[101], found[102]) == ("", "All rights reserved", "")
    assert extract_main_text(table.limit(0)).count() == 0


def test_constant_paragraphs_leave_the_story_beside_them(spark):
    page = "<article><h1>Title {0}</h1><p>{1}<hr><p>Thanks for reading</article>"
    rows = [(i, "https://a.example/p", page.format(i, f"story{i} " * 9)) for i in range(30)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n\n" + " ".join([f"story{i}"] * 9) for i in range(30)}


def test_notices_go_on_small_hosts_and_if_a_page_deviates(spark):
    page = "<body><div><p>{0}</p></div><div class=x>{1}</div></body>"
    rows = [(i, f"https://{'small' if i < 5 else 'large'}.example/p", page.format(
        f"word{i} " * 9, "Closed today" if i in (4, 44) else "All rights reserved")) for i in range(45)]
    rows += [(100 + i, "https://copies.example/p", page.format("one story " * 9, "All rights reserved")) for i in range(8)]
    rows += [(110 + i, "https://copies.example/p", page.format(f"other{i} " * 40, "All rights reserved")) for i in range(5)]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [i for i in range(45) if "rights" in found[i] or f"word{i}" not in found[i]] == []
    assert "Closed" in found[4] and "Closed" in found[44]
    assert all("one story" in found[100 + i] for i in range(8))
