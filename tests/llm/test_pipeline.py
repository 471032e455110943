"""Stages of the corpus pipeline on rows whose ids are null or repeat."""

from collections import Counter

from corpus_pipeline import drop_near_duplicates, mix_sources


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    texts = [" ".join(f"{w}{i}" for w in "abcdefghijklmnopqrst") for i in range(12)]
    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (7, texts[2], "s"), (7, texts[2], "s"), (7, texts[3], "s"), (3, texts[2], "s")]
    rows += [(None, texts[4], "s"), (9, texts[4], "s")] + [(20 + i, t, "s") for i, t in enumerate(texts[5:])]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = drop_near_duplicates(spark, table, "").collect()
    assert Counter(r.text for r in kept) == Counter(texts)
    ids = {r.text: r.doc_id for r in kept}
    assert [ids[t] for t in texts[:5]] == [None, None, 3, 7, 9]
    mixed = mix_sources(spark, table, "")
    read, held = Counter(r.text for r in mixed.collect()), Counter(t for _, t, _ in rows)
    assert mixed.columns == table.columns and set(read) == set(texts)
    assert all(held[t] <= n <= 2 * held[t] for t, n in read.items()) and abs(sum(read.values()) - 1.5 * len(rows)) <= 1
