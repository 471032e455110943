"""Code lengths against a plain version, and languages of texts that were held out from training."""

from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language import LanguageModel, grams, predicted_language, train_languages


def plain_bits(learned: str, text: str) -> float:
    """Bits of ``text`` by prediction by partial matching, byte by byte, with the counts of ``learned``."""
    data, total = ("   " + learned).encode(), 0.0
    follow = [Counter((data[i - order:i], data[i]) for i in range(3, len(data))) for order in range(4)]
    data = ("   " + text).encode()
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0, None):
            if order is None:
                total += 8
                break
            known = {b: n for (context, b), n in follow[order].items() if context == data[i - order:i]}
            if data[i] in known:
                total += log2((sum(known.values()) + len(known)) / known[data[i]])
                break
            if known:
                total += log2((sum(known.values()) + len(known)) / len(known))
    return total


def test_code_lengths_are_exact():
    learned = {"x": "the cat sat on the mat with the hat", "y": "der hund und die katze sind da"}
    counts = {}
    for lang, text in learned.items():
        found, times = np.unique(next(grams(text.encode())), return_counts=True)
        counts[lang] = (found, times.astype(float))
    model = LanguageModel(counts)
    for text in ("the hund", "é 9 that", "zzz", "die katze sat"):
        got = model._total(3, next(grams(text.encode())))
        assert got == pytest.approx([plain_bits(learned[lang], text) for lang in "xy"], rel=1e-5)


def test_languages_of_held_out_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(docs.where("doc_id % 4 != 0"))
    found = docs.where("doc_id % 4 = 0 AND length(text) > 20").select("lang", predicted_language(model).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.98 and all(0 <= r.found.score <= 1 for r in found)


def test_odd_rows(spark):
    rows = [(1, "the cat sat", "en"), (2, "der hund und", "de"), (None, "x", "fr"), (3, None, "fr"), (4, "y", None), (1, "the cat sat", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("gram", F.lit(1))
    model = train_languages(table)
    assert model.names == ["de", "en"]
    texts = spark.createDataFrame([(t,) for t in (None, "", "12 34 !", "Hund", "THE", "the " * 600_000)], "text string")
    found = [tuple(r.found) for r in texts.coalesce(1).select(predicted_language(model).alias("found")).collect()]
    assert [lang for lang, _ in found] == ["und", "und", "und", "de", "en", "en"] and found[0][1] == 0.0
    nothing = train_languages(table.limit(0))
    assert texts.select(predicted_language(nothing).alias("found")).first().found.lang == "und"
