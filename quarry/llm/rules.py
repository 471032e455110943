"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import same, stored

SYMBOLS = "#*$%&|<>"
#: Share of a document measured by each adaptive rule, and the least spread that is taken as usual for it.
RULES = {"symbol_share": 0.01, "capital_share": 0.05, "repeat_share": 0.08, "dup_line_share": 0.1}
#: A document fails where it lies this many spreads above the median of its group.
SPREADS = 5
#: Groups with fewer documents use the thresholds of their language, or of the whole corpus.
ENOUGH = 200


def measure(text: str) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated 3-word windows, capitals, lines with a word."""
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0,) * 7
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    repeated = np.zeros(n, bool)
    if n > 3:
        _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
        _, place, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        again = times[place] > 1
        for k in range(3):
            repeated[k:n - 2 + k] |= again
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = np.frombuffer(data, np.uint8)
    return (n, len(text) - sum(map(text.count, " \t\n\x0b\f\r")), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(repeated.sum()), int(((letters >= 65) & (letters <= 90)).sum()), len(lines))


def apply_rules(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: id, counts, ``base_failed``, the adaptive rules that fail (``failed``) and ``kept``.

    Fixed rules drop texts with fewer than ``min_words`` words or with over half of them in repeated 3-word windows. For
    the others, mergeable quantile sketches of each share in ``RULES`` give every (language, source) its own threshold:
    the median plus ``SPREADS`` times the distance from the tenth percentile to it. Null languages and sources are
    groups like any other; null texts have no words; rows that repeat are judged alike; an empty table gives an
    empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measure(t) for t in batch["text"]], columns=counts, dtype="int64")
            yield pd.concat([batch[["id", "lang", "source"]], found], axis=1)

    part = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(source_col).cast("string").alias("source"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = stored(part.mapInPandas(count, f"id {kind}, lang string, source string, " + ", ".join(
        f"{c} long" for c in counts)))
    share = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
             "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines")}
    shares = measured.withColumns({r: F.coalesce(F.try_divide(*share[r]), F.lit(0.0)) for r in RULES})

    levels = stored(shares.where(F.col("n_words") >= min_words).rollup("lang", "source").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(r, [0.1, 0.5], 1000).alias(r) for r in RULES]))
    limit = {r: F.col(r)[1] + SPREADS * F.greatest(F.col(r)[1] - F.col(r)[0], F.lit(least)) for r, least in RULES.items()}
    limits = levels.select("level", "lang", "source", "n", F.struct(*[limit[r].alias(r) for r in RULES]).alias("limit"))
    overall = limits.where("level = 3").select("limit.*").first()
    whole = F.struct(*[F.lit(overall[r] if overall else 1.0).alias(r) for r in RULES])
    by_lang = limits.where((F.col("level") == 1) & (F.col("n") >= ENOUGH)).select("lang", F.col("limit").alias("lang_limit"))
    by_group = limits.where((F.col("level") == 0) & (F.col("n") >= ENOUGH)).select(
        "lang", "source", F.col("limit").alias("own_limit"))
    judged = shares.join(by_group, same(shares, by_group, ["lang", "source"]), "left").drop(
        by_group["lang"]).drop(by_group["source"])
    judged = judged.join(by_lang, judged["lang"].eqNullSafe(by_lang["lang"]), "left").drop(by_lang["lang"])
    judged = judged.withColumn("limit", F.coalesce("own_limit", "lang_limit", whole))
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col("limit")[r], F.lit(r)) for r in RULES]))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumns({"base_failed": base, "failed": failed}).select(
        F.col("id").alias(id_col), *counts[:5], "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"),
        "failed")
