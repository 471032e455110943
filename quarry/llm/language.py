"""Tell the language of a text by how few bits each language's statistics need to write it down."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the longest context.
ORDER = 3
#: Bytes of text whose code lengths are looked up at once.
PIECE = 1 << 20
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def grams(data: bytes) -> Iterator[np.ndarray]:
    """Every byte of ``data`` behind its ``ORDER`` predecessors, as numbers; spaces stand before the first."""
    data = b" " * ORDER + data
    for at in range(0, len(data) - ORDER, PIECE):
        piece = np.frombuffer(data[at:at + PIECE + ORDER], np.uint8).astype(np.uint32)
        yield piece[:-3] << 24 | piece[1:-2] << 16 | piece[2:-1] << 8 | piece[3:]


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted ``table``, and whether it is there."""
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return at, table[at] == values


class ContextTree:
    """How often each byte followed each context in one language, for contexts of ``ORDER`` bytes down to none.

    ``found`` are the numbers of ``grams``, each once and sorted, and ``times`` how often each occurred.
    """

    def __init__(self, found: np.ndarray, times: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            steps, back = np.unique(found & np.uint32((1 << 8 * order + 8) - 1), return_inverse=True)
            counts = np.bincount(back, weights=times)
            contexts, first, kinds = np.unique(steps >> np.uint32(8), return_index=True, return_counts=True)
            self.levels.append((steps, counts, contexts, np.add.reduceat(counts, first), kinds))

    def escape(self, order: int, contexts: np.ndarray) -> np.ndarray:
        """Bits that say that a new byte follows each context; none where the context is new itself."""
        _, _, known, totals, kinds = self.levels[order]
        at, seen = find(known, contexts)
        return np.where(seen, np.log2((totals[at] + kinds[at]) / kinds[at]), 0.0)

    def bits(self, order: int, values: np.ndarray) -> np.ndarray:
        """Exact code length of the last byte of each value, with the longest context that knows it."""
        if order < 0:
            return np.full(len(values), 8.0)
        steps, counts, known, totals, kinds = self.levels[order]
        at, seen = find(steps, values)
        context = find(known, values >> np.uint32(8))[0]
        shorter = self.bits(order - 1, values & np.uint32((1 << 8 * order) - 1) if order else values)
        return np.where(seen, np.log2((totals[context] + kinds[context]) / counts[at]),
                        self.escape(order, values >> np.uint32(8)) + shorter)


class LanguageModel:
    """Code lengths of all languages side by side, worked out once, as the statistics no longer change.

    Per order it holds the bytes in context that any language knows with their bits in each, and the contexts with the bits
    that an escape costs in each.
    """

    def __init__(self, counts: Mapping[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(counts)
        trees = [ContextTree(*counts[name]) for name in self.names]
        self.tables = []
        for order in range(ORDER + 1 if trees else 0):
            steps, contexts = (np.unique(np.concatenate([t.levels[order][k] for t in trees])) for k in (0, 2))
            self.tables.append((steps, np.stack([t.bits(order, steps) for t in trees], axis=1).astype(np.float32),
                                contexts, np.stack([t.escape(order, contexts) for t in trees], axis=1).astype(np.float32)))

    def _total(self, order: int, values: np.ndarray) -> np.ndarray:
        """Bits of all values together, per language."""
        if order < 0:
            return np.full(len(self.names), 8.0 * len(values))
        steps, bits, contexts, escapes = self.tables[order]
        at, seen = find(steps, values)
        total = bits[at[seen]].sum(axis=0, dtype=np.float64)
        if not seen.all():
            new = values[~seen]
            at, seen = find(contexts, new >> np.uint32(8))
            total += escapes[at[seen]].sum(axis=0, dtype=np.float64)
            total += self._total(order - 1, new & np.uint32((1 << 8 * order) - 1) if order else new)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that needs the fewest bits, and its share of the probability if all are as likely before."""
        if not self.names or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        bits = sum(self._total(ORDER, values) for values in grams(text.encode().lower()))
        best = int(np.argmin(bits))
        return self.names[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train_languages(docs: DataFrame, sample: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    ) -> LanguageModel:
    """Statistics of every language from at most ``sample`` of its documents, drawn by a hash of their id.

    The whole texts of the drawn documents count. Each task sums what it reads, and the driver gets one number per language
    and sequence of four bytes. Rows without an id, a text or a language teach nothing.
    """
    named = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # About twice the sample is drawn by the size of the language first, so that no task ranks all documents of a language.
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"))
    near = named.select("id", "lang", F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("mark")).join(F.broadcast(sizes), "lang").where(
        F.col("mark") / F.lit(1 << 30) * F.col("documents") < 2 * sample)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("mark", "id"))
    drawn = near.withColumn("place", place).where(F.col("place") <= sample).select("id", "lang").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for values in grams((" " * ORDER).join(texts).encode().lower()):
                    found, times = np.unique(values, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "times": times})

    counted = named.join(F.broadcast(drawn), ["id", "lang"]).select("lang", "text").mapInPandas(
        count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rows = counted.toPandas().sort_values(["lang", "gram"])
    return LanguageModel({lang: (own["gram"].to_numpy(np.uint32), own["times"].to_numpy(np.float64)) for lang, own in rows.groupby("lang")})


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """A struct column: ``lang``, and ``score`` from 0 to 1, of each whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if nothing was learned.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))
