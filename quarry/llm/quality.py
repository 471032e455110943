"""A quality classifier: support vectors on n-gram indicators scaled by naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 1 << 16
#: Buckets of the features: n-grams of letters, n-grams of character kinds, and shares of repeated words.
WIDTH = 2 * SPACE + 8
#: An n-gram is indicated if it makes up at least one in so many of a text's n-grams.
LETTER_SHARE, KIND_SHARE = 256, 64


def _kinds() -> bytes:
    """A kind from 0 to 15 for each byte: small letters, capitals, digits, white space, and groups of signs."""
    kinds = bytearray(15 if b > 32 else 3 for b in range(256))
    for kind, chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"",
                                  b".", b",;:", b"!", b"?", b"|", b"*#", b"$%&", b"<>", b"()[]{}", b"\"'`", b"-_=+/\\"]):
        for b in chars:
            kinds[b] = kind
    kinds[128:] = bytes(128)  # letters beyond ASCII count as small ones
    return bytes(kinds)


KINDS = _kinds()


def features(text: str) -> np.ndarray:
    """Sorted buckets of the n-grams that are frequent in the whole text; empty for a text without words."""
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(0, np.int32)
    low = np.frombuffer(data.lower(), np.uint8).astype(np.uint32)
    low = (low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 40503 >> 3 & SPACE - 1
    kinds = np.frombuffer(data.translate(KINDS), np.uint8).astype(np.uint32)
    kinds = kinds[np.append(True, kinds[1:] != kinds[:-1])]
    kinds = np.concatenate(([3] * 3, kinds)).astype(np.uint32)
    kinds = kinds[:-3] << 12 | kinds[1:-2] << 8 | kinds[2:-1] << 4 | kinds[3:]
    found = [np.flatnonzero(np.bincount(grams, minlength=1) * share >= max(len(grams), 1)) + at * SPACE
             for at, (grams, share) in enumerate(((low, LETTER_SHARE), (kinds, KIND_SHARE)))]
    repeats = sum(map(bytes.__eq__, words, words[1:])) * 64 // len(words)
    return np.concatenate((*found, 2 * SPACE + np.arange(int(repeats).bit_length()))).astype(np.int32)


@dataclass
class QualityModel:
    """Weight per bucket, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these features is a good one."""
        margin = float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def fit(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 20, seed: int = 5) -> QualityModel:
    """Fit on feature rows and labels (``good``: booleans).

    Each indicator is scaled by the log ratio of its smoothed shares in good and bad texts. Dual coordinate
    descent then fits a linear model with squared hinge loss: one dual variable a row, each set to its optimum in turn.
    Without both classes every text scores the smoothed share of good labels.
    """
    good = np.asarray(good, bool)
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(WIDTH), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == c]), minlength=WIDTH) + 1.0 for c in (1, 0)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    sign = np.where(good, 1.0, -1.0)
    cost = penalty * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))  # both classes weigh the same
    values = [ratio[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    square = np.array([v @ v + 1 for v in values]) + 0.5 / cost
    dual, weights, bias = np.zeros(len(rows)), np.zeros(WIDTH), 0.0
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1 + dual[i] * 0.5 / cost[i]
            new = max(0.0, dual[i] - slack / square[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                bias += (new - dual[i]) * sign[i]
                dual[i] = new
    margins = np.array([weights[r] @ v + bias for r, v in zip(rows, values)])
    slope, offset = _calibrate(margins, good)
    return QualityModel(weights * ratio, bias, slope, offset)


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through smoothed labels (Newton's method)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        at = at + np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id.

    Only their ids are broadcast, and only their features, some hundred small numbers each, reach the driver.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled"), (F.col(label_col) == 1).alias("good"))
    drawn = known.orderBy(F.xxhash64("labelled"), "labelled", "good").limit(sample)

    @F.pandas_udf("array<int>")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).select(
        "labelled", extract("text").alias("found"), "good").collect()
    rows.sort(key=lambda r: r["labelled"])
    return fit([np.array(r["found"], np.int32) for r in rows], np.array([r["good"] for r in rows], bool))


def quality_score(model: QualityModel, text: str = "text"):
    """Column with the score, 0 to 1, of each whole text; null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(features(t)) for t in texts], dtype="float64")

    return score(F.coalesce(F.col(text), F.lit("")))
