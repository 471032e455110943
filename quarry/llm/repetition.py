"""Find and collapse stretches in which a text repeats itself over and over, as broken crawls and generated texts do."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and its period fits into it at least so many times.
SHORTEST, TIMES = 6, 4


def repetitive_parts(ids: np.ndarray) -> list[tuple[int, int]]:
    """Parts (start, end) of a text, given as word ids, outside of which no run lies.

    Behind its first period, every word of a run has occurred at most one period before. So a stretch of such words bounds
    the period, which in turn shortens the stretch, until nothing changes.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    back = np.full(n, n, np.int64)
    again = ids[order[1:]] == ids[order[:-1]]
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    near = (TIMES - 1) * back <= n
    while True:
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sizes = ends - starts
        long = sizes >= SHORTEST - 1
        keep = np.zeros(n, bool)
        if long.any():
            keep = np.repeat(np.append(np.where(long, sizes, 0), 0), np.diff(np.concatenate(([0], ends, [n])))) >= (TIMES - 1) * back
            keep &= near
        if (keep == near).all():
            return [(max(0, int(a - m // (TIMES - 1))), int(b)) for a, b, m in zip(starts, ends, sizes)]
        near = keep


def grammar(words: list[int]) -> tuple[list[tuple[list[int], int, int]], list[int]]:
    """Re-Pair: the most frequent pair of neighbours becomes one symbol, until no pair occurs twice.

    Returns the rules and where the symbols of the remaining sequence start, with the end. A rule is (all places that it
    derives, the length of its left part, its whole length). Words are numbers from 0.
    """
    n = len(words)
    symbol, after, before = list(words), list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    heap = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapq.heapify(heap)
    rules, new = [], max(words, default=0)
    while heap:
        count, pair = heapq.heappop(heap)
        left, right = pair
        found = [i for i in places.pop(pair, ()) if symbol[i] == left and after[i] < n and symbol[after[i]] == right]
        if len(found) < 2:
            continue
        if len(found) < -count:
            places[pair] = found
            heapq.heappush(heap, (-len(found), pair))
            continue
        new += 1
        done, touched = [], set()
        for i in found:
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue  # overlaps the place before it, as in a word that follows itself twice
            k, h = after[j], before[i]
            symbol[i], symbol[j], after[i] = new, -1, k
            done.append(i)
            if k < n:
                before[k] = i
                places[new, symbol[k]].append(i)
                touched.add((new, symbol[k]))
            if h >= 0:
                places[symbol[h], new].append(h)
                touched.add((symbol[h], new))
            split = j - i
        rules.append((done, split, after[done[0]] - done[0]))
        for pair in touched:
            if len(places[pair]) > 1:
                heapq.heappush(heap, (-len(places[pair]), pair))
    rest = [0]
    while rest[-1] < n:
        rest.append(after[rest[-1]])
    return rules, rest


class Runs:
    """The runs of one text part; words are numbers, equal ones for equal words."""

    def __init__(self, words: list[int]):
        self.words = words
        self.earlier, self.later = [-1] * len(words), [len(words)] * len(words)
        last: dict[int, int] = {}
        for i, w in enumerate(words):
            if w in last:
                self.earlier[i], self.later[last[w]] = last[w], i
            last[w] = i

    def _reach(self, at: int, period: int, end: int, way: int) -> int:
        """How many words from ``at`` on (``way`` 1) or back (-1) equal those a period before or behind them."""
        words, done, step = self.words, 0, 1
        room = (end - at) * way
        while step and done < room:
            step = min(step, room - done)
            a = at + done if way > 0 else at - done - step + 1
            if words[a:a + step] == words[a - period * way:a - period * way + step]:
                done, step = done + step, step * 2
            elif step == 1:
                break
            else:
                step = 1 if step < 8 else step // 4
        return done

    def crossing(self, low: int, cut: int, high: int) -> list[tuple[int, int, int]]:
        """(start, end, period) of the runs in ``low`` to ``high`` that lie on both sides of ``cut``.

        A run that is four periods long has two of them on one side of the cut. So its period leads from a word at the cut
        to an equal one, and the words between them repeat at once.
        """
        most, words = (high - low) // TIMES, self.words
        periods, i = set(), self.earlier[cut - 1]
        while i >= low and cut - 1 - i <= most:
            periods.add(cut - 1 - i)
            i = self.earlier[i]
        i = self.later[cut]
        while i < high and i - cut <= most:
            periods.add(i - cut)
            i = self.later[i]
        found, known = [], []
        for p in sorted(periods):
            for a, b in ((cut - 2 * p, cut), (cut, cut + 2 * p)):
                if a < low or b > high or any(s <= a and b <= e for s, e in known):
                    continue  # what repeats with a shorter period is no run of its multiples
                if words[a + p - 1] != words[b - 1] or words[a:a + p] != words[a + p:b]:
                    continue
                start, end = a - self._reach(a - 1, p, low - 1, -1), b + self._reach(b, p, high, 1)
                known.append((start, end))
                if start < cut < end and end - start >= max(SHORTEST, TIMES * p):
                    found.append((start, end, p))
        return found

    def all(self) -> list[tuple[int, int, int]]:
        """All (start, end, period), found once per grammar rule and put wherever the rule derives words."""
        rules, rest = grammar(self.words)
        found = defaultdict(set)
        for places, split, length in rules:
            if length >= SHORTEST:
                first = places[0]
                for start, end, period in self.crossing(first, first + split, first + length):
                    found[period].update((p + start - first, p + end - first) for p in places)
        while len(rest) > 2:  # what the grammar leaves is halved, as if its neighbours were pairs as well
            for low, cut, high in zip(rest[::2], rest[1::2], rest[2::2]):
                if high - low >= SHORTEST:
                    for start, end, period in self.crossing(low, cut, high):
                        found[period].add((start, end))
            rest = rest[::2] + ([rest[-1]] if len(rest) % 2 == 0 else [])
        return [(start, end, period) for period, spans in found.items() for start, end in longest(spans)]


def longest(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the ``spans`` of one period that no other one contains."""
    kept, reached = [], -1
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if end > reached:
            kept.append((start, end))
            reached = end
    return kept


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and then period."""
    if len(words) < SHORTEST:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    found = defaultdict(set)
    for low, high in repetitive_parts(np.array(ids, np.int64)):
        for start, end, period in Runs(ids[low:high]).all():
            found[period].add((low + start, low + end))
    return sorted((start, end - start, period) for period, spans in found.items() for start, end in longest(spans))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without the repeats: of every run its first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k] if runs else words


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs`` and ``collapsed``, its words joined by spaces with each run cut to one period.

    A run is a stretch of words that repeats with a smallest period, as long as it can be, of six words and four periods at
    least; ``runs`` holds ``start`` (the word's number), ``length`` and ``period`` of each, by start and period. Words are what
    ASCII white space separates. The words of a text become a grammar by Re-Pair, so that text which repeats is looked at once.

    Null and empty texts have no runs and an empty ``collapsed``; rows that repeat, or lack an id, are treated one by one; an
    empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words = text.encode().split()
                found = find_runs(words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(runs, runs_type), pa.array(texts, pa.string())],
                                             ["id", "runs", "collapsed"])

    found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        find, f"id {kind}, runs array<struct<start long, length long, period long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
