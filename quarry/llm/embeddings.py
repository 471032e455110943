"""Near-duplicate vectors by cosine, found by sorting random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import components, stored

#: Vectors whose pairwise products are computed at once.
BLOCK = 1024
#: Windows that a range holds on average, so that all neighbours of a row lie in its own range or the next one.
RANGE = 16
#: Passes that are made at least.
PASSES = 16


def passes_for(count: int, cosine: float, window: int, recall: float) -> int:
    """Passes after which a pair at ``cosine`` among ``count`` evenly spread vectors has met with probability ``recall``.

    The pair meets in a pass if its first sign hashes agree, as many as cut the vectors down to a window.
    """
    agree = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    meet = agree ** math.log2(max(1.0, count / window))
    return PASSES if meet >= 1 else max(PASSES, math.ceil(math.log(1 - recall) / math.log1p(-meet)))


def sort_keys(vectors: np.ndarray, passes: int, seed: int) -> np.ndarray:
    """For every pass, 63 random sign hashes of each vector, concatenated to one number: (vectors, passes)."""
    planes = np.random.default_rng((seed, vectors.shape[1])).standard_normal((vectors.shape[1], passes * 63))
    signs = (vectors @ planes > 0).reshape(len(vectors), passes, 63)
    return signs @ (np.int64(1) << np.arange(62, -1, -1, dtype=np.int64))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def window_links(vectors: np.ndarray, ids: np.ndarray, fresh: int, window: int, cosine: float) -> list[tuple[int, int]]:
    """Links from each row, the first ``fresh`` ones excepted, to the ``window`` rows before it.

    Only as many links are returned as join the rows that belong together.
    """
    group, links = np.arange(len(ids)), []
    for start in range(fresh, len(ids), BLOCK):
        low, stop = max(0, start - window), min(start + BLOCK, len(ids))
        alike = vectors[start:stop] @ vectors[low:stop].T >= cosine
        back = np.arange(start, stop)[:, None] - np.arange(low, stop)
        alike &= (back > 0) & (back <= window)
        for row in np.flatnonzero(alike.any(axis=1)):
            met = np.unique(np.append(group[low + np.flatnonzero(alike[row])], group[start + row]))
            if len(met) > 1:
                links += [(int(ids[g]), int(ids[met[0]])) for g in met[1:]]
                near = slice(max(0, low - 4 * window), stop)  # rows further back are not met again
                group[near][np.isin(group[near], met[1:])] = met[0]
    return links


def _find_links(vectors: DataFrame, cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Sort by each pass's key and compare neighbours: links (``a``, ``b``) that join what was found alike.

    Each task also returns the first and last ``window`` rows of its range, marked with the boundary they lie at. The rows of
    one boundary hold the neighbours on its two sides and are a task's work of their own.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                found = unit(np.stack(rows["embedding"].to_list()))
                keys = sort_keys(found, passes, seed)
                for k in range(passes):
                    yield pd.DataFrame({"pass": size * passes + k, "key": keys[:, k], "first": rows["first"],
                                        "embedding": rows["embedding"]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail, begun, seen = None, None, 0
        here = TaskContext.get().partitionId()
        for batch in batches:
            for number, rows in batch.groupby("pass", sort=True):
                found, ids, keys = unit(np.stack(rows["embedding"].to_list())), rows["first"].to_numpy(), rows["key"].to_numpy()
                begun = number if begun is None else begun
                if number == begun and seen < window:
                    yield edge(here, number, found[:window - seen], ids[:window - seen], keys[:window - seen])
                    seen += len(ids)
                fresh = 0
                if tail and tail[0] == number:
                    fresh = len(tail[2])
                    found, ids, keys = (np.concatenate(x) for x in zip(tail[1:], (found, ids, keys)))
                yield links(found, ids, fresh)
                tail = (number, found[-window:], ids[-window:], keys[-window:])
        if tail:
            yield edge(here + 1, *tail)

    def edge(boundary: int, number: int, found: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"a": ids, "b": boundary, "pass": number, "key": keys, "embedding": list(found)})

    def links(found: np.ndarray, ids: np.ndarray, fresh: int) -> pd.DataFrame:
        pairs = pd.DataFrame(window_links(found, ids, fresh, window, cosine), columns=["a", "b"], dtype="int64")
        return pairs.assign(**{"pass": -1, "key": 0, "embedding": None})

    def join_edges(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("a").sort_values(["key", "a"])
        return links(np.stack(rows["embedding"].to_list()), rows["a"].to_numpy(), 0)[["a", "b"]]  # at most twice the window

    projected = stored(vectors.select("first", "embedding").mapInPandas(
        project, "pass long, key long, first long, embedding array<float>"))
    ranges = max(1, projected.count() // (RANGE * window))
    found = stored(projected.repartitionByRange(ranges, "pass", "key").sortWithinPartitions("pass", "key", "first").mapInPandas(
        compare, "a long, b long, pass long, key long, embedding array<double>"))
    return found.where("pass < 0").select("a", "b").unionByName(
        found.where("pass >= 0").groupBy("pass", "b").applyInPandas(join_edges, "a long, b long"))


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``first`` and ``links`` of each vector: the copies of all others in its ``component`` that are alike.

    A large component is dealt into parts, and every pair of parts is a task's work of its own.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("first"), parts).cast("int")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("component", "of")
    dealt = members.join(sizes, F.col("component") == F.col("of")).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "component", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"), "part",
        "first", "copies", "embedding")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch])
            last = kept[["component", "lo", "hi"]].iloc[-1]
            open_ = (kept[["component", "lo", "hi"]] == last).all(axis=1)
            if not open_.all():
                yield tally(kept[~open_])
                kept = kept[open_]
        if kept is not None:
            yield tally(kept)

    def tally(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[["component", "lo", "hi"]].to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(rows)]
        vectors = np.concatenate([unit(np.stack(rows["embedding"].iloc[a:b].to_list())) for a, b in zip(cuts, cuts[1:])])
        copies, part, links = rows["copies"].to_numpy(), rows["part"].to_numpy(), np.zeros(len(rows), np.int64)
        for a, b in zip(cuts, cuts[1:]):
            lo, hi = a + np.flatnonzero(part[a:b] == key[a, 1]), a + np.flatnonzero(part[a:b] == key[a, 2])
            alike = vectors[lo] @ vectors[hi].T >= cosine
            if key[a, 1] == key[a, 2]:
                np.fill_diagonal(alike, False)
            else:
                links[hi] = alike.T @ copies[lo]
            links[lo] = alike @ copies[hi]
        return pd.DataFrame({"first": rows["first"].to_numpy(), "links": links})

    return dealt.repartition("component", "lo", "hi").sortWithinPartitions("component", "lo", "hi").mapInPandas(
        count, "first long, links long").groupBy("first").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, passes: int | None = None, window: int = 1024, seed: int = 11,
                           id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.99) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Equal vectors are first made one. In each of ``passes`` passes the vectors are sorted by concatenated random sign hashes,
    where similar ones come close, and each is compared with the ``window`` before it; pairs at ``cosine``
    or more link. Links of all passes make components. Within each component all links are then counted exactly,
    including those between vectors that no window held together. Unless given, ``passes`` grows with the number of
    vectors, so that a pair at ``cosine`` is found with probability ``recall`` if the vectors are evenly spread.

    Ids are integers. Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, and vectors of
    different lengths do not link. Rows that repeat an id count as vectors of their own. An empty table gives an empty result.
    """
    own = stored(table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector")))
    sound = F.expr("""size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('inf'))
                      AND exists(vector, x -> x != 0)""")
    vectors = stored(own.where(sound & F.col("id").isNotNull()).groupBy(F.col("vector").alias("embedding")).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    passes = passes or passes_for(vectors.count(), cosine, window, recall)
    groups = components(_find_links(vectors, cosine, passes, window, seed))
    members = stored(vectors.join(groups, F.col("first") == F.col("node")).select(
        "component", "first", "copies", "embedding"))
    counted = _count_links(members, cosine).withColumnRenamed("first", "counted")
    known = vectors.join(groups, F.col("first") == F.col("node"), "left").join(
        counted, F.col("first") == F.col("counted"), "left").select(
        "embedding", F.coalesce("component", "first").alias("group"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = own.join(known, F.when(sound & F.col("id").isNotNull(), F.col("vector")) == F.col("embedding"), "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("group", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
