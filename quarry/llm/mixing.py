"""Mix sources to target weights, repeating scarce documents as little as possible."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import running_total, stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def quotas(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: int) -> list[float]:
    """Share ``total`` by ``weights``; no share passes ``repeats`` times its size.

    What a full source cannot take is shared again among the others, by weight.
    """
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > repeats * sizes[i]}
        for i in full or open_:
            out[i] = float(repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def min_cost_flow(arcs: Sequence[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """The largest flow of least cost; ``arcs`` are (from, to, capacity, cost), the result is each arc's flow.

    Flow goes along the cheapest path with room left until none remains.
    """
    heads, room, cost, out = [], [], [], {}
    for u, v, capacity, price in arcs:
        for a, b, r, c in ((u, v, capacity, price), (v, u, 0, -price)):
            out.setdefault(a, []).append(len(heads))
            heads.append(b)
            room.append(r)
            cost.append(c)
    while True:
        far, via, waiting = {source: 0}, {}, deque([source])
        while waiting:
            u = waiting.popleft()
            for e in out.get(u, ()):
                if room[e] and far[u] + cost[e] < far.get(heads[e], float("inf")):
                    far[heads[e]], via[heads[e]] = far[u] + cost[e], e
                    waiting.append(heads[e])
        if sink not in far:
            return [room[2 * i + 1] for i in range(len(arcs))]
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = heads[via[at] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step


def route(patterns: Sequence[tuple[tuple[int, ...], int]], targets: Sequence[float], repeats: int) -> list[int]:
    """Words to take from each pattern, given as (its sources, its words), to fill the sources' ``targets``.

    The n-th reading of a pattern costs n - 1 per word, so that a source which can draw on fresh
    documents of an overlap does so before any document is read again.
    """
    start, end = -1, -2
    arcs = [(start, p, words, n) for p, (_, words) in enumerate(patterns) for n in range(repeats)]
    arcs += [(p, len(patterns) + s, repeats * words, 0) for p, (own, words) in enumerate(patterns) for s in own]
    arcs += [(len(patterns) + s, end, round(t), 0) for s, t in enumerate(targets)]
    flow = min_cost_flow(arcs, start, end)
    return [sum(flow[repeats * p:repeats * (p + 1)]) for p in range(len(patterns))]


def mix_documents(docs: DataFrame, sources: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  repeats: int = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Choose how often the mix reads each document; returns the choices and the sources.

    ``sources`` is an array column: all sources that a document belongs to, null being a source too.
    Sources in code-point order, null last, get ``weights`` in turn; together their targets are
    ``share`` times all words, each at most ``repeats`` times what the source holds. Documents are
    summed by membership pattern, a min-cost flow decides how many words each pattern gives, and
    the documents of a pattern are read in a seeded order until it has given them. The driver holds
    one row per pattern, never one per document.

    Choices: the id, the columns ``keep``, ``sources``, ``size`` in words, ``copies`` and ``taken`` = copies x size. Sources: ``source``,
    ``source_size``, ``target``. A null or empty text has size 0; rows that repeat an id are chosen each on their own
    place in the order; documents with an empty array are never taken; an empty table gives two empty tables.
    """
    spark = docs.sparkSession
    own = F.sort_array(F.array_distinct(sources))
    sized = stored(docs.select(F.col(id_col), *keep, own.alias("sources"),
                               F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(own).alias("pattern")))
    found = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: r["pattern"])
    names = sorted({s for r in found for s in r["sources"] or ()}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    patterns = [(tuple(place[s] for s in r["sources"] or ()), r["words"]) for r in found]
    sizes = [sum(w for own_, w in patterns if i in own_) for i in range(len(names))]
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(names))],
                     share * sum(w for _, w in patterns), repeats)
    given = route(patterns, targets, repeats)
    plan = spark.createDataFrame(
        [(r["pattern"], g // max(r["words"], 1), g % max(r["words"], 1)) for r, g in zip(found, given)],
        "plan long, passes long, rest long")
    ordered = running_total(sized, "pattern", F.xxhash64(F.col(id_col), F.lit(seed)), F.col("size"), "before")
    copies = F.col("passes") + (2 * F.col("before") + F.col("size") < 2 * F.col("rest")).cast("long")
    choices = (ordered.join(plan, F.col("pattern") == F.col("plan")).withColumn("copies", copies)
               .select(F.col(id_col), *keep, "sources", "size", "copies", (F.col("copies") * F.col("size")).alias("taken")))
    return choices, spark.createDataFrame(list(zip(names, sizes, targets)), "source string, source_size long, target double")
