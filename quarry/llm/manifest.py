"""A Merkle manifest of a dataset: one root over all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import running_total, stored

#: Neighbours that are hashed together.
FAN = 8
#: Levels that one task computes from a slot array, and the bits of a rank that number its slots.
LEVELS, SLOT_BITS = 4, 12
#: Ids of a bitmap word, and words or directory entries below one directory entry, as powers of two.
WORD_BITS, ENTRY_BITS = 6, 16
PROOF = "array<struct<left string, right string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row: every field as its length in bytes, a colon and its text, nulls as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with the siblings in ``proof``; equals the dataset's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _positions(leaves: DataFrame) -> DataFrame:
    """``group``, ``id`` and ``before``: the rows of the group with a smaller id, from bitmaps of the ids.

    A word marks the ids that are present among 64 and counts the rows of repeated ones beside. Directories above hold the
    number of rows in front of each word, then of each 65,536 words, as many levels as the spread of the ids needs.
    Words, not rows, are put in order, and no more than 65,536 by one task.
    """
    own = leaves.groupBy("group", "id").agg(F.count(F.lit(1)).alias("rows"))
    key = F.col("id").bitwiseXOR(F.lit(-(1 << 63)))  # ascending as an unsigned number
    ids = stored(own.withColumns({"word": F.shiftrightunsigned(key, WORD_BITS), "bit": key.bitwiseAND(F.lit(63)).cast("int")}))
    words = stored(ids.groupBy("group", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bitmap"), F.sum("rows").alias("rows"),
        F.collect_list(F.when(F.col("rows") > 1, F.struct("bit", (F.col("rows") - 1).alias("more")))).alias("repeats")))
    ends = words.agg(F.min("word"), F.max("word")).first()
    levels, shift = [words.select("group", "word", "rows")], 0
    while ends[0] is not None and ends[0] >> shift + ENTRY_BITS != ends[1] >> shift + ENTRY_BITS:
        shift += ENTRY_BITS
        levels.append(levels[-1].groupBy("group", F.shiftrightunsigned("word", ENTRY_BITS).alias("word")).agg(F.sum("rows").alias("rows")))
    known = None
    for level in reversed(levels):
        above = F.shiftrightunsigned("word", ENTRY_BITS)
        earlier = Window.partitionBy("group", above).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        counted = level.select("group", "word", above.alias("above"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("ahead"))
        if known is not None:
            upper = known.select(F.col("group").alias("of"), F.col("word").alias("at"), F.col("ahead").alias("start"))
            counted = counted.join(upper, (F.col("group") == F.col("of")) & (F.col("above") == F.col("at"))).withColumn(
                "ahead", F.col("ahead") + F.col("start"))
        known = counted.select("group", "word", "ahead")
    directory = known.join(words.select("group", "word", "bitmap", "repeats"), ["group", "word"])
    below = F.expr("bit_count(bitmap & ~shiftleft(-1L, bit))")
    more = F.expr("aggregate(repeats, 0L, (n, r) -> n + if(r.bit < bit, r.more, 0L))")
    return ids.join(directory, ["group", "word"]).select("group", "id", "rows", (F.col("ahead") + below + more).alias("before"))


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``rank``, the place of each row in its group by id and then leaf, from 0 without gaps.

    Rows that share an id are numbered in slices of their digests, equal rows in slices of their row numbers.
    """
    places = stored(_positions(leaves))
    joined = leaves.join(places, ["group", "id"])
    single = joined.where("rows = 1").withColumn("rank", F.col("before")).drop("rows", "before")
    if places.where("rows > 1").isEmpty():
        return single
    repeated = stored(joined.where("rows > 1").withColumns({
        "same_id": F.xxhash64("group", "id"), "same_leaf": F.xxhash64("group", "id", "leaf"),
        "order": F.shiftleft(F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"), 4)}))
    equal = repeated.groupBy("same_id", "same_leaf", "order").agg(F.count(F.lit(1)).alias("copies"))
    starts = running_total(stored(equal), "same_id", F.col("order"), F.col("copies"), "start").select(
        F.col("same_leaf").alias("of"), "start")
    numbered = running_total(repeated, "same_leaf", F.xxhash64("row"), F.lit(1), "copy").join(starts, F.col("same_leaf") == F.col("of"))
    rank = F.col("before") + F.col("start") + F.col("copy")
    return single.unionByName(numbered.withColumn("rank", rank).select(single.columns))


def climb(digests: list[str], levels: int | None) -> list[list[str]]:
    """``digests`` and the levels above them: so many, or with None until one digest is left."""
    found = [digests]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        last = found[-1]
        found.append([sha256("".join(last[i:i + FAN]).encode()).hexdigest() for i in range(0, len(last), FAN)])
    return found


def siblings(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    """What stands left and right of a slot's digest in its run, then the same for the run's digest, up to the top."""
    steps = []
    for digests in levels[:-1]:
        first = slot - slot % FAN
        steps.append({"left": "".join(digests[first:slot]), "right": "".join(digests[slot + 1:first + FAN])})
        slot //= FAN
    return steps


def slot_array(nodes: pa.Table) -> tuple[list[int], list[str]]:
    """The slot of every node, and the digests in the order of their slots."""
    slots = [rank % (1 << SLOT_BITS) for rank in nodes["rank"].to_pylist()]
    digests = [""] * len(slots)
    for slot, digest in zip(slots, nodes["digest"].to_pylist()):
        digests[slot] = digest
    return slots, digests


def _arrays_above(nodes: DataFrame) -> DataFrame:
    """For every slot array of ``nodes`` (``group``, ``rank``, ``digest``) the ``root`` of its group and the ``proof`` up to it.

    An array is keyed by the group and the upper bits of the ranks. One task computes the levels within it, and their top
    digests are the nodes of the next step, a four-thousandth as many. ``alone`` marks groups of one array.
    """

    def reduce(nodes: pa.Table) -> pa.Table:
        _, digests = slot_array(nodes)
        return pa.table({"group": nodes["group"][:1], "array": pa.array([nodes["rank"][0].as_py() >> SLOT_BITS]),
                         "top": [climb(digests, LEVELS)[-1][0]], "whole": [climb(digests, None)[-1][0]]})

    tops = stored(nodes.select("group", "rank", "digest").groupBy("group", F.shiftright("rank", SLOT_BITS)).applyInArrow(
        reduce, "group string, array long, top string, whole string"))
    sizes = tops.groupBy("group").agg((F.max("array") == 0).alias("alone"))
    tops = tops.join(sizes, "group")
    above = tops.where("alone").select("group", "array", "alone", F.col("whole").alias("root"), F.array().cast(PROOF).alias("proof"))
    upper = stored(tops.where("NOT alone").select("group", F.col("array").alias("rank"), F.col("top").alias("digest")))
    if upper.isEmpty():
        return above
    return above.unionByName(_with_proofs(upper, _arrays_above(upper)).select(
        "group", F.col("rank").alias("array"), F.lit(False).alias("alone"), "root", "proof"))


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with all their columns and those that ``above`` has of their slot array; ``proof`` begins at the node."""

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        slots, digests = slot_array(nodes)
        levels = climb(digests, None if above["alone"][0].as_py() else LEVELS)
        rest = above["proof"][0].as_py()
        proofs = pa.array([siblings(levels, slot) + rest for slot in slots], kind)
        for name in added[:-1]:
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(slots), pa.string()))
        return nodes.append_column("proof", proofs)

    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    added = [c for c in above.columns if c not in ("group", "array", "alone", "proof")] + ["proof"]
    schema = T.StructType([*nodes.schema.fields, *[above.schema[c] for c in added]])
    return nodes.groupBy("group", F.shiftright("rank", SLOT_BITS).alias("array")).cogroup(above.groupBy("group", "array")).applyInArrow(
        prove, schema)


def build_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
                   group_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, the columns ``keep``, and ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of ``fields``. The leaves of a group, by ascending id, are the lowest level of a tree in which every
    eight neighbours become the digest of their joined hexadecimal texts, until one is left: the ``subroot``. The subroots,
    ordered by group, lead to the ``root`` in the same way. ``proof`` holds the siblings on the way up; ``folded`` recomputes
    the root from them, so a row can be checked without the others.

    Ids are integers. A null id counts as the smallest number; rows that repeat an id follow each other by their leaf. A null
    group is one of its own and the first. An empty table gives an empty result.
    """
    group = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(
        group.alias("group"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.monotonically_increasing_id().alias("row"),
        leaf_digest([F.col(f) for f in fields]).alias("leaf"), F.struct(id_col, *keep).alias("own")))
    nodes = stored(_ranked(leaves).select("group", "rank", F.col("leaf").alias("digest"), "own"))
    above = stored(_arrays_above(nodes))
    order = Window.orderBy("name")  # one row per group
    subroots = stored(above.select(F.col("group").alias("name"), F.col("root").alias("digest")).distinct().select(
        F.lit("").alias("group"), (F.row_number().over(order) - 1).cast("long").alias("rank"), "digest", "name"))
    top = _with_proofs(subroots, _arrays_above(subroots)).select(
        F.col("name").alias("of"), F.col("digest").alias("subroot"), F.col("root").alias("whole"), F.col("proof").alias("rest"))
    above = above.join(top, F.col("group") == F.col("of")).select(
        "group", "array", "alone", "subroot", F.col("whole").alias("root"), F.concat("proof", "rest").alias("proof"))
    return _with_proofs(nodes, above).select("own.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
