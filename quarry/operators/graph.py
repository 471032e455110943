"""Resolve each row of a parent-pointer table to the top of its chain.

Each row names at most one parent, so the rows form a functional graph. The walk is done
with pointer doubling: every round joins the table of "where am I after 2^k steps" with
itself, so a chain of length D needs about log2(D) rounds, each one distributed join.
Rows whose chain never ends (it runs into a loop) are found exactly, and their depth is
the number of steps taken until a row repeats: the steps to the loop plus its length.

Every round is checkpointed to the session's checkpoint folder, which cuts the lineage
(the plan would otherwise double each round) and lets a lost executor resume from the
last round instead of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.columns import quoted

OPEN, ROOT, DANGLING = "open", "root", "dangling"


def _compose(jumps: DataFrame) -> DataFrame:
    """One doubling round: follow open jumps by the jump of their target.

    Many rows may point at one target (a hub location); adaptive execution splits the
    partition that holds them.
    """
    closed = jumps.where(F.col("kind") != OPEN)
    opened = jumps.where(F.col("kind") == OPEN).select(
        "node", F.col("target").alias("a_target"), F.col("dist").alias("a_dist"))
    step = jumps.select(F.col("node").alias("b_node"), F.col("target").alias("b_target"),
                        F.col("dist").alias("b_dist"), F.col("kind").alias("b_kind"))
    followed = opened.join(step, F.col("a_target") == F.col("b_node")).select(
        "node", F.col("b_target").alias("target"),
        (F.col("a_dist") + F.col("b_dist")).alias("dist"), F.col("b_kind").alias("kind"))
    return closed.unionByName(followed)


def _double_until_stable(jumps: DataFrame) -> DataFrame:
    """Double until no open jump closes in a round (or none is left open)."""
    jumps = jumps.checkpoint()
    open_count = jumps.where(F.col("kind") == OPEN).count()
    while open_count:
        jumps = _compose(jumps).checkpoint()
        now_open = jumps.where(F.col("kind") == OPEN).count()
        if now_open == open_count:
            break
        open_count = now_open
    return jumps


def _loop_nodes(jumps: DataFrame) -> DataFrame:
    """Nodes that lie on a loop, from the jumps of rows that never close.

    The set of targets after 2^k steps shrinks as k grows and stops shrinking exactly when
    it equals the set of loop nodes.
    """
    stuck = jumps.where(F.col("kind") == OPEN).checkpoint()
    size = stuck.select("target").distinct().count()
    while True:
        stuck = _compose(stuck).checkpoint()
        new_size = stuck.select("target").distinct().count()
        if new_size == size:
            return stuck.select(F.col("target").alias("node")).distinct()
        size = new_size


def _loop_lengths(loop_nodes: DataFrame, step: DataFrame) -> DataFrame:
    """Length of the loop through each loop node, labelling loops by their smallest id."""
    state = loop_nodes.join(step, "node").select("node", "target",
                                                 F.least("node", "target").alias("label")).checkpoint()
    while True:
        nxt = state.alias("a").join(state.alias("b"), F.col("a.target") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.target").alias("target"),
            F.least(F.col("a.label"), F.col("b.label")).alias("label")).checkpoint()
        changed = nxt.alias("n").join(state.alias("o"), "node").where(
            F.col("n.label") != F.col("o.label")).count()
        state = nxt
        if changed == 0:
            break
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("loop_len"))
    return state.select("node", "label").join(sizes, "label").select("node", "loop_len")


def resolve_roots(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Per row: ``root_id``, ``depth`` and ``status`` of its parent chain.

    A row whose parent is null or itself is a ``root`` (depth 0). Otherwise the chain is
    followed: ``resolved`` when it reaches a root (depth = parent steps taken), ``dangling``
    when it reaches an id absent from the table, ``cycle`` when it returns to a row already
    visited. ``root_id`` is null for dangling and cycle rows; their depth counts the steps
    taken before stopping. Ids must be unique.
    """
    nodes = df.select(quoted(id_col).alias("node"), quoted(parent_col).alias("parent"))
    is_root = F.col("parent").isNull() | (F.col("parent") == F.col("node"))
    roots = nodes.where(is_root).select("node")
    inner = nodes.where(~is_root)

    known = nodes.select(F.col("node").alias("p_node"), is_root.alias("p_root"))
    first = inner.join(known, F.col("parent") == F.col("p_node"), "left").select(
        "node", F.col("parent").alias("target"), F.lit(1).alias("dist"),
        F.when(F.col("p_node").isNull(), F.lit(DANGLING))
        .when(F.col("p_root"), F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("kind"))
    jumps = _double_until_stable(first)

    ended = jumps.where(F.col("kind") != OPEN).select(
        "node",
        F.when(F.col("kind") == ROOT, F.col("target")).alias("root_id"),
        F.col("dist").alias("depth"),
        F.when(F.col("kind") == ROOT, F.lit("resolved")).otherwise(F.lit("dangling")).alias("status"))

    looping = _looping(jumps, first)
    result = (roots.select("node", F.col("node").alias("root_id"), F.lit(0).alias("depth"),
                           F.lit("root").alias("status"))
              .unionByName(ended).unionByName(looping))
    return result.select(F.col("node").alias(id_col), "root_id", F.col("depth").cast("int").alias("depth"),
                         "status")


def _looping(jumps: DataFrame, first: DataFrame) -> DataFrame:
    """Depth and status of rows whose chain runs into a loop."""
    stuck = jumps.where(F.col("kind") == OPEN)
    if stuck.limit(1).count() == 0:
        return first.limit(0).select("node", F.lit(None).cast("long").alias("root_id"),
                                     F.lit(0).alias("depth"), F.lit("cycle").alias("status"))
    step = first.where(F.col("kind") == OPEN).select("node", "target")
    on_loop = _loop_nodes(jumps)
    lengths = _loop_lengths(on_loop, step)
    # Steps from each stuck row to its first loop node, with loop nodes as the end points.
    stuck_nodes = stuck.select("node")
    entry = stuck_nodes.join(step, "node").join(
        on_loop.select(F.col("node").alias("l_node")), F.col("target") == F.col("l_node"), "left").select(
        "node", "target", F.lit(1).alias("dist"),
        F.when(F.col("l_node").isNotNull(), F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("kind"))
    tails = entry.join(on_loop.select(F.col("node").alias("x")), F.col("node") == F.col("x"), "left_anti")
    tails = _double_until_stable(tails)
    tail_depth = tails.join(lengths.select(F.col("node").alias("target"), "loop_len"), "target").select(
        "node", (F.col("dist") + F.col("loop_len")).alias("depth"))
    loop_depth = lengths.select("node", F.col("loop_len").alias("depth"))
    return tail_depth.unionByName(loop_depth).select(
        "node", F.lit(None).cast("long").alias("root_id"), "depth", F.lit("cycle").alias("status"))
