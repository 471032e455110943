"""Remove lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import components, stored, with_row_key

#: Characters of the shingles whose Jaccard similarity counts.
SHINGLE = 5
#: Characters of the shingles in signatures. They are longer, as unlike lines share many short ones.
SIGNED = 8
#: The last character of scripts that put spaces between words. Behind any later one a new word begins.
SPACED = 0x24F
#: Min-hashes that make a band, and bands of a line. Of lines that share 70 % of their signed shingles, 98.5 % share a band.
ROWS, BANDS = 3, 10
#: Longs of 64 bits that sum up the shingles of a line.
FLIPPED = 8
#: Lines of each band with which all others are compared first.
HUBS = 3
#: Lines that are hashed at once.
PART = 512
FREE = np.uint64(64 - PART.bit_length())
FEED = 10
FACTOR = 0x9E3779B97F4A7C15


def _mixed_bits(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit numbers."""
    for factor in (FACTOR, 0xD6E8FEB86659FD93):
        values = values * np.uint64(factor)
        values ^= values >> np.uint64(32)
    return values


def _points(lines: pd.Series) -> np.ndarray:
    """The code points of all ``lines``, with a line feed before and behind each."""
    return np.frombuffer("\n".join(["", *lines, ""]).encode("utf-32-le"), np.uint32)


def _runs(points: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters from each place in ``at``, or of fewer where the line ends."""
    inside, found = np.ones(len(at), bool), np.zeros(len(at), np.uint64)
    for k in range(length):
        char = points[np.minimum(at + k, len(points) - 1)]
        inside &= char != FEED
        found = found * np.uint64(FACTOR) + np.where(inside, char, 0).astype(np.uint64)
    return _mixed_bits(found)


def _shingles(lines: pd.Series) -> np.ndarray:
    """The different shingles of each of up to ``PART`` lines, as sorted keys: the line's number, then ``FREE`` bits of the hash.

    Shingles are all runs of ``SHINGLE`` characters; a shorter line is one itself.
    """
    points = _points(lines)
    feeds = np.flatnonzero(points == FEED)
    starts, sizes = feeds[:-1] + 1, np.diff(feeds) - 1
    counts = np.maximum(sizes - SHINGLE + 1, 1)
    owner = np.repeat(np.arange(len(lines)), counts)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    hashes = np.zeros(max(0, len(points) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        hashes = hashes * np.uint64(FACTOR) + points[k:len(points) - SHINGLE + 1 + k]
    short = np.flatnonzero(sizes[owner] < SHINGLE)
    found = _mixed_bits(hashes)[np.minimum(at, len(hashes) - 1)] if len(hashes) else np.zeros(len(at), np.uint64)
    found[short] = _runs(points, at[short], SHINGLE)
    keys = np.sort(owner.astype(np.uint64) << FREE | found >> np.uint64(64) - FREE)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _bands(lines: pd.Series) -> pd.DataFrame:
    """Keys under which similar lines meet.

    They are made of min-hashes of the shingles that begin a word: behind white space or a letter of a script that has no
    spaces. A min-hash is the hash that comes closest to a fixed number, one number for each.
    """
    points = _points(lines)
    before, here = points[:-1], points[1:]
    at = np.flatnonzero((before == FEED) | ((here != FEED) & ((before <= 32) | (before > SPACED)))) + 1
    at = at[at < len(points) - 1]
    first = np.flatnonzero(points[at - 1] == FEED)
    hashes = (_runs(points, at, SIGNED) >> np.uint64(32)).astype(np.uint32)
    closest = [np.minimum.reduceat(hashes ^ np.uint32((2 * i + 1) * 2**31 // (ROWS * BANDS)), first).astype(np.uint64)
               for i in range(ROWS * BANDS)]
    keys = {f"b{b}": reduce(lambda key, i: _mixed_bits(key ^ closest[i]), range(b, ROWS * BANDS, BANDS), np.uint64(b))
            for b in range(BANDS)}
    return pd.DataFrame({name: (key >> np.uint64(32)).astype(np.uint32).view(np.int32) for name, key in keys.items()})


def _summary(lines: pd.Series) -> pd.DataFrame:
    """The number of each line's different shingles, and bits of which each shingle flips one.

    Two lines differ in no more bits than shingles, which tells most unlike lines apart without their texts.
    """
    keys = _shingles(lines)
    owner, width = (keys >> FREE).astype(np.int64), 64 * FLIPPED
    flips = np.bincount(owner * width + (keys % np.uint64(width)).astype(np.int64), minlength=len(lines) * width)
    bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(len(lines), FLIPPED)
    return pd.DataFrame({"n": np.bincount(owner, minlength=len(lines)).astype(np.int32)} | {f"bits{i}": bits[:, i] for i in range(FLIPPED)})


def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """The Jaccard similarity of the shingles of two lines."""
    a, b = _shingles(left), _shingles(right)
    every = np.sort(np.concatenate([a, b]))
    twice = every[1:][every[1:] == every[:-1]]
    common, both = (np.bincount((keys >> FREE).astype(np.int64), minlength=len(left)) for keys in (twice, every))
    return pd.Series(common / (both - common))


def _by_parts(compute: Callable[..., pd.DataFrame | pd.Series], *columns: pd.Series) -> pd.DataFrame | pd.Series:
    """``compute`` for few lines at once, so that its arrays stay in the processor's cache."""
    parts = range(0, max(1, len(columns[0])), PART)
    return pd.concat([compute(*[c[at:at + PART] for c in columns]) for at in parts], ignore_index=True)


def _of_line(compute: Callable[[pd.Series], pd.DataFrame], kind: str, line: str) -> Column:
    """The columns that ``compute`` finds for each ``line``, as a struct of this ``kind``."""

    @F.pandas_udf(kind)
    def found(lines: pd.Series) -> pd.DataFrame:
        return _by_parts(compute, lines)

    return found(line)


def _similar(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join the hashes of different lines whose shingles have this Jaccard similarity or more.

    Every line is first compared with some hubs of each of its bands: the line that meets the most lines in all its bands, and
    others by chance. This joins large groups of copies with small changes without all their pairs. Then the lines of a band that
    are still apart are compared with each other.
    """
    signed = lines.groupBy("line").agg(*[F.min(f"b{i}").alias(f"b{i}") for i in range(BANDS)])
    banded = stored(signed.select("line", F.explode(F.array(*[
        F.col(f"b{i}") + F.lit(i * 2**32) for i in range(BANDS)])).alias("band")))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(F.col("band").alias("key"), "size")
    met = stored(banded.join(shared, F.col("band") == F.col("key")).select("band", "line", "size"))
    weights = stored(met.groupBy("line").agg(F.sum("size").alias("weight")).select(F.col("line").alias("of"), "weight"))
    texts = _texts(docs, lines, weights.select("of"))
    chance = [F.max(F.struct(F.xxhash64("line", F.lit(i)), "line"))["line"] for i in range(HUBS - 1)]
    hubs = met.join(weights, F.col("line") == F.col("of")).groupBy("band").agg(
        F.array(F.max(F.struct("weight", "line"))["line"], *chance).alias("hubs")).select(F.col("band").alias("key"), F.explode("hubs").alias("b"))
    links = _compared(texts, met.join(hubs, F.col("band") == F.col("key")).select(F.col("line").alias("a"), "b"), similarity)
    groups = components(links)
    apart = stored(_mixed(met.where("size > 2").join(groups, F.col("line") == F.col("node"), "left").select(
        "band", "line", F.coalesce("component", "line").alias("group"))))
    return links.unionByName(_compared(texts, _crossed(texts, apart, similarity), similarity))


def _mixed(rows: DataFrame) -> DataFrame:
    """The ``rows`` of each ``band`` that holds lines of several groups, with its largest group as ``top``."""
    sizes = rows.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("top")).where("all > top.n").select(
        F.col("band").alias("of"), F.col("top.group").alias("top"))
    return rows.join(sizes, F.col("band") == F.col("of")).drop("of")


def _crossed(texts: DataFrame, apart: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of lines in the same band but different groups, among them all that are similar.

    One of them is outside the band's largest group, whose lines are joined already.
    """
    rows = apart.join(texts.drop("text").withColumnRenamed("line", "of"), F.col("line") == F.col("of")).drop("of")
    left, right = (_side(part, s) for s, part in (("a", rows.where("group != top")), ("b", rows)))
    meet = (F.col("band_a") == F.col("band_b")) & (F.col("group_a") != F.col("group_b")) & (
        (F.col("group_b") == F.col("top_b")) | (F.col("line_a") < F.col("line_b")))
    return left.join(right, meet & _alike(similarity)).select(F.col("line_a").alias("a"), F.col("line_b").alias("b"))


def _side(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as one side of a pair: with ``name`` behind the name of each column."""
    return rows.select([F.col(c).alias(f"{c}_{name}") for c in rows.columns])


def _alike(similarity: float) -> Column:
    """Whether the summaries of two lines allow for the similarity."""
    differ = reduce(add, [F.bit_count(F.col(f"bits{i}_a").bitwiseXOR(F.col(f"bits{i}_b"))) for i in range(FLIPPED)])
    return (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6) & (
        (1 + similarity) * differ <= (1 - similarity) * (F.col("n_a") + F.col("n_b")) + 1e-6)


def _texts(docs: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``text`` of the line hashes in ``wanted``, with the columns of ``_summary``."""
    wanted = wanted.toDF("wanted")
    places = lines.join(wanted, F.col("line") == F.col("wanted")).groupBy("line").agg(F.min(F.struct("row", "pos")).alias("at"))
    inside = stored(places.groupBy(F.col("at.row").alias("in")).agg(F.collect_list(F.struct("line", "at.pos")).alias("at")))
    texts = docs.join(inside, F.col("row") == F.col("in")).select(
        F.split("text", "\n").alias("lines"), F.explode("at").alias("at")).select(
        F.col("at.line").alias("line"), F.get("lines", F.col("at.pos")).alias("text"))
    summary = _of_line(_summary, ", ".join(["n int", *[f"bits{i} long" for i in range(FLIPPED)]]), "text")
    return stored(texts.withColumn("sum", summary).select("line", "text", "sum.*"))


def _compared(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs``, in any order and with repeats, whose lines are similar.

    Pairs are few bytes but much work, so they are spread over a fixed number of tasks.
    """
    @F.pandas_udf("double")
    def measured(left: pd.Series, right: pd.Series) -> pd.Series:
        return _by_parts(_jaccard, left, right)

    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().repartition(tasks)
    left, right = (_side(texts, s) for s in "ab")
    both = pairs.join(left, F.col("a") == F.col("line_a")).join(right, (F.col("b") == F.col("line_b")) & _alike(similarity))
    return stored(both.where(measured("text_a", "text_b") >= similarity - 1e-9).select("a", "b"))


def _repeats(docs: DataFrame, similarity: float) -> DataFrame:
    """``in`` and ``dropped``: per ``row`` of ``docs`` (``row``, ``id``, ``text``) the places of the lines that go."""
    split = docs.select("row", "id", F.posexplode(F.split("text", "\n")).alias("pos", "content")).where(
        F.btrim("content", F.lit(" \t\x0b\f\r")) != "").withColumn("line", F.xxhash64("content"))
    bands = _of_line(_bands, ", ".join(f"b{i} int" for i in range(BANDS)), "content")
    lines = stored(split.select("row", "id", "pos", "line", bands.alias("bands")).select("row", "id", "pos", "line", "bands.*"))
    groups = components(_similar(docs, lines, similarity))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "pos")
    classes = stored(lines.join(groups, F.col("line") == F.col("node"), "left").select(
        F.coalesce("component", "line").alias("class"), "row", "pos", place.alias("place")))
    stays = classes.groupBy("class").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return classes.join(stays.select(F.col("class").alias("of"), "first"), F.col("class") == F.col("of")).where(
        "place != first").groupBy(F.col("row").alias("in")).agg(F.collect_set("pos").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all columns and rows; of all equal or similar lines of the corpus only the first stays.

    Lines are similar if their shingles of five characters have this Jaccard similarity. Similar ones, directly or through
    others, are one component, of which the first line by document id and place stays. Lines of nothing but white space always
    stay. A document whose lines all go has an empty text. Null texts stay null; rows that repeat an id or lack one are documents
    of their own, those without an id the last; an empty table stays empty.

    Similar lines are found by their signatures, almost always. A long run of Latin letters without a space is one word to them,
    so lines that differ within it may both stay.
    """
    keyed = with_row_key(docs, id_col, "__row")
    texts = keyed.select(F.col("__row").alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _repeats(texts, similarity).select(F.col("in").alias("__in"), F.col("dropped").alias("__dropped"))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains("__dropped", i))
    text = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return keyed.join(found, F.col("__row") == F.col("__in"), "left").withColumn(text_col, text).drop("__row", "__in", "__dropped")
