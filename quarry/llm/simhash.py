"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import components, stored

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Rows that are compared with each other at once; small buckets are put together up to this many.
TOGETHER = 512
#: Bits that are counted before lanes which have all exceeded the radius are given up.
STRIDE = 8


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles of ``text``, each as often as it occurs: bit set if set in over half the hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits in a long) of every document; null texts count as empty."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.iloc[:, 1]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": batch.iloc[:, 0], "fingerprint": found})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInPandas(
        compute, f"id {kind}, fingerprint long")


def near(values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the 64-bit ``values`` with another one at ``radius`` bits or less: its place, and theirs.

    The values are stored as 64 bit planes, so that one operation on a word advances 64 distances. A
    distance is a counter of a few bits, each bit a plane of its own, that carries over into the plane
    ``far`` when it exceeds the radius. A value is given up once it is far from all others.
    """
    values, n = np.ascontiguousarray(values), len(values)
    bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes = np.zeros((64, -(-n // 64) * 8), np.uint8)
    planes[:, :packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    outside = np.zeros(planes.shape[1] * 64, np.uint8)
    outside[n:] = 1
    outside = np.packbits(outside, bitorder="little").view(np.uint64)
    depth = (radius + 1).bit_length()
    begin = (1 << depth) - 1 - radius
    chunk = max(1, (1 << 16) // planes.shape[1])
    for first in range(0, n, chunk):
        rows = np.arange(first, min(first + chunk, n))
        far = np.repeat(outside[None], len(rows), axis=0)
        far[np.arange(len(rows)), rows // 64] |= np.uint64(1) << (rows % 64).astype(np.uint64)
        counter = [np.full_like(far, ALL if begin >> k & 1 else 0) for k in range(depth)]
        for k in range(64):
            carry = planes[k] ^ np.where(bits[rows, k], ALL, np.uint64(0))[:, None]
            for digit in counter:
                digit ^= carry
                carry &= ~digit
            far |= carry
            if k % STRIDE == STRIDE - 1:
                open_ = (far != ALL).any(axis=1)
                if not open_.all():
                    rows, far, counter = rows[open_], far[open_], [digit[open_] for digit in counter]
                if not len(rows):
                    break
        for row, lanes in zip(rows, far):
            yield int(row), np.flatnonzero(np.unpackbits(~lanes.view(np.uint8), bitorder="little"))


def linked(values: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all ``ids`` whose ``values`` are near, directly or through others: fewer than there are ids."""
    group, links = np.arange(len(values)), []
    for row, others in near(values, radius):
        met = np.unique(np.append(group[others], group[row]))
        if len(met) > 1:
            links += [(int(ids[g]), int(ids[met[0]])) for g in met[1:]]
            group[np.isin(group, met[1:])] = met[0]
    return links


def _bucket_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within the buckets of a partition that is sorted by bucket."""

    def compare(rows: np.ndarray) -> pd.DataFrame:
        first = np.flatnonzero(np.diff(rows[0], prepend=rows[0][0] - 1 if len(rows[0]) else 0))
        sizes = np.diff(first, append=rows.shape[1])
        rows, sizes = rows[:, np.repeat(sizes, sizes) > 1], sizes[sizes > 1]
        links, start, end = [], 0, 0
        for size in [*sizes.tolist(), 0]:
            if end - start >= TOGETHER or not size:
                links += linked(rows[1, start:end].view(np.uint64), rows[2, start:end], radius) if end > start else []
                start = end
            end += size
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    kept = np.zeros((3, 0), np.int64)
    for batch in batches:
        kept = np.concatenate((kept, np.ascontiguousarray(batch.to_numpy(np.int64).T)), axis=1)
        cut = int(np.searchsorted(kept[0], kept[0, -1])) if kept.shape[1] else 0
        if cut >= TOGETHER:
            yield compare(np.ascontiguousarray(kept[:, :cut]))
            kept = kept[:, cut:]
    yield compare(np.ascontiguousarray(kept))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text",
                    ) -> DataFrame:
    """Group documents whose fingerprints link: id, ``fingerprint``, ``component_id``, ``kept``.

    Fingerprints link at ``radius`` or fewer differing bits. Each is cut into ``radius`` + 2 blocks; two near ones agree
    in at least two of them, so only fingerprints that share a pair of blocks are compared, and none is missed.
    Equal fingerprints are one row by then, hence a bucket holds no more than the different fingerprints
    around a text. ``component_id`` is the smallest id that links lead to; ``kept`` marks its document.

    Ids are integers. Null and empty texts have fingerprint zero. Rows that repeat an id are one document if their texts
    are equal, else each counts by its text; rows without an id get the group of their text, null if all of the group
    lack one, and are not kept. An empty table gives an empty result.
    """
    own = stored(fingerprints(docs, shingle, id_col, text_col))
    values = stored(own.groupBy("fingerprint").agg(F.min("id").cast("long").alias("first")).where("first is not null"))
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                        for i, m in enumerate(masks)])
    spread = values.select(F.explode(buckets).alias("bucket"), "fingerprint", "first")
    links = spread.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        lambda batches: _bucket_links(batches, radius), "a long, b long")
    groups = components(links)
    named = values.join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("value"), F.coalesce("component", "first").alias("component_id"))
    return own.join(named, F.col("fingerprint") == F.col("value"), "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
