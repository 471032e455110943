"""Pack tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Mapping
from itertools import compress
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import running_total, stored

#: ASCII punctuation after an ASCII letter always starts a token of its own, unless an apostrophe joins them.
TAIL = r"(?s)^(?P<head>[^']*[a-z])(?P<tail>[!-&(-/:-@\[-`{-~]+)$"
#: Latin words without the one letter (U+0130) that becomes two characters in lower case.
LETTERS = r"^[a-z\x{df}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}]+$"
#: Words that a task remembers at most before it starts anew; bounds their memory to about 50 MB.
REMEMBERED = 250_000
#: Bytes of text that are tokenized together.
BLOCK = 4_000_000
#: Words that go through the tokenizer together, which holds over a kilobyte for each of them.
LEARNED = 10_000


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins words across white space.

    Such a vocabulary, which also ignores case and marks word ends with ``</w>``, gives a word the same ids
    wherever it stands. So the words of many texts are tokenized once, and those that repeat are remembered for
    later texts. Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def _tokenize(self, parts: pa.Array) -> Iterator[tuple[str, bytes]]:
        """Words with their ids. Those of letters only are one run of tokens each, so they go through as one text."""
        letters = pc.match_substring_regex(parts, LETTERS)
        plain, rest = _strings(parts.filter(letters)), _strings(parts.filter(pc.invert(letters)))
        for p, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            yield p, np.array(e.ids, "<u4").tobytes()
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        stops = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
        if len(stops) != len(plain):
            raise ValueError("the vocabulary does not keep words of letters in one run of tokens")
        data = ids.tobytes()
        yield from zip(plain, (data[i:j] for i, j in zip([0, *stops], stops)))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that are not remembered."""
        words = pa.array(words, pa.string())
        cut = pc.extract_regex(words, TAIL)
        whole, cut_words = words.filter(cut.is_null()), words.filter(cut.is_valid())
        heads, tails = (cut.drop_null().field(i) for i in range(2))
        parts = pa.array([p for p in _strings(pc.unique(pa.concat_arrays([whole, heads, tails]))) if p not in self.words], pa.string())
        found: dict[str, bytes] = {}
        for at in range(0, len(parts), LEARNED):
            found.update(self._tokenize(parts.slice(at, LEARNED)))
        head_ids, tail_ids = ([found[p] if p in found else self.words[p] for p in _strings(side)] for side in (heads, tails))
        found.update(zip(_strings(cut_words), map(add, head_ids, tail_ids)))
        return found

    def _encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of some texts. Their different words are looked up once; their ids are then copied to all places."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = split.flatten().dictionary_encode()
        words = _strings(coded.dictionary)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = self._learn([w for w in words if w not in self.words])
        found = [new[w] if w in new else self.words[w] for w in words]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = coded.indices.to_numpy()
        often = np.bincount(places, minlength=len(words)) > 1
        self.words.update((w, new[w]) for w in compress(words, often.tolist()) if w in new)
        lengths = sizes[places]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[places] - stops[:-1]
        copied = ids[np.repeat(shift, lengths) + np.arange(stops[-1])]
        bounds = stops[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        for start, stop in zip(bounds, bounds[1:]):
            yield copied[start:stop].tobytes()

    def encode(self, texts: pa.Array | list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        texts = pa.array(texts, pa.large_string())
        stops = np.cumsum(pc.binary_length(texts).to_numpy())
        at = 0
        while at < len(texts):
            first, before = at, stops[at - 1] if at else 0
            at = min(len(texts), int(np.searchsorted(stops, before + BLOCK)) + 1)
            yield from self._encode_block(texts.slice(first, at - first))


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens, its end token included.

    All pieces but the last are full. Columns: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if
    asked for, the ids as binary ``ids`` (little-endian unsigned 32-bit). A null or empty text gives one piece that
    holds the end token.
    """
    end = np.array([end_id], "<u4").tobytes()
    numbers = ["start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            of, rows, pieces = [], [], []
            for row, ids in enumerate(words.encode(batch.column(1))):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    of.append(row)
                    rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    if with_ids:
                        pieces.append(piece)
            columns = [batch.column(0).take(pa.array(of, pa.int64())), *np.array(rows, np.int64).reshape(-1, 4).T.copy()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns] + [pa.array(pieces, pa.binary())] * with_ids, names=["id", *numbers] + ["ids"] * with_ids)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in numbers)}" + ", ids binary" * with_ids
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(cut, schema)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Pack patterns for a histogram of piece lengths: (number of packs, ((length, pieces per pack), ...)).

    Lengths are placed longest first, always into the packs that are filled least; where even these lack
    room, new packs begin. Packs with the same content are one pattern with a count, so the
    work depends on the number of different lengths and not on the number of pieces.
    """
    open_: list[tuple[int, int, int, tuple]] = []  # fill, order of making, packs, content
    done, made = [], 0

    def put(fill: int, packs: int, content: tuple) -> None:
        nonlocal made
        if packs and fill < capacity:
            made += 1
            heapq.heappush(open_, (fill, made, packs, content))
        elif packs:
            done.append((packs, content))

    for length in sorted((k for k, n in histogram.items() if n), reverse=True):
        left = histogram[length]
        while left and open_ and open_[0][0] + length <= capacity:
            fill, _, packs, content = heapq.heappop(open_)
            level = min(open_[0][0], capacity) if open_ else capacity
            each = min(max(1, (level - fill) // length), max(1, left // packs))
            used = min(packs, left // each)
            put(fill, packs - used, content)
            put(fill + each * length, used, (*content, (length, each)))
            left -= each * used
        each = capacity // length
        put(each * length, left // each, ((length, each),))
        put(left % each * length, int(left % each > 0), ((length, left % each),))
    return done + [(packs, content) for _, _, packs, content in sorted(open_)]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens: one row per piece.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``. Only the histogram of piece lengths, at
    most ``length`` rows, goes to the driver; it plans the packs, and each piece finds its pack by its rank
    among the pieces of its length. Rows that repeat an id are packed each; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id, id_col, text_col, with_ids))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked: dict[int, int] = {}
    slots, sequence = [], 0
    for packs, content in shortest_pack_first(histogram, length):
        offset = 0
        for size, each in content:
            slots.append((size, ranked.get(size, 0), sequence, offset, each))
            ranked[size] = ranked.get(size, 0) + packs * each
            offset += size * each
        sequence += packs
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 44) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, sequence, offset, each = table[np.searchsorted(keys, (size << 44) + rank, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * size})

    ranks = running_total(pieces, "length", F.xxhash64("id", "start"), F.lit(1), "rank")
    return ranks.withColumn("at", place("length", "rank")).select(
        F.col("id").alias(id_col), *pieces.columns[1:], "at.sequence_id", "at.offset")
