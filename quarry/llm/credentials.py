"""Find credentials in texts: by fixed patterns, and by formats learned from what these find."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
#: What may be a credential of any format: a long run of its characters with letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Characters that a format tells apart.
CLASSES = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/", "_-", "=.")
CLASS_OF = {c: k for k, chars in enumerate(CLASSES) for c in chars}


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of every match of the fixed patterns, by start and then kind."""
    low = text.encode().lower()
    found = []
    if any(k in low for k in KEYWORDS):
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: Sequence[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, string) of all runs that may be credentials and that no fixed pattern has found."""
    if not any(map(text.__contains__, "0123456789")):
        return []
    return [(*m.span(), m[0]) for m in CANDIDATE.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            and not any(a < m.end() and m.start() < b for _, a, b, _ in taken)]


@dataclass
class Format:
    """A probabilistic automaton over character classes, with the surprise that its own strings cause.

    ``steps[state][class]`` is (next state, bits). ``mean`` and ``spread`` are those of the bits per character.
    """

    steps: list[dict[int, tuple[int, float]]]
    mean: float = 0.0
    spread: float = 0.0

    def bits(self, text: str) -> np.ndarray:
        """Bits of surprise at each character; the last is infinite where the automaton has no way on."""
        at, out = 0, []
        for c in text:
            at, bits = self.steps[at].get(CLASS_OF[c], (0, np.inf))
            out.append(bits)
            if bits == np.inf:
                break
        return np.array(out)

    def fits(self, text: str, deviations: float = 3.0) -> bool:
        """Whether the string is as likely, character by character, as those that the format was learned from."""
        bits = self.bits(text)
        return bool(abs(bits.mean() - self.mean) <= deviations * max(self.spread, 0.1) / len(text) ** 0.5)


def infer_format(strings: Sequence[str], confidence: float = 0.05) -> Format:
    """Merge the states of the strings' prefix tree whose futures do not differ significantly.

    Starting at the root, every state next to the merged part is compared with its states, most visited first.
    Two states are compatible if the shares of each next class and of ending, and so on for what follows, lie
    within Hoeffding's bound for their visits. A state that is compatible with none becomes part of it.
    """
    visits, ends, steps = [0], [0], [{}]  # steps: class -> [next state, times]
    for s in strings:
        at = 0
        visits[0] += 1
        for c in s:
            step = steps[at].setdefault(CLASS_OF[c], [len(visits), 0])
            if not step[1]:
                visits.append(0)
                ends.append(0)
                steps.append({})
            step[1] += 1
            at = step[0]
            visits[at] += 1
        ends[at] += 1
    width = (0.5 * np.log(2 / confidence)) ** 0.5

    def compatible(a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            bound = width * (visits[a] ** -0.5 + visits[b] ** -0.5)
            if abs(ends[a] / visits[a] - ends[b] / visits[b]) > bound:
                return False
            for c in steps[a].keys() | steps[b].keys():
                x, y = steps[a].get(c), steps[b].get(c)
                if abs((x[1] if x else 0) / visits[a] - (y[1] if y else 0) / visits[b]) > bound:
                    return False
                if x and y:
                    waiting.append((x[0], y[0]))
        return True

    def fold(a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            visits[a] += visits[b]
            ends[a] += ends[b]
            for c, (to, times) in steps[b].items():
                if c in steps[a]:
                    steps[a][c][1] += times
                    waiting.append((steps[a][c][0], to))
                else:
                    steps[a][c] = [to, times]

    merged = [0]
    while border := [(visits[to], -to, a, c) for a in merged for c, (to, _) in steps[a].items() if to not in merged]:
        _, to, a, c = max(border)
        for state in merged:
            if compatible(state, -to):
                steps[a][c][0] = state
                fold(state, -to)
                break
        else:
            merged.append(-to)
    place = {state: i for i, state in enumerate(merged)}
    found = Format([{c: (place[to], float(-np.log2(times / visits[s]))) for c, (to, times) in steps[s].items()}
                    for s in merged])
    bits = np.concatenate([found.bits(s) for s in strings])
    found.mean, found.spread = float(bits.mean()), float(bits.std())
    return found


def find_credentials(docs: DataFrame, sample: int = 300, least: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     ) -> DataFrame:
    """One row per document: id and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are matches of fixed patterns. Their credentials label what credentials look
    like: for each kind, ``sample`` different ones, drawn by hash, give an automaton. It then judges every other
    long run of letters and digits of the corpus; those that fit a format are added as kind ``format``. A kind with
    fewer than ``least`` different credentials teaches no format. Null and empty texts have no spans; rows that repeat
    an id get a row each; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fixed = [fixed_spans(t) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "fixed": [[dict(zip(("kind", "from", "to", "value"), s)) for s in f] for f in fixed],
                "others": [[dict(zip(("from", "to", "value"), c)) for c in candidates(t, f)]
                           for t, f in zip(batch["text"], fixed)]})

    scanned = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        scan, f"id {kind}, fixed array<struct<kind string, from long, to long, value string>>, "
              "others array<struct<from long, to long, value string>>"))
    values = scanned.select(F.explode("fixed").alias("found")).select("found.kind", "found.value")
    formats = []
    for name in KINDS[:3]:
        drawn = values.where(F.col("kind") == name).select("value").distinct().orderBy(F.xxhash64("value"), "value")
        strings = [r["value"] for r in drawn.limit(sample).collect()]
        formats += [infer_format(strings)] if len(strings) >= least else []

    @F.pandas_udf("array<boolean>")
    def judge(others: pd.Series) -> pd.Series:
        return others.map(lambda strings: [any(f.fits(s) for f in formats) for s in strings])

    judged = scanned.withColumn("fits", F.when(F.size("others") > 0, judge(F.col("others.value"))))
    added = F.expr("""transform(filter(arrays_zip(others, fits), x -> x.fits),
                      x -> struct('format' AS kind, x.others.from AS start, x.others.to AS end))""")
    spans = F.expr("transform(fixed, x -> struct(x.kind AS kind, x.from AS start, x.to AS end))")
    return judged.select(F.col("id").alias(id_col), F.concat(spans, F.coalesce(added, F.array().cast(
        "array<struct<kind:string,start:bigint,end:bigint>>"))).alias("spans"))

