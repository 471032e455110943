"""Runs against a plain search for every period, on random words and on texts with nulls and odd white space."""

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.repetition import find_runs, grammar, periodic_runs


def plain(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            end = i + period
            if end - start >= max(6, 4 * period) and not any(
                    words[start:end - p] == words[start + p:end] for p in range(1, period)):
                found.append((start, end - start, period))
            i += i == start
    return sorted(found)


piece = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=7), st.integers(1, 9))


@settings(max_examples=600, deadline=None)
@given(st.lists(piece, max_size=6))
def test_runs_match_trying_every_period(pieces):
    words = [w for part, times in pieces for w in part * times]
    assert find_runs(words) == plain(words)


def test_long_runs_take_little_work():
    words = [b"%d" % i for i in range(5000)]
    assert find_runs(words * 7 + [b"0", b"x"]) == [(0, 35001, 5000)]
    assert find_runs([b"a"] * 200_000 + [b"b"]) == [(0, 200_000, 1)]
    assert find_runs(words * 3) == []


def test_the_grammar_keeps_no_pair_twice():
    words = [1, 2, 3, 1, 2, 3, 1, 2, 4, 4, 4, 4, 4]
    rules, rest = grammar(words)
    parts = [tuple(words[a:b]) for a, b in zip(rest, rest[1:])]
    assert sum(parts, ()) == tuple(words)
    pairs = [p for i, p in enumerate(zip(parts, parts[1:])) if i == 0 or p != (parts[i - 1], parts[i])]
    assert len(pairs) == len(set(pairs))
    for places, split, length in rules:
        assert len({tuple(words[p:p + length]) for p in places}) == 1 and 0 < split < length


def test_documents(spark):
    rows = [(1, "so it is " + "ha ha\nho " * 5 + "end"), (None, "x\u2003y " * 6), (2, None), (2, ""), (3, " \n"), (4, "no no no")]
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(table).collect()]
    assert sorted(found, key=repr) == sorted([
        (1, [(3, 15, 3)], "so it is ha ha ho end"), (None, [(0, 6, 1)], "x\u2003y"), (2, [], ""), (2, [], ""), (3, [], ""),
        (4, [], "no no no")], key=repr)
    assert periodic_runs(table.limit(0)).count() == 0
