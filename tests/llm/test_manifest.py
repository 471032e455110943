"""The manifest against a tree that is built in plain Python, on rows with nulls, repeated ids and repeated rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest
from quarry.llm.manifest import build_manifest, folded


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, siblings as one text) of rows (id, text, lang)."""
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def climb(nodes):
        """Root, and the siblings of every node on the way to it."""
        own, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
        while len(nodes) > 1:
            runs = range(0, len(nodes), 8)
            for r in runs:
                for k in range(r, min(r + 8, len(nodes))):
                    for leaf in own[k]:
                        proofs[leaf] += "".join(nodes[r:k] + nodes[k + 1:r + 8])
            own = [sum(own[r:r + 8], []) for r in runs]
            nodes = [digest("".join(nodes[r:r + 8])) for r in runs]
        return nodes[0], proofs

    groups = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((-2**63 if i is None else i, digest(field(i) + field(lang) + field(text)), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in names}
    root, tops = climb([trees[g][0] for g in names])
    return [(i, leaf, trees[g][0], root, proof + top) for g, top in zip(names, tops)
            for (_, leaf, i), proof in zip(sorted(groups[g], key=lambda x: x[:2]), trees[g][1])]


@pytest.mark.parametrize("bits", [12, 3])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "SLOT_BITS", bits)
    monkeypatch.setattr(manifest, "LEVELS", bits // 3)
    rows = [(i * 37 % 1000, f"text {i}", "en") for i in range(400)] + [(i << 40, "é" * (i % 3), "é") for i in range(-30, 30)]
    rows += [(5, "a", None), (5, "b", None), (5, "a", None), (None, None, None), (None, "x", "en"), (None, "x", "en"), (7, "one", "zz"), (7, None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("root", F.lit(1)).repartition(5)
    found = build_manifest(table, ["doc_id", "lang", "text"], keep=["text"])
    assert found.columns == ["doc_id", "text", "leaf", "subroot", "root", "proof"]
    got = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in got)
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in got), key=repr) == sorted(
        plain(rows), key=repr)


def test_an_empty_table_and_a_single_row(spark):
    table = spark.createDataFrame([(3, "x", "en")], "doc_id long, text string, lang string")
    row = build_manifest(table, ["text"]).first()
    assert row.root == row.subroot == row.leaf == digest("1:x") and row.proof == []
    assert build_manifest(table.limit(0), ["text"]).count() == 0
