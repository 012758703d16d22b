"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rollbook.llm.manifest import folded, manifest_audit, postorder_log, row_proofs


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands to the left and right of a leaf and of each node above it."""
    steps = []
    for level in levels[:-1]:
        other = "".join(level[place ^ 1 : (place ^ 1) + 1])
        steps.append((other, "") if place % 2 else ("", other))
        place //= 2
    return steps


def _expected(trees: dict) -> dict:
    """For each (tree, id, leaf): the tree's root, the root and the siblings on the way there."""
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    levels = {t: _levels([leaf for _, leaf in sorted(trees[t], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for t in names}
    top = _levels([levels[t][-1][0] for t in names])
    out = {}
    for k, t in enumerate(names):
        for place, leaf in enumerate(levels[t][0]):
            out.setdefault((t, leaf), []).append((levels[t][-1][0], top[-1][0], _siblings(levels[t], place) + _siblings(top, k)))
    return out


def test_nodes_are_logged_when_finished():
    assert postorder_log(["a"], 0) == ["a"]
    assert postorder_log(["a", "b", "c"], 2) == ["a", "b", _hash("ab"), "c", _hash("c"), _hash(_hash("ab") + _hash("c"))]


@pytest.mark.parametrize("span", [4, 1024])
def test_proofs_lead_to_the_root(spark, span):
    """Trees of one leaf, of full and broken runs, with repeated rows and null names and ids."""
    sizes = {"b": 1, "a": 2, None: 5, "": 8, "é": 23, "z": 64}
    rows = [(t, i if i % 9 else None, _hash(f"{t}{i}")) for t, n in sizes.items() for i in range(n)]
    rows += [rows[10], rows[10], ("z", 3, _hash("another row with the same id"))]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string").repartition(3).withColumn("row", F.col("tree"))
    trees = {t: [(i, leaf) for tree, i, leaf in rows if tree == t] for t in sizes}
    got = {}
    for r in row_proofs(leaves, span).withColumn("folded", folded("leaf", "path")).collect():
        assert r["folded"] == r["root"]
        got.setdefault((r["row"], r["leaf"]), []).append((r["subroot"], r["root"], [tuple(step) for step in r["path"]]))
    want = _expected(trees)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert row_proofs(leaves.limit(0), span).count() == 0


def test_changed_rows_are_found(spark, odd_documents, tmp_path):
    """Changing the character count of some documents is done on purpose, to see that the manifest notices."""
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    docs, trees = odd_documents.collect(), {}
    for r in docs:
        trees.setdefault(r["lang"], []).append((r["doc_id"], _leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])))
    proofs, want = _expected(trees), []
    for r in docs:
        leaf = copy = _leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])
        if r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and r["n_chars"] is not None:
            copy = _leaf(r["doc_id"], r["source"], r["lang"], r["n_chars"] + 1, r["text"])
        subroot, root, path = proofs[r["lang"], leaf].pop()
        for left, right in path:
            copy = _hash(left + copy + right)
        want.append((r["doc_id"], leaf, subroot, root, _hash("".join(a + b for a, b in path)), copy, copy == root))
    got = manifest_audit(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want} == {True, False}
