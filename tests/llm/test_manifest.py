"""The Merkle manifest against a tree built and walked plainly; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from encore.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and for each leaf the steps of its way up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(places):
            ways[leaf].append("" if i ^ 1 >= len(nodes) else ("<" if i % 2 else ">") + nodes[i ^ 1])
            places[leaf] = i // 2
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def _expected(rows):
    """Rows of (id, part, leaf, claim)."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [_tree([row[2] for row in parts[name]]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, ways), shared in zip(names, trees, above, strict=True):
        for (doc, _, leaf, claim), way in zip(parts[name], ways, strict=True):
            folded = claim
            for step in way + shared:
                folded = _hash(step[1:] + folded if step[:1] == "<" else folded + step[1:])
            proof = _hash("".join(step[1:] for step in way + shared))
            found.append((doc, leaf, subroot, root, proof, folded, folded == root))
    return found


def _proved(spark, rows):
    frame = spark.createDataFrame(rows, "doc long, part string, leaf string, claim string")
    return [tuple(r) for r in manifest.prove(frame, "doc", "part", "leaf", "claim").collect()]


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_plain_trees(spark, monkeypatch, levels):
    """Records of two levels make trees several records deep."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 3, "": 1, "a": 37, "é": 16, "z": 2, "~": 17}
    rows = [(100 * n + i, part, _hash(f"{part}{i}"), _hash(f"{part}{i}" + "!" * (i % 5 == 0)))
            for n, (part, size) in enumerate(sizes.items()) for i in range(size)]
    assert sorted(_proved(spark, rows[::-1])) == sorted(_expected(rows))


def test_small_tables(spark):
    one = [(7, "a", _hash("x"), _hash("x"))]
    assert _proved(spark, one) == [(7, _hash("x"), _hash("x"), _hash("x"), _hash(""), _hash("x"), True)]
    assert _proved(spark, one[:0]) == []
    repeated = one * 3 + [(7, "a", _hash("y"), _hash("x")), (None, "a", _hash("z"), _hash("z"))]
    assert sorted(_proved(spark, repeated), key=str) == sorted(_expected(repeated), key=str)


def test_row_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c", 1), ("a", "bc", 1), (None, "c", 1), ("-", "c", 1), ("é", "", None)],
                                 "a string, b string, n int")
    found = [r[0] for r in rows.select(manifest.row_digest("a", "b", F.col("n"))).collect()]
    assert found == [_hash(text) for text in ("2:ab1:c1:1", "1:a2:bc1:1", "-1:c1:1", "1:-1:c1:1", "2:é0:-")]
