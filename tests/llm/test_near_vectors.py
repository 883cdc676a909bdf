"""Near-duplicate vectors against all pairs; all vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from encore.llm import near_vectors


def _all_pairs(rows, least):
    """Links and smallest linked id of every row, by comparing all of them."""
    units = {}
    for place, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            units[place] = np.array(vector, np.float32).astype(float) / np.linalg.norm(np.array(vector, np.float32).astype(float))
    near = {a: [b for b in units if a != b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least] for a in units}
    found = []
    for place, (name, _) in enumerate(rows):
        seen, todo = {place}, [place]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        named = [rows[i][0] for i in seen if rows[i][0] is not None]
        found.append((name, len(near.get(place, [])), min(named, default=None)))
    return found


def _found(spark, rows, kind="float"):
    vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    return [tuple(r)[:3] for r in near_vectors.near_duplicates(vectors).collect()]


def _sorted(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("spread", [0.01, 0.2, 0.45])
def test_links_equal_all_pairs(spark, monkeypatch, spread):
    """Groups from tight to loose; at a loose one, some pairs of a group are linked and others are not."""
    monkeypatch.setattr(near_vectors, "BLOCK", 64)  # groups fill several windows
    monkeypatch.setattr(near_vectors, "RECALL", 1 - 1e-9)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((4, 8))
    rows = [c / np.linalg.norm(c) + spread * draw.standard_normal(8) / math.sqrt(8)
            for c, n in zip(centres, (150, 40, 3, 1), strict=True) for _ in range(n)]
    rows = [(i, [float(x) for x in 3 * row]) for i, row in enumerate([*rows, *draw.standard_normal((100, 8))])]
    assert _sorted(_found(spark, rows)) == _sorted(_all_pairs(rows, 0.9))


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (9, [1.0, 1.0]), (8, [2.0, 2.0]), (None, [1.0, 1.0]), (7, [-1.0, -1.0]), (10, [1.0, 1.0, 1.0]), (8, [1.0, 1.01]),
            (None, [0.0, 5.0])]
    for kind in ("float", "double"):
        assert _sorted(_found(spark, rows, kind)) == _sorted(_all_pairs(rows, 0.9))
    assert _found(spark, rows[:0]) == []


def test_the_limit_itself_is_linked(spark):
    assert {r[1] for r in _found(spark, [(1, [1.0, 0.0]), (2, [0.91, 0.4])], "double")} == {1}
    assert {r[1] for r in _found(spark, [(1, [1.0, 0.0]), (2, [0.89, 0.46])], "double")} == {0}


def test_clashing_columns_do_no_harm(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 5, "x"), (2, [1.0, 0.0], 6, "y")],
                                 "vec_id long, embedding array<double>, node long, leader string")
    assert {tuple(r) for r in near_vectors.near_duplicates(rows).collect()} == {(1, 1, 1, True), (2, 1, 1, False)}


def test_more_vectors_need_more_passes():
    angle = math.acos(0.9)
    assert near_vectors.passes_for(0, angle) >= 1
    assert near_vectors.passes_for(10**5, angle) < near_vectors.passes_for(10**8, angle) < 200
