"""Near-duplicate vectors by cosine similarity, found in sorted passes over random projections.

A pass gives every vector the signs of its products with random directions, one after the other,
as its place in a sorted order. Vectors at a small angle share long beginnings of signs and come to
lie near each other, in some passes at least. A window moves along the order and compares vectors
with their neighbours in double precision; pairs found in any pass are kept.

Large groups of near copies would fill any window. A few passes therefore first gather vectors
around leaders: if all lie within half the allowed angle of their leader, every two of them are
linked, and no pair needs a look. Later passes compare leaders, and the angles between them mostly
tell whether all or none of their vectors are linked. Where they don't, the vectors themselves are
compared, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components

#: Vectors in a block. A window is a block and the one after it.
BLOCK = 1024
#: Random directions in a pass.
SIGNS = 62
#: Chance that the passes bring together two vectors just at the allowed angle.
RECALL = 0.98
#: Angles are trusted up to this error.
_ERROR = 1e-6
_SEED = 42


def passes_for(vectors: int, angle: float) -> int:
    """How many passes find ``RECALL`` of the pairs at ``angle``, whatever the number of vectors.

    Such a pair shares a window if it agrees in about as many signs as halve all vectors down to
    a block, and it agrees in each with a chance that depends on the angle alone.
    """
    signs = max(0.0, math.log2(max(vectors, 1) / BLOCK)) + 1
    return math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - angle / math.pi) ** signs))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The vectors of a binary column, all of one length."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _as_bytes(vectors: DataFrame, vector_col: str, kind: str) -> DataFrame:
    """Columns ``id``, ``node`` (a number of the row) and ``vector`` (bytes).

    The vector is null where it can't be compared: no components, null or non-finite ones, or only zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column("vector"):
                values = row.values
                values = None if values is None or values.null_count else values.to_numpy().astype(kind)
                good = values is not None and len(values) and np.isfinite(values).all() and values.any()
                found.append(values.tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), pa.array(found, pa.binary())],
                                             names=["id", "node", "vector"])

    id_kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.select("id", F.monotonically_increasing_id().alias("node"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(run, f"id {id_kind}, node long, vector binary")


def _in_order(leaders: DataFrame, passes: range, kind: str) -> DataFrame:
    """The rows once for each pass, spread and sorted by the pass's signs.

    Many equal vectors have equal signs; the row's number then divides them among tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(vector) for vector in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units = _unit(_matrix(rows.column("vector"), kind))
                for number in passes:
                    place = (number, units.shape[1])
                    if place not in directions:
                        directions[place] = np.random.default_rng([_SEED, *place]).standard_normal((place[1], SIGNS))
                    signs = (units @ directions[place] > 0) @ (1 << np.arange(SIGNS - 1, -1, -1))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(signs), number, np.int32)), pa.array(signs)],
                        names=[*rows.schema.names, "pass", "signs"])

    schema = ", ".join(f"{name} {kind}" for name, kind in leaders.dtypes)
    order = ["pass", F.octet_length("vector"), "signs", "node"]
    return leaders.mapInArrow(run, f"{schema}, pass int, signs long").repartitionByRange(*order).sortWithinPartitions(*order)


def _blocks(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple]:
    """Sorted rows in blocks: whether a block follows the last one, nodes, radii, sizes and unit vectors."""
    held: list[tuple] = []
    last = None
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("pass", "node", "radius", "size", "vector")]
        for row in zip(*columns, strict=True):
            run = (row[0], len(row[4]))
            if held and (run != last or len(held) == BLOCK):
                yield last, *_block(held, kind)
                held = []
            last = run
            held.append(row)
    if held:
        yield last, *_block(held, kind)


def _block(rows: list[tuple], kind: str) -> tuple:
    _, nodes, radii, sizes, vectors = zip(*rows, strict=True)
    units = _unit(np.frombuffer(b"".join(vectors), kind).reshape(len(rows), -1))
    return np.array(nodes), np.array(radii), np.array(sizes), units


def _gather(leaders: DataFrame, number: int, reach: float, kind: str) -> DataFrame:
    """One pass in which leaders join another one of their block, if all of their vectors lie within ``reach`` of it.

    Returns ``node``, its new ``leader``, and the leader's ``radius`` and ``size`` from this pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, radii, sizes, units in _blocks(batches, kind):
            far = _angles(units, units) + radii[None, :]
            np.fill_diagonal(far, radii)
            near = far <= reach
            leader = np.arange(len(nodes))
            free = np.ones(len(nodes), bool)
            for i in np.flatnonzero(near.sum(1) > 1):
                if free[i]:
                    joined = near[i] & free
                    joined[i] = True
                    leader[joined], free[joined] = i, False
            radius, size = np.zeros(len(nodes)), np.zeros(len(nodes), np.int64)
            np.maximum.at(radius, leader, far[leader, np.arange(len(nodes))])
            np.add.at(size, leader, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[leader]), pa.array(radius), pa.array(size)],
                                             names=["node", "leader", "radius", "size"])

    return _in_order(leaders, range(number, number + 1), kind).mapInArrow(
        run, "node long, leader long, radius double, size long")


def _compare(leaders: DataFrame, passes: range, angle: float, kind: str) -> DataFrame:
    """Pairs ``a``, ``b`` of leaders with vectors that may be linked; ``sure`` if all of them are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for block in _blocks(batches, kind):
            order, nodes, radii, _, units = block
            for other in (block, before):
                if other is None or other[0] != order:
                    continue
                far, reach = _angles(units, other[4]), radii[:, None] + other[2][None, :]
                near = np.where(reach > 0, far - reach <= angle + _ERROR, units @ other[4].T >= math.cos(angle))
                i, j = np.nonzero(near)
                i, j = (i[i > j], j[i > j]) if other is block else (i, j)
                sure = (reach[i, j] == 0) | (far[i, j] + reach[i, j] <= angle - _ERROR)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(nodes[i], other[1][j])), pa.array(np.minimum(nodes[i], other[1][j])),
                     pa.array(sure)], names=["a", "b", "sure"])
            before = block

    return _in_order(leaders, passes, kind).mapInArrow(run, "a long, b long, sure boolean").distinct()


def _compare_members(pairs: DataFrame, members: DataFrame, least: float, kind: str) -> DataFrame:
    """Compare the vectors of two leaders with each other, in blocks of about ``BLOCK``.

    ``members`` has ``node``, ``leader``, ``size`` (of the leader's group) and ``vector``. Returns ``node``,
    ``a``, ``b`` and ``n``, the number of vectors on the other side that the node is linked to.
    """
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("leader")).distinct()
    blocks = members.join(needed, "leader").groupBy("leader", part.alias("part")).agg(
        F.collect_list(F.struct("node", "vector")).alias("rows"))
    sides = [blocks.select(F.col("leader").alias(side), F.col("rows").alias(f"rows_{side}")) for side in ("a", "b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, units = [], []
                for side in ("rows_a", "rows_b"):
                    held = batch.column(side)[row].values
                    nodes.append(held.field("node").to_numpy())
                    units.append(_unit(_matrix(held.field("vector"), kind)))
                linked = units[0] @ units[1].T >= least
                counts = np.concatenate([linked.sum(1), linked.sum(0)])
                found = np.concatenate(nodes)[counts > 0]
                a, b = (pa.array([batch.column(side)[row].as_py()] * len(found), pa.int64()) for side in ("a", "b"))
                yield pa.RecordBatch.from_arrays([pa.array(found), a, b, pa.array(counts[counts > 0])],
                                                 names=["node", "a", "b", "n"])

    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").mapInArrow(
        run, "node long, a long, b long, n long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = 0.9) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine is ``min_cosine`` or more; ``n_links`` counts the others
    that a vector is linked to, and ``component_id`` is the smallest id reachable over links. A vector
    that is null, empty or zero, or holds null or non-finite components, is linked to nothing, and
    vectors of different lengths are not linked. Rows that repeat an id count as vectors of their own;
    a null id names a component only if all its ids are null. ``kept`` marks the rows whose id names
    their component. No link is false; of pairs just at the limit, about ``RECALL`` are found, of
    closer ones more.
    """
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.simpleString() == "float" else "<f8"
    angle = math.acos(min_cosine)
    rows = _as_bytes(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector", kind).checkpoint()
    usable = rows.where("vector IS NOT NULL")
    total = usable.count()

    # gather: each pass leaves about one leader in a block of near copies, so a few passes do for any group
    leaders = usable.select("node", "vector", F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size"))
    led = usable.select("node", F.col("node").alias("leader"))
    rounds = 1 + math.ceil(math.log(max(total, 2), BLOCK))
    for number in range(rounds):
        found = _gather(leaders, number, angle / 2 - _ERROR, kind).checkpoint()
        moved = found.where("node != leader").select(F.col("node").alias("leader"), F.col("leader").alias("next"))
        led = led.join(moved, "leader", "left").select("node", F.coalesce("next", "leader").alias("leader"))
        kept = found.where("node = leader").select("node", "radius", "size")
        leaders = leaders.select("node", "vector").join(kept, "node")
    led, leaders = led.checkpoint(), leaders.checkpoint()

    pairs = _compare(leaders, range(rounds, rounds + passes_for(leaders.count(), angle)), angle, kind).checkpoint()
    sizes = leaders.select(F.col("node").alias("leader"), "size")
    members = led.join(sizes, "leader")
    doubtful = pairs.where("NOT sure")
    looked = _compare_members(doubtful, members.join(usable.select("node", "vector"), "node"),
                              min_cosine, kind).checkpoint()
    links = pairs.where("sure").select("a", "b").union(looked.select("a", "b")).distinct()

    both = pairs.where("sure").select(F.inline(F.array(
        F.struct(F.col("a").alias("leader"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("leader"), F.col("a").alias("other")))))
    around = both.join(sizes.withColumnRenamed("leader", "other"), "other").groupBy("leader").agg(F.sum("size").alias("around"))
    single = looked.groupBy("node").agg(F.sum("n").alias("single"))
    counted = (members.join(around, "leader", "left").join(single, "node", "left")
               .join(connected_components(links).withColumnRenamed("node", "leader"), "leader", "left")
               .select("node", (F.col("size") - 1 + F.coalesce("around", F.lit(0)) + F.coalesce("single", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "leader").alias("component")))
    named = rows.select("id", "node").join(counted, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(first, "component").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
