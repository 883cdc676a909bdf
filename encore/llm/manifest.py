"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows are the leaves of one binary tree per part of the table, and the parts' roots are the leaves of
a tree above them. Inner nodes are the digest of the digests below them, so the manifest is a graph
addressed by content. It is stored as records of a digest and its children. A record spans ten
levels, with up to 1,024 children, so that a billion rows are three records deep.

A request for a row starts at the root and goes down by the digits of the row's place, one record at
a time. The children that it passes by are its proof. All rows below a record share the way to it, so
the steps above the last record are taken once for 1,024 rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import with_stored_index

#: Levels of a tree that one record spans.
LEVELS = 10
#: A part's rows are dealt over this many tasks where they meet the part's totals.
_SHARES = 256


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values, each with its length in bytes before it; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(children: list[str], height: int) -> list[list[str]]:
    """The nodes of a record from its children up to its own digest; a node without a neighbour goes up alone."""
    levels = [children]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _passed(levels: list[list[str]], child: int) -> list[str]:
    """The nodes beside the way from a child up to its record: the side and digest of each, or nothing."""
    steps = []
    for nodes in levels[:-1]:
        beside = child ^ 1
        steps.append(("<" if beside < child else ">") + nodes[beside] if beside < len(nodes) else "")
        child >>= 1
    return steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and the nodes beside its way lead to."""
    for step in steps:
        leaf = _digest(step[1:] + leaf if step[:1] == "<" else leaf + step[1:])
    return leaf


def _height(nodes: Column) -> Column:
    """Levels above a number of leaves."""
    return F.length(F.bin(nodes - 1)) - (nodes == 1).cast("int")


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees from leaves ``tree``, ``rank``, ``digest`` and ``levels`` (height of the tree).

    Returns the roots (``tree``, ``digest``) and the records (``digest``, ``height``, ``children``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [_levels(children, height)[-1][0] for children, height in
                       zip(batch.column("children").to_pylist(), batch.column("height").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())],
                                             names=[*batch.schema.names, "digest"])

    left = nodes.agg(F.max("levels")).first()[0] or 0
    roots, records = nodes.where("levels = 0").select("tree", "digest"), []
    while left > 0:
        height = F.least("levels", F.lit(LEVELS))
        runs = (nodes.where("levels > 0").withColumn("height", height)
                .groupBy("tree", F.expr("shiftright(rank, height)").alias("rank"), "levels", "height")
                .agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children")))
        built = runs.mapInArrow(run, "tree string, rank long, levels int, height int, children array<string>, "
                                     "digest string").checkpoint()
        records.append(built.select("digest", "height", "children"))
        nodes = built.select("tree", "rank", "digest", (F.col("levels") - F.col("height")).alias("levels"))
        roots = roots.union(nodes.where("levels = 0").select("tree", "digest"))
        left -= LEVELS
    return roots, records


def _descend(requests: DataFrame, records: DataFrame, deepest: int, floor: int) -> DataFrame:
    """Follow requests down to ``floor`` levels or fewer.

    A request has ``tree``, ``subroot``, ``rank``, ``levels`` to go, ``digest`` and ``steps``.
    Every record gives a request for each of its children, with the nodes it passes put before the
    steps from above, as a proof is read from the leaf to the root.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = _levels(row["children"], row["height"])
                count = len(row["children"])
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([row["tree"]] * count, pa.string()),
                    "subroot": pa.array([row["subroot"]] * count, pa.string()),
                    "rank": pa.array([(row["rank"] << row["height"]) + i for i in range(count)], pa.int64()),
                    "levels": pa.array([row["levels"] - row["height"]] * count, pa.int32()),
                    "digest": pa.array(row["children"], pa.string()),
                    "steps": pa.array([_passed(levels, i) + row["steps"] for i in range(count)], pa.list_(pa.string()))})

    while deepest > floor:
        below = requests.where(F.col("levels") > floor).join(records, "digest").mapInArrow(
            run, "tree string, subroot string, rank long, levels int, digest string, steps array<string>")
        requests = requests.where(F.col("levels") <= floor).union(below.select(requests.columns)).checkpoint()
        deepest -= LEVELS
    return requests


def prove(rows: DataFrame, id_col: str, part_col: str, leaf_col: str, claim_col: str | None = None) -> DataFrame:
    """Build the manifest of a table and check every row against its root.

    ``leaf_col`` holds the rows' digests. In each part, null being one, leaves ascend by id, rows that
    repeat an id by digest; parts ascend by name. ``claim_col`` holds the digests of the rows as they are
    now, by default the same. Returns the id, ``leaf``, ``subroot`` (of the part), ``root``,
    ``proof_sha256`` (of the digests beside the row's way up), ``folded_root`` (what the claim leads to)
    and ``verified``. An empty table has no root and no rows.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))  # null first, never null
    rows = rows.select(F.col(id_col).alias("id"), part.alias("tree"), F.col(leaf_col).alias("digest"),
                       F.col(claim_col or leaf_col).alias("claim"))
    placed = with_stored_index(rows.orderBy("tree", "id", "digest").checkpoint(), "place")
    parts = placed.groupBy("tree").agg(F.min("place").alias("first"), _height(F.count(F.lit(1))).alias("levels")).checkpoint()
    share = F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))).alias("share")
    leaves = (placed.withColumn("share", F.pmod("place", F.lit(_SHARES)).cast("int"))
              .join(parts.select("*", share), ["tree", "share"]).withColumn("rank", F.col("place") - F.col("first")))
    subroots, low = _grow(leaves.select("tree", "rank", "digest", "levels"))

    ordered = with_stored_index(subroots.orderBy("tree").checkpoint(), "rank")
    above = _height(ordered.agg(F.count(F.lit(1))).scalar()).cast("int")
    top = ordered.select(F.lit("").alias("tree"), "rank", "digest", above.alias("levels")).checkpoint()
    root, high = _grow(top)
    records = None
    for some in low + high:
        records = some if records is None else records.union(some)

    start = root.select("tree", F.lit(None).cast("string").alias("subroot"), F.lit(0).cast("long").alias("rank"), F.lit(0).alias("levels"), "digest",
                        F.array().cast("array<string>").alias("steps"))
    tallest = top.agg(F.max("levels")).first()[0] or 0
    if records is not None:
        records = records.dropDuplicates(["digest"]).checkpoint()
        start = _descend(start.withColumn("levels", F.lit(tallest)), records, tallest, 0)
    known = ordered.join(parts, "tree").select("tree", "rank", "levels", F.col("digest").alias("subroot"))
    ways = start.select("rank", "digest", "steps").join(known, "rank").select(
        "tree", "subroot", F.lit(0).cast("long").alias("rank"), "levels", "digest", "steps")
    if records is not None:
        ways = _descend(ways, records, parts.agg(F.max("levels")).first()[0] or 0, LEVELS)
        ways = ways.join(records, "digest", "left")
    else:
        ways = ways.select("*", F.lit(0).alias("height"), F.lit(None).cast("array<string>").alias("children"))
    ways = ways.select("tree", "subroot", F.col("rank").alias("run"), F.when(F.col("levels") > 0, F.col("height")).otherwise(0).alias("height"),
                       F.when(F.col("levels") > 0, F.col("children")).otherwise(F.array("digest")).alias("children"), "steps")

    asked = (leaves.withColumn("height", F.least("levels", F.lit(LEVELS)))
             .groupBy("tree", F.expr("shiftright(rank, height)").alias("run"))
             .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "claim"))).alias("asked")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("height", "children", "steps", "asked")}
                children, shared, asked = row["children"].as_py(), row["steps"].as_py(), row["asked"].values
                levels = _levels(children, row["height"].as_py())
                ways = [_passed(levels, child) + shared for child in range(len(children))]
                claims = asked.field("claim").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    asked.field("id"), pa.array(children), pa.array([batch.column("subroot")[i].as_py()] * len(ways)),
                    pa.array([_digest("".join(step[1:] for step in way)) for way in ways]),
                    pa.array([fold(claim, way) for claim, way in zip(claims, ways, strict=True)])],
                    names=["id", "leaf", "subroot", "proof_sha256", "folded_root"])

    kind = rows.schema["id"].dataType.simpleString()
    proofs = asked.join(ways, ["tree", "run"]).mapInArrow(
        run, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    whole = root.select("digest").scalar()
    return proofs.select(
        F.col("id").alias(id_col), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == whole).alias("verified"))
