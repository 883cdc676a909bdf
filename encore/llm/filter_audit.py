"""What text filters remove in every order in which they can be applied.

A document's outcome depends only on the set of filters that it fails. For each such set, one large
number holds the outcomes of all steps of all orders, 600 for five filters, in fields of 64 bits.
Adding up these numbers over the documents of a part counts all steps at once, and no field can
overflow into the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import slices

#: Short texts, repetitive words, many capitals, symbols of markup or code, copies of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, one bit each; words are split at ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITAL_PERCENT * len(text.decode("utf-8", "replace")),
             len(text.translate(None, _SYMBOLS)) < len(text))
    return sum(fail << i for i, fail in enumerate(fails))


def _steps() -> tuple[list[tuple[str, int]], dict[str, list[int]]]:
    """Every order and step, and for each counter the packed number of every set of failed filters."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(1, len(FILTERS) + 1)]
    own = np.array([1 << FILTERS.index(order[step - 1]) for order, step in steps])
    earlier = np.array([sum(1 << FILTERS.index(f) for f in order[:step - 1]) for order, step in steps])
    packed: dict[str, list[int]] = {"kept": [], "removed": [], "redundant": [], "unique_fails": []}
    for failed in range(1 << len(FILTERS)):
        fails, gone = (failed & own) > 0, (failed & earlier) > 0
        for name, outcome in (("kept", ~fails & ~gone), ("removed", fails & ~gone), ("redundant", fails & gone),
                              ("unique_fails", failed == own)):
            packed[name].append(int.from_bytes(outcome.astype("<u8").tobytes(), "little"))
    return steps, packed


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its number ``n`` of documents by ``failed`` filters, ``good`` and ``toxic``."""
    steps, packed = _steps()

    def total(outcome: str, rows: pd.DataFrame) -> np.ndarray:
        whole = sum(int(n) * packed[outcome][failed] for failed, n in zip(rows["failed"], rows["n"], strict=True))
        return np.frombuffer(whole.to_bytes(8 * len(steps), "little"), "<i8")

    out = pd.DataFrame(steps, columns=["filter_order", "step"])
    out.insert(0, "part", counts["part"].iloc[0])
    for name in packed:
        out[name] = total(name, counts)
    out["good_lost"] = total("removed", counts[counts["good"]])
    out["toxic_lost"] = total("removed", counts[counts["toxic"]])
    own = [order[step - 1] for order, step in steps]
    out["shapley"] = out["removed"].groupby(own).transform("sum")
    return out


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          part_col: str = "source") -> DataFrame:
    """One row for every part, order of the filters and step of it.

    Counts documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing that filter only), ``good_lost`` and ``toxic_lost`` (removed
    here and labelled ``quality`` or ``toxic`` 1), and ``shapley``, what the filter removes over all orders.

    A null text is empty, and a null part is the part with the empty name. A copy is a document whose
    text another one with a smaller id has, in any part; null ids count as the largest, and of rows that
    share the smallest id one is no copy. An empty table gives no rows.
    """
    copied = 1 << FILTERS.index("E")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array([failed_filters(text) for text in texts], pa.int32()),
                 pa.array([hashlib.sha256(text).digest()[:16] for text in texts], pa.binary())],
                names=["id", "part", "failed", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).cast("binary").alias("text"))
    rows = rows.mapInArrow(run, f"id {kind}, part string, failed int, digest binary")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = rows.join(known, "id", "left").fillna(False, ["good", "toxic"]).checkpoint()

    # count every document as a copy, then take the first of each text back out
    group = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", *group)).alias("first"))
    first = first.select("first.*").groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    as_copies = F.col("failed").bitwiseOR(F.lit(copied)).alias("failed")
    counts = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select("part", as_copies, "good", "toxic", "n")
              .union(first.select("part", as_copies, "good", "toxic", -F.col("n")))
              .union(first.select(*group, "n")).groupBy(*group).agg(F.sum("n").alias("n")))
    counters = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInPandas(
        audit_part, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counters))
