"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints that differ in two bits or fewer also have nearby bit counts in every
segment of the fingerprint: their vectors of segment counts lie within a Manhattan distance
of two, so both lie within one step of a common grid cell. Fingerprints meet in those cells.
Those that meet others are then compared exactly: both lie within one flipped bit of a common
pattern if and only if they differ in two bits or fewer. All members of such a pattern are
linked to its smallest one, so no group is ever expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.words import replace_text, slices

SEED = 42
SEGMENT_BITS = 4
SEGMENTS = 64 // SEGMENT_BITS


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z count as lower case. Fewer words than a shingle needs are one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, last, 100_000):
        hashes = np.array([digest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(last, start + 100_000))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """The id and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(text or b"", shingle_words) for text in batch.column("text").to_pylist()]
            yield replace_text(batch, "text", fingerprint=pa.array(found, pa.int64()))

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return (rows.mapInArrow(run, f"id {kind}, fingerprint long")
            .withColumnRenamed("id", id_col))


def _segment(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, i * SEGMENT_BITS).bitwiseAND(2**SEGMENT_BITS - 1)


def _cells(value: Column) -> Column:
    """The cell of segment counts and the cells one step up or down in one segment.

    A cell is one number with four bits for each count, and knows its step: 0, or the segment
    and direction. Counts run from 0 to 4, so steps neither borrow nor carry but at the ends,
    where no bit is left to flip and the step is left out.
    """
    counts = [F.bit_count(_segment(value, i)) for i in range(SEGMENTS)]
    own = F.lit(0).cast("long")
    for i, count in enumerate(counts):
        own = own.bitwiseOR(F.shiftleft(count.cast("long"), 4 * i))
    steps = [F.struct(own.alias("cell"), F.lit(0).alias("step"))]
    for i, count in enumerate(counts):
        unit = F.lit(1 << 4 * i).cast("long")
        up = F.struct((own + unit).alias("cell"), F.lit(i + 1).alias("step"))
        down = F.struct((own - unit).alias("cell"), F.lit(-i - 1).alias("step"))
        steps += [F.when(count < SEGMENT_BITS, up), F.when(count > 0, down)]
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _patterns(value: Column, step: Column) -> Column:
    """The bit patterns in the cell at ``step`` that are at most one flipped bit away."""
    first = (F.abs(step) - 1) * SEGMENT_BITS
    flips = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)),
                        lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), (first + k).cast("int")))
    wanted = F.filter(flips, lambda bit: (value.bitwiseAND(bit) == 0) == (step > 0))
    return F.when(step == 0, F.array(value)).otherwise(F.transform(wanted, lambda bit: value.bitwiseXOR(bit)))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints differing in ``max_bits`` bits or fewer.

    ``prints`` has distinct values in column ``fingerprint``. The links connect exactly the
    values that a chain of such near pairs connects, with at most 65 rows for a value.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = prints.select("fingerprint", F.inline(_cells(F.col("fingerprint"))))
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    near = cells.join(shared, "cell", "left_semi").select(
        "fingerprint", F.explode(_patterns(F.col("fingerprint"), F.col("step"))).alias("pattern"))
    least = near.groupBy("pattern").agg(
        F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"),
        F.max(F.col("fingerprint") == F.col("pattern")).alias("whole"))
    centre = {0: F.lit(None).cast("long"), 1: F.when(F.col("whole"), F.col("pattern")),
              2: F.col("least")}[max_bits]
    groups = least.where("least != most").select("pattern", centre.alias("a")).where("a IS NOT NULL")
    return (near.join(groups, "pattern").where("a != fingerprint")
            .select("a", F.col("fingerprint").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links between fingerprints that differ in
    ``max_bits`` bits or fewer. Null, empty and blank texts share fingerprint zero and are
    linked like others; a null id never names a component unless all its ids are null.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")).checkpoint()
    parts = connected_components(near_links(values.select("fingerprint"), max_bits))
    parts = values.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = parts.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
