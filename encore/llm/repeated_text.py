"""Removing passages that repeat across or within documents.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere else. The
suffixes that could repeat are few, so only those are sorted:

1. Every window of ``length`` bytes is filed under the least hash of the short grams in it. Equal
   windows share that gram, and neighbouring windows mostly do, so a document yields one run of
   windows for every few dozen bytes.
2. Runs that occur in full more than once repeat from end to end, and windows that occur twice in
   one document are found on the spot. Of the other runs that share their gram with a different
   one, each window becomes a suffix.
3. Sampled splitters deal these runs out by their gram, so that suffixes which may be equal meet in
   one bucket. There the suffixes are sorted by multikey quicksort and equal neighbours are found.
   Only a gram with very many different runs is spread over buckets; its different suffixes are
   compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import slices
from encore.session import new_workspace

LENGTH = 200
GRAM = 64
#: Runs whose suffixes are sorted together, about; a run has up to ``LENGTH`` - ``GRAM`` + 1.
TOGETHER = 2_000

_TABLE = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hasher:
    """Hashes of all substrings of a text, from one pass over it."""

    def __init__(self, text: np.ndarray):
        count = len(text)
        if count >= len(self._up):
            type(self)._up, type(self)._down = _powers(_BASE, 2 * count), _powers(_INVERSE, 2 * count)
        sums = np.cumsum(_TABLE[text] * self._up[:count], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    _up, _down = _powers(_BASE, 100_000), _powers(_INVERSE, 100_000)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def runs(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The runs of windows with one least gram: first and last start, gram hash and text hash.

    Runs with gram 0 hold the windows that occur more than once in this text.
    """
    codes = np.frombuffer(text, np.uint8)
    if len(codes) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hasher = Hasher(codes)
    places = np.arange(len(codes) - gram + 1)
    least = hasher.hash(places, places + gram)
    width, reach = length - gram + 1, 1
    while reach < width:  # the least of ever longer stretches
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(np.append(first, len(least)))
    if sizes.max() > width:  # a text that repeats itself: cut its runs to the usual size
        first = np.concatenate([np.arange(a, a + n, width) for a, n in zip(first, sizes, strict=True)])
    last = np.concatenate([first[1:], [len(least)]]) - 1
    found = first, last, least[first], hasher.hash(first, last + length)
    places = places[:len(least)]
    windows = hasher.hash(places, places + length)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return found
    change = np.diff(np.concatenate([[0], np.isin(windows, twice).astype(np.int8), [0]]))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    none = np.zeros(len(first), np.uint64)
    return tuple(np.concatenate(pair) for pair in zip(found, (first, last, none, none), strict=True))


def multikey_sort(strings: np.ndarray) -> np.ndarray:
    """The order of equally long byte strings, eight bytes at a time.

    All strings are sorted by their first eight bytes; groups that tie go on with the next.
    """
    words = np.ascontiguousarray(strings).view(">u8")
    order = np.argsort(words[:, 0], kind="stable")
    tied = np.zeros(len(order), np.int64)
    for column in range(1, words.shape[1]):
        before = words[order, column - 1]
        tied = np.cumsum(np.concatenate([[0], (before[1:] != before[:-1]) | (np.diff(tied) != 0)]))
        open_ = np.flatnonzero(np.bincount(tied)[tied] > 1)
        if not len(open_):
            break
        part = order[open_]
        order[open_] = part[np.lexsort((words[part, column], tied[open_]))]
    return order


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [runs(text or b"", length) for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            first, last, gram, whole = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("digest").take(pa.array(rows)),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(gram.view(np.int64)),
                 pa.array(whole.view(np.int64))], names=["id", "digest", "first", "last", "gram", "whole"])

    return run


def _cut_runs(length: int):
    """The text that the windows of each run cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for i in range(batch.num_rows):
                text, found = memoryview(batch.column("text")[i].as_buffer()), batch.column("runs")[i].values
                first, last = found.field("first"), found.field("last")
                parts = [text[a:b + length] for a, b in zip(first.to_pylist(), last.to_pylist(), strict=True)]
                same = pa.array(np.full(len(parts), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(same), batch.column("digest").take(same), found.field("gram"), first,
                     pa.array(map(bytes, parts), pa.binary())], names=["id", "digest", "gram", "first", "part"])

    return run


def _suffixes(parts: list[bytes], length: int) -> np.ndarray:
    """All windows of the parts, in order, padded to whole words of eight bytes."""
    counts = [len(part) - length + 1 for part in parts]
    out, at = np.zeros((sum(counts), -(-length // 8) * 8), np.uint8), 0
    for part, count in zip(parts, counts, strict=True):
        out[at:at + count, :length] = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, np.uint8), length)
        at += count
    return out


def _compare(length: int):
    """Repeated suffixes in a bucket of runs that is sorted by gram.

    About ``TOGETHER`` runs are taken at a time, with all runs of their grams. Only crowded grams
    are cut apart: their different suffixes are given out with their bytes, to be compared again.
    """

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        parts = rows.column("part").to_pylist()
        strings = _suffixes(parts, length)
        counts = np.array([len(part) - length + 1 for part in parts])
        owner = np.repeat(np.arange(len(parts)), counts)
        start = rows.column("first").to_numpy()[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = multikey_sort(strings)
        same = (strings[order[1:]] == strings[order[:-1]]).all(axis=1)
        repeats = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        crowded = rows.column("crowded").to_numpy()[owner[order]]
        again = order[crowded & ~np.concatenate([[False], same])]
        for at in np.array_split(again, len(again) // 20_000 + 1):
            yield give(rows, owner[at], start[at], start[at], pa.array([bytes(strings[k]) for k in at], pa.binary()))
        inside = np.zeros(len(order), bool)
        inside[order] = repeats
        joined = (owner[1:] == owner[:-1]) & inside[1:] & inside[:-1]
        first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
        yield give(rows, owner[first], start[first], start[last], pa.nulls(len(first), pa.binary()))

    def give(rows: pa.Table, owner: np.ndarray, first: np.ndarray, last: np.ndarray, suffix: pa.Array) -> pa.RecordBatch:
        columns = [rows.column(c).take(pa.array(owner)).combine_chunks() for c in ("id", "digest")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(first, pa.int32()), pa.array(last + length, pa.int32()), suffix],
            names=["id", "digest", "start", "end", "suffix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, "part", 250 * TOGETHER):
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                rows = pa.Table.from_batches(held)
                grams, whole = rows.column("gram").to_numpy(), rows.num_rows
                if not batch.column("crowded")[-1].as_py():  # the last gram may go on
                    whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield from compare(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held))

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes repeat: ``id``, ``digest`` of the text, and ``spans``.

    A span covers the bytes from ``start`` up to ``end``; spans may overlap. Documents without
    one have no row. ``digest`` tells rows apart that share an id.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "repeats")
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                       F.col(text_col).cast("binary").alias("text"))
    (rows.mapInArrow(_find_runs(length), f"id {kind}, digest long, first int, last int, gram long, whole long")
     .write.parquet(f"{path}/runs"))
    found = spark.read.parquet(f"{path}/runs")

    inside = found.where("gram = 0").select("id", "digest", F.col("first").alias("start"),
                                            (F.col("last") + length).alias("end"))
    found = found.where("gram != 0")
    shared = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("least"),
                                       F.max("whole").alias("most")).where("n > 1")
    (found.join(shared.select("gram", (F.col("least") != F.col("most")).alias("mixed")), "gram")
     .write.parquet(f"{path}/shared"))
    near = spark.read.parquet(f"{path}/shared")
    wholes = near.groupBy("gram", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.first("mixed").alias("mixed"),
        F.min_by(F.struct("id", "digest", "first", "last"), F.struct("digest", "first")).alias("one"))
    certain = near.join(wholes.where("n > 1").select("gram", "whole"), ["gram", "whole"], "left_semi").select(
        "id", "digest", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    unsure = wholes.where("mixed").select("gram", "one.*").groupBy("id", "digest").agg(
        F.collect_list(F.struct("first", "last", "gram")).alias("runs"))
    parts = rows.join(
        unsure.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "runs"),
        F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))).select(
        "id", "digest", "text", "runs").mapInArrow(
        _cut_runs(length), f"id {kind}, digest long, gram long, first int, part binary")
    parts.write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    crowded = parts.groupBy("gram").count().where(F.col("count") > TOGETHER).select("gram", F.lit(True).alias("many"))
    parts = parts.join(crowded, "gram", "left").withColumn("crowded", F.coalesce("many", F.lit(False))).drop("many")
    ordered = parts.repartitionByRange(
        "gram", F.when(F.col("crowded"), F.xxhash64("digest", "first"))).sortWithinPartitions("gram")
    compared = ordered.mapInArrow(_compare(length), f"id {kind}, digest long, start int, end int, suffix binary")
    compared.write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")
    outer = compared.where("suffix IS NOT NULL")
    across = outer.groupBy("suffix").count().where("count > 1").select("suffix")
    again = compared.where("suffix IS NULL").union(outer.join(across, "suffix", "left_semi").select(compared.columns))
    return (certain.union(inside).union(again.drop("suffix"))
            .groupBy("id", "digest").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the bytes that the spans cover, and the number of gaps."""
    change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    gone = np.cumsum(change)[:-1] > 0
    gaps = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), gaps


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Every row's id, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are judged on the texts as given and never cross rows; copies of a whole text of
    ``length`` bytes or more all go. Null texts are empty; shorter texts stay whole.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                       F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    spans = repeated_spans(docs, id_col, text_col, length).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, gaps = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                if found.is_valid:
                    ends = [found.values.field(c).to_numpy() for c in ("start", "end")]
                    text, gap = _cut(text, *ends)
                kept.append(text)
                gaps.append(gap if found.is_valid else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), batch.column("n_bytes"), pa.array(gaps, pa.int64())],
                names=["id", "kept", "n_bytes", "n_spans"])

    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    cut = joined.select("id", "text", "spans", F.octet_length("text").cast("long").alias("n_bytes")).mapInArrow(
        run, f"id {kind}, kept binary, n_bytes long, n_spans long")
    return cut.select(F.col("id").alias(id_col), "kept", "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans")
