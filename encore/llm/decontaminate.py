"""Finding benchmark items inside training documents.

A short item inside a long document has next to no Jaccard similarity with it. Items are
therefore partitioned by size, and for each size the documents are cut into overlapping
windows twice as long as the items. An item then makes up a large part of some window, and
its MinHash values agree with that window's with near certainty. Every candidate is verified
against all word shingles of the document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm.exact_dedup import row_key, without
from encore.llm.words import WordTable, slices, texts

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: MinHash values per window. A window that shares a fifth of its shingles with an item is
#: missed with a probability of 0.8**48, one in 45,000.
HASHES = 48
#: Items compared in one pass over the documents; more items take more passes. This bounds
#: what each task holds.
ITEMS_PER_PASS = 20_000

_BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_ODD = np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, given hashes of the words; fewer words are one run."""
    size = min(len(words), SHINGLE_WORDS)
    count = len(words) - size + 1 if size else 0
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = _mix(out ^ words[i:i + count])
    return out


def split_words(text: str) -> list[bytes]:
    """Words in lower case; punctuation separates them."""
    return text.lower().encode().translate(_BLANK).split()


@dataclass
class Items:
    """The items of one size class: ids, shingle sets and their sorted MinHash values.

    ``known`` tells by a part of a value whether it may be among them.
    """

    window: int
    ids: list
    shingles: list[np.ndarray]
    keys: np.ndarray
    owners: np.ndarray
    known: np.ndarray


def _least(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every hash function, the least value in each run of shingles; runs follow each other.

    The number of the function takes the lowest bits, so values of different functions differ.
    """
    return np.stack([(np.minimum.reduceat(shingles * odd, starts) & ~np.uint64(63)) | np.uint64(i)
                     for i, odd in enumerate(_ODD)])


def _blocks_of(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` that cut up runs of ``counts``, and the blocks per run."""
    blocks = -(-counts // size)
    inside = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(np.cumsum(counts) - counts, blocks) + inside * size, blocks


def size_classes(items: list[tuple]) -> list[Items]:
    """Group items ``(id, text)`` by the number of their shingles, in powers of two."""
    classes: dict[int, list] = {}
    for item_id, text in items:
        shingles = np.unique(shingle_hashes(_hash_words(split_words(text or ""))))
        if len(shingles):
            classes.setdefault(int(len(shingles) - 1).bit_length(), []).append((item_id, shingles))
    out = []
    for power, members in sorted(classes.items()):
        sets = [shingles for _, shingles in members]
        starts = np.cumsum([0, *map(len, sets[:-1])])
        keys = _least(np.concatenate(sets), starts).ravel()
        owners = np.tile(np.arange(len(sets)), HASHES)
        order = np.argsort(keys, kind="stable")
        known = np.zeros(2**20 - 3, bool)
        known[(keys >> np.uint64(6)) % np.uint64(len(known))] = True
        out.append(Items(2**power, [i for i, _ in members], sets, keys[order], owners[order], known))
    return out


def document_shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of documents whose word hashes follow each other, and their number in each."""
    ends = np.repeat(np.cumsum(counts), counts)
    inside = np.flatnonzero(np.arange(len(words)) + SHINGLE_WORDS <= ends)
    every = shingle_hashes(words)
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    last = np.cumsum(counts)[few]
    short = [shingle_hashes(words[end - count:end])[0] for end, count in zip(last, counts[few], strict=True)]
    places = np.concatenate([inside, last - counts[few]])
    order = np.argsort(places, kind="stable")
    shingles = np.concatenate([every[inside], np.array(short, np.uint64)])[order]
    return shingles, np.where(counts < SHINGLE_WORDS, np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)


def contained(shingles: np.ndarray, counts: np.ndarray, classes: list[Items]) -> list[tuple]:
    """The items of which documents hold enough shingles: ``(row, item id, containment)``."""
    rows = np.flatnonzero(counts)
    if not len(rows) or not classes:
        return []
    starts, blocks = _blocks_of(counts[rows], classes[0].window)
    least, size, asked = _least(shingles, starts), classes[0].window, set()
    for place, items in enumerate(classes):
        starts, blocks = _blocks_of(blocks, items.window // size)
        halves, size = np.minimum.reduceat(least, starts, axis=1), items.window
        least = halves
        # Each half and the next make up a window, so every run of up to ``window`` shingles lies in one.
        windows = halves.copy()
        owner = np.repeat(np.arange(len(rows)), blocks)
        joined = np.flatnonzero(owner[1:] == owner[:-1])
        windows[:, joined] = np.minimum(halves[:, joined], halves[:, joined + 1])
        at = np.flatnonzero(items.known[(windows >> np.uint64(6)).ravel() % np.uint64(len(items.known))])
        keys = windows.ravel()[at]
        first, last = (np.searchsorted(items.keys, keys, side) for side in ("left", "right"))
        for a, b, row in zip(first, last, owner[at % len(owner)], strict=True):
            asked.update((int(row), place, int(k)) for k in items.owners[a:b])
    found, ends, whole, row_of = [], np.cumsum(counts[rows]), None, -1
    for row, place, k in sorted(asked):
        if row != row_of:
            whole, row_of = np.unique(shingles[ends[row] - counts[rows[row]]:ends[row]]), row
        share = np.isin(classes[place].shingles[k], whole, assume_unique=True).mean()
        if share >= CONTAINMENT:
            found.append((int(rows[row]), classes[place].ids[k], float(share)))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ids, and ``containment`` from 0.8 to 1.

    Containment is the share of the item's distinct five-word shingles found anywhere in the
    document. Case and punctuation do not count. Items under five words are found in documents
    that consist of the same words alone. Null and blank items or texts match nothing; repeated
    rows on either side are reported once.
    """
    kinds = [benchmark.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()]
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(item_col, item_text_col).distinct()
    passes = []
    for block in _blocks(items):
        passes.append(rows.mapInArrow(_search(size_classes(block), to_arrow_type(benchmark.schema[item_col].dataType)),
                                      f"doc {kinds[1]}, item {kinds[0]}, containment double"))
    if not passes:
        return rows.where("false").select(F.col("doc").alias(id_col), F.lit(None).cast(kinds[0]).alias(item_col),
                                          F.lit(0.0).alias("containment"))
    out = passes[0]
    for more in passes[1:]:
        out = out.union(more)
    return out.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("containment").alias("containment"))


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, read partition by partition."""
    block: list[tuple] = []
    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
    if block:
        yield block


def _search(classes: list[Items], id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_hash_words)
        for batch in slices(batches, "text"):
            words, places, counts = table.rows([split_words(text) for text in texts(batch, "text")])
            found = contained(*document_shingles(words[places], counts), classes)
            if found:
                rows, ids, shares = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(rows)), pa.array(ids, id_type), pa.array(shares)],
                    names=["doc", "item", "containment"])

    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, in their own columns."""
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    return without(docs, find_leaks(rows, benchmark, "key").select("key"), id_col, text_col)
