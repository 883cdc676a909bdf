"""Per-word work on text columns, done once for each distinct word.

Running text repeats its words, so anything that depends on a word alone is computed for
the distinct words of a slice of rows and looked up for the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of text, one row at least.

    This bounds a task's memory however long the texts are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        sizes = np.diff(np.frombuffer(lengths.buffers()[1], np.int64)[
            lengths.offset:lengths.offset + len(lengths) + 1])
        ends = np.cumsum(sizes)
        start, before = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; a null text is empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def replace_text(batch: pa.RecordBatch, column: str, **new: pa.Array) -> pa.RecordBatch:
    """The batch without its text column and with the ``new`` columns at the end."""
    kept = [name for name in batch.schema.names if name != column]
    return pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + list(new.values()),
                                      names=kept + list(new))


class WordTable:
    """A row of numbers for each distinct word, computed on first sight.

    ``compute`` turns a list of words into an array with one row for each. When ``limit``
    words are held, the table starts anew, so its memory is bounded on any vocabulary.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.places: dict[str, int] = {}
        self.parts: list[np.ndarray] = []

    def rows(self, documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The table, the place of every word in it, and the number of words per document."""
        distinct = set().union(*documents)
        missing = [word for word in distinct if word not in self.places]
        if len(self.places) + len(missing) > self.limit and self.places:
            self.places, self.parts, missing = {}, [], list(distinct)
        if missing:
            self.places.update(zip(missing, range(len(self.places), len(self.places) + len(missing)),
                                   strict=True))
            self.parts = [np.concatenate([*self.parts, self.compute(missing)])]
        counts = np.fromiter(map(len, documents), np.int64, len(documents))
        places = np.fromiter((place for words in documents for place in map(self.places.__getitem__, words)),
                             np.int64, int(counts.sum()))
        table = self.parts[0] if self.parts else self.compute([])
        return table, places, counts


def per_document(values: np.ndarray, counts: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """Reduce the rows of ``values`` over the words of each document; zero where it has none."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    filled = counts > 0
    if filled.any():
        starts = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
        out[filled] = reduce.reduceat(values, starts, axis=0)
    return out
