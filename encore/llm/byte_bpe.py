"""Byte-level BPE encoding and decoding.

Text repeats its words, so each task lists its distinct words and turns every document into
the places of its words in that list. Only the distinct words are encoded, many at a time: a fold
over their byte tokens merges each word's adjacent pair of the lowest rank until none is left.
Encoding needs no shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from encore.llm.words import replace_text, slices, texts

#: How text is split before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task holds before it starts a new list.
LISTED_WORDS = 200_000

#: Bytes of a word from which on it is folded by itself.
LONG_WORD = 500

#: Bits of a token in packed numbers, and the rank that stands for no merge.
_BITS = 20
_NONE = 2**19


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    lines = spark.read.text(path).where("value != ''").collect()  # a fixed vocabulary
    return {base64.b64decode(token): int(rank) for token, rank in (row["value"].split() for row in lines)}


class _Irregular(Exception):
    """White space that a split at single blanks would divide wrongly."""


class _Places(dict):
    """The word places of each run of text between blanks, as packed 32-bit numbers."""

    def __init__(self, split, lead: str):
        super().__init__()
        self.split, self.lead = split, lead

    def __missing__(self, run: str) -> bytes:
        if not run or run[-1].isspace():
            raise _Irregular
        self[run] = places = self.split(self.lead + run)
        return places


class _Words:
    """The distinct words met so far."""

    def __init__(self, pattern):
        self.pattern, self.places = pattern, {}
        self.first, self.later = _Places(self._split, ""), _Places(self._split, " ")

    def _split(self, text: str) -> bytes:
        places = self.places
        return array("i", [places.setdefault(word, len(places)) for word in self.pattern.findall(text)]).tobytes()

    def index(self, text: str) -> bytes:
        """The places of a text's words, packed."""
        head, *rest = text.split(" ")
        try:
            return (self.first[head] if head else b"") + b"".join(map(self.later.__getitem__, rest))
        except _Irregular:
            return self._split(text)


class _Merges:
    """Which token each pair of tokens merges into; a lower one merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {ranks[token[:i]] << _BITS | ranks[token[i:]]: rank for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array([*sorted(merged), np.iinfo(np.int64).max])
        self.merged = np.array([*map(merged.__getitem__, self.pairs[:-1].tolist()), _NONE])

    @cached_property
    def by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or ``_NONE``."""
        pairs = left << _BITS | right
        places = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[places] == pairs, self.merged[places], _NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word."""
        found = [self.ranks.get(word) for word in words]
        out = [b"" if rank is None else rank.to_bytes(4, "little") for rank in found]
        rest = [i for i, rank in enumerate(found) if rank is None and len(words[i]) <= LONG_WORD]
        ids, sizes = self.fold([words[i] for i in rest])
        packed, ends = ids.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        for i, start, end in zip(rest, [0, *ends], ends, strict=False):
            out[i] = packed[start:end]
        for i, rank in enumerate(found):
            if rank is None and len(words[i]) > LONG_WORD:
                out[i] = self.fold_long(words[i])
        return out

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        Every round merges the pair of the lowest rank, the first of equal ones, in each word that
        still has a pair to merge.
        """
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        ranks = np.full(len(tokens), _NONE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.of(tokens[inside], tokens[inside + 1])
        done = [(word[:0], tokens[:0])]
        while len(tokens):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            ends = np.append(starts[1:], len(tokens))
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(tokens)), starts)
            live = least >> 32 < _NONE
            kept = np.repeat(live, ends - starts)
            done.append((word[~kept], tokens[~kept]))
            at, starts, ends = least[live] & 0xFFFFFFFF, starts[live], ends[live]
            tokens[at], ranks[at], kept[at + 1] = least[live] >> 32, _NONE, False
            left, right = at[at > starts], at[at + 2 < ends]
            ranks[left - 1] = self.of(tokens[left - 1], tokens[left])
            ranks[right] = self.of(tokens[right], tokens[right + 2])
            word, tokens, ranks = word[kept], tokens[kept], ranks[kept]
        word, tokens = map(np.concatenate, zip(*done, strict=True))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def fold_long(self, word: bytes) -> bytes:
        """The packed ids of one word, with its pairs in a heap, so that time grows with its length."""
        tokens = self.bytes[np.frombuffer(word, np.uint8)]
        ranks = [*self.of(tokens[:-1], tokens[1:]).tolist(), _NONE]
        tokens, size = tokens.tolist(), len(word)
        before, after = [*range(-1, size - 1)], [*range(1, size + 1)]
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank < _NONE]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            if ranks[i] != rank:
                continue  # one of its tokens has merged since
            gone = after[i]
            tokens[i], tokens[gone], ranks[gone], after[i] = rank, None, _NONE, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0:
                    ranks[left] = (
                        self.by_pair.get(tokens[left] << _BITS | tokens[right], _NONE) if right < size else _NONE)
                    if ranks[left] < _NONE:
                        heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token is not None], "<u4").tobytes()


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
           pattern: str = PATTERN, with_decoded: bool = False) -> DataFrame:
    """The rows with ``token_ids`` in place of the text: 32-bit little-endian numbers, packed.

    Each match of ``pattern`` is encoded by itself; special tokens are ordinary text. Null and
    empty texts have no ids. ``with_decoded`` adds what ``decode`` would, without another Python
    process for each task.
    """
    if max(ranks.values()) >= _NONE:
        raise ValueError(f"ranks must be below {_NONE}")
    merges = _Merges(ranks)
    pieces = {rank: token for token, rank in ranks.items()} if with_decoded else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        words, packed = _Words(split), []
        for batch in slices(batches, text_col, 2_000_000):
            if len(packed) > LISTED_WORDS:
                words, packed = _Words(split), []
            places = [words.index(text) for text in texts(batch, text_col)]
            packed += merges.encode([word.encode() for word in islice(words.places, len(packed), None)])
            ids = [b"".join(map(packed.__getitem__, memoryview(p).cast("i"))) for p in places]
            new = {"token_ids": pa.array(ids, pa.binary())}
            if with_decoded:
                new["decoded"] = pa.array([_decoded(some, pieces) for some in ids], pa.binary())
            yield replace_text(batch, text_col, **new)

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text_col)
    return docs.mapInArrow(run, columns + "token_ids binary" + (", decoded binary" if with_decoded else ""))


def _decoded(ids: bytes | None, pieces: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for, piece after piece."""
    return b"".join(map(pieces.__getitem__, memoryview(ids or b"").cast("I")))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """The rows with ``decoded``, the bytes their ids stand for, after the ids.

    Null ids decode to no bytes. An id outside the vocabulary fails.
    """
    pieces = {rank: token for token, rank in ranks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ids_col):
            found = [_decoded(ids, pieces) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")
