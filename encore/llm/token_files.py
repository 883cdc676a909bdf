"""Token ids in compressed binary packs.

Ids are stored as 32-bit little-endian numbers, in ascending order of the documents' ids. Each
document is compressed by itself with a zstandard dictionary that all share, so a short one
costs little space and can be read without its neighbours. The files are Parquet, with one pack
of documents per row:

``shard``, ``pack``      place in the order of documents
``first_id``, ``last_id``  range of document ids, for skipping packs
``documents``            per document: id, offset and length in ``payload``, ids before it in
                         the shard, number of ids
``payload``              the documents' zstandard frames, one after the other
``dictionary_hash``      XXH64 of the dictionary, which lies beside the packs in ``dictionary``

Spark writes them, so they can lie in any store and a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from encore.llm.words import slices, texts

#: Documents from which the dictionary is trained, about. It changes sizes only, never ids.
TRAINING_DOCUMENTS = 2_000
TRAINING_BYTES = 65_536
DICTIONARY_BYTES = 112_640
PACK_BYTES = 4_000_000
LEVEL = 3
#: Bytes of words and ids that a task keeps, about, before it starts anew.
_CACHED_BYTES = 100_000_000
_CLOSE = frozenset(".,;:!?")
_TOKEN_ID = attrgetter("id")


class _Letters(dict):
    """How a tokenizer's model spells each letter: in lower case, a printable sign for every byte.

    Fails for all but letters of long standing, which every library takes for letters.
    """

    def __init__(self):
        super().__init__()
        signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = lambda text: signs.pre_tokenize_str(text)[0][0]

    def __missing__(self, letter: str) -> str:
        lower = letter.lower()
        if len(lower) > 1 or any(unicodedata.ucd_3_2_0.category(sign)[0] != "L" for sign in letter + lower):
            raise KeyError(letter)
        self[letter] = found = self.signs(lower)
        return found


class WordIds(dict):
    """Packed ids of the words between white space, encoded on first sight.

    The tokenizer must drop white space and split letters from punctuation, as those with word
    ends do. If it also takes letters in lower case and byte by byte, words of letters alone go
    straight to its model, which is several times faster. Holds a bounded number of words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters, self.held = self.tokenizer.model, _Letters(), 0
        parts = json.loads(tokenizer_json)
        self.direct = (_kinds(parts["normalizer"], "normalizers") == ["NFC", "Replace", "Lowercase"]
                       and _kinds(parts["pre_tokenizer"], "pretokenizers") == ["Split", "ByteLevel"])

    def encode(self, documents: list[str]) -> list[bytes]:
        """The ids of each document without special tokens, packed."""
        if self.held > _CACHED_BYTES:
            self.clear()
            self.held = 0
        ids = self.__getitem__
        return [self._whole(text) if _odd(text) else b"".join(map(ids, text.split())) for text in documents]

    def __missing__(self, word: str) -> bytes:
        if word[-1] in _CLOSE and word[:-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        else:
            found = self._by_model(word) if self.direct else None
            if found is None:
                found = self._whole(word)
        self[word] = found
        self.held += 4 * len(word) + len(found) + 200
        return found

    def _by_model(self, word: str) -> bytes | None:
        """The ids of a word that has only letters."""
        if word.isascii():
            spelled = word.lower() if word.isalpha() else None
        else:
            try:
                spelled = "".join(map(self.letters.__getitem__, word))
            except KeyError:
                spelled = None
        return spelled and array("I", map(_TOKEN_ID, self.model.tokenize(spelled))).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _kinds(part: dict | None, inner: str) -> list[str]:
    """The types of a tokenizer's steps."""
    return [step["type"] for step in (part or {}).get(inner, [])]


def _odd(text: str) -> bool:
    """Whether the text must be encoded as one piece.

    Signs that Python takes for white space and the tokenizer doesn't, and combining marks that
    follow white space.
    """
    if text.isascii():
        return not text.isprintable() and any(sign in text for sign in "\x1c\x1d\x1e\x1f")
    return any(sign in text for sign in "\x1c\x1d\x1e\x1f") or not unicodedata.is_normalized("NFC", text)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the rows with the packed ids of their ``text``, ``end_id`` after each document."""
    end, words = np.array([end_id], "<u4").tobytes(), WordIds(tokenizer_json)
    for batch in slices(batches, "text"):
        yield batch, [found + end for found in words.encode(texts(batch, "text"))]


def encode(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id`` and packed ``ids`` of every row, with ``end_id`` after each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encoded(batches, tokenizer_json, end_id):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids binary")


def train_dictionary(ids: list[bytes]) -> bytes:
    """A dictionary from serialized id arrays; empty when there are too few to learn from."""
    parts = [found[i:i + 4_096] for found in ids for i in range(0, min(len(found), TRAINING_BYTES), 4_096)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every row and store the ids below ``path``, which must not exist.

    Null and empty texts hold the end id alone. Rows with a null id come first; rows that repeat
    an id are stored one after the other, in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, rows.count()))
    sample = encode(rows.sample(share, seed=1), tokenizer_json, end_id, "id")
    dictionary = train_dictionary([bytes(row["ids"]) for row in sample.select(
        F.substring("ids", 1, TRAINING_BYTES).alias("ids")).toLocalIterator()])
    digest = xxhash.xxh64_hexdigest(dictionary)
    (spark.createDataFrame([(digest, dictionary)], "dictionary_hash string, dictionary binary")
     .coalesce(1).write.parquet(f"{path}/dictionary"))

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = (rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text")))
    (ordered.withColumn("shard", F.spark_partition_id())
     .mapInArrow(_pack(dictionary, digest, tokenizer_json, end_id), _pack_schema(kind)).write.parquet(f"{path}/packs"))
    return path


def _pack_schema(kind: str) -> str:
    return (f"shard int, pack int, first_id {kind}, last_id {kind}, "
            f"documents array<struct<id: {kind}, offset: int, length: int, start: bigint, n_tokens: bigint>>, "
            "n_tokens bigint, payload binary, dictionary_hash string")


def _pack(dictionary: bytes, digest: str, tokenizer_json: str, end_id: int):
    """Encode texts and pack their ids, in one step, so that a task needs one Python process."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames, index, size, before, pack, shard = [], [], 0, 0, 0, 0

        def flush() -> pa.RecordBatch:
            kinds = {"offset": pa.int32(), "length": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64()}
            ids = pa.array([entry[0] for entry in index], id_type)
            columns = [pa.array(column, kind) for column, kind in
                       zip(list(zip(*index, strict=True))[1:], kinds.values(), strict=True)]
            documents = pa.StructArray.from_arrays([ids, *columns], names=["id", *kinds])
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([pack], pa.int32()), ids[:1], ids[-1:],
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), documents),
                 pa.array([sum(entry[4] for entry in index)], pa.int64()),
                 pa.array([b"".join(frames)], pa.binary()), pa.array([digest])],
                names=["shard", "pack", "first_id", "last_id", "documents", "n_tokens", "payload", "dictionary_hash"])

        for batch, encoded in _encoded(batches, tokenizer_json, end_id):
            id_type = batch.column("id").type
            for row_id, ids, shard in zip(batch.column("id").to_pylist(), encoded, batch.column("shard").to_pylist(), strict=True):
                frame, count = press.compress(ids), len(ids) // 4
                index.append((row_id, size, len(frame), before, count))
                frames.append(frame)
                size, before = size + len(frame), before + count
                if size >= PACK_BYTES:
                    yield flush()
                    frames, index, size, pack = [], [], 0, pack + 1
        if index:
            yield flush()

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    and packed ``ids``. A filter on ``first_id`` and ``last_id`` of the packs reads few of them.
    """
    packs = spark.read.schema(spark.read.parquet(f"{path}/packs").schema).parquet(f"{path}/packs")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    shards = packs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    kind = packs.schema["first_id"].dataType.simpleString()
    return (packs.select("shard", "documents", "payload", "dictionary_hash").join(F.broadcast(shards), "shard")
            .select("before", "documents", "payload", "dictionary_hash")
            .mapInArrow(_unpack(bytes(dictionary["dictionary"]), dictionary["dictionary_hash"]),
                        f"id {kind}, start bigint, n_tokens bigint, ids binary"))


def _unpack(dictionary: bytes, digest: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in slices(batches, "payload"):
            for i in range(batch.num_rows):
                if batch.column("dictionary_hash")[i].as_py() != digest:
                    raise ValueError("a pack was written with another dictionary")
                payload = memoryview(batch.column("payload")[i].as_buffer())
                documents, before = batch.column("documents")[i].values, batch.column("before")[i].as_py()
                places = zip(documents.field("offset").to_pylist(), documents.field("length").to_pylist(), strict=True)
                ids = [press.decompress(payload[at:at + length]) for at, length in places]
                starts = pa.array(documents.field("start").to_numpy() + before, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [documents.field("id"), starts, documents.field("n_tokens"), pa.array(ids, pa.binary())],
                    names=["id", "start", "n_tokens", "ids"])

    return run
