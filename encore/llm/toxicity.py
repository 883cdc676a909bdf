"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the letter sequences they share, in order but not necessarily adjacent;
gaps weaken a match. An insult therefore stays recognisable with inserted signs or a missing
letter. Landmarks are words that tell toxic texts from others, with common words for contrast.
Kernel values with the landmarks, turned into coordinates by Nyström's method, are the inputs of
a linear support vector machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import WordTable, per_document, replace_text, slices, texts

#: Letters in a shared sequence, and the weight of each position it spans.
SEQUENCE = 3
DECAY = 0.8
#: Landmarks at least, if there are as many words; up to half of them are common ones.
LANDMARKS = 24
#: A word is telling if it is more frequent in toxic texts with a likelihood ratio statistic above
#: this. All such words are landmarks, up to a bound far above the insults of one corpus, but for
#: those whose kernel value with a more telling one is above ``ALIKE``.
SIGNIFICANT = 25
ALIKE = 0.3
MOST_TELLING = 1_000
#: Power of the kernel; higher ones tell an insult from words that share half its letters.
SHARPNESS = 2
#: Labelled texts to learn from, about, of each class.
TEXTS_PER_CLASS = 2_500
_WIDTH = 24
_SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")


def split_words(text: str) -> list[str]:
    """Words in lower case between white space. Letters that stand alone in a row are one word."""
    text = text.lower()
    if _SPACED.search(text):
        text = _SPACED.sub(lambda run: run[0].replace(" ", ""), text)
    return text.split()


def _codes(words: list[bytes], width: int = _WIDTH) -> np.ndarray:
    return np.array(words or [b""], f"S{width}").view(np.uint8).reshape(-1, width)[:len(words)]


def sequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The gap-weighted sequence kernel of pairs of words, given as rows of padded bytes."""
    right = np.where(right == 0, 255, right)
    count, width = right.shape
    shared = np.zeros((SEQUENCE, count, width + 1), np.float32)  # by length, up to each right place
    shared[0] = 1
    total = np.zeros(count, np.float32)
    for place in range(int((left != 0).sum(1).max(initial=0))):
        match = (right == left[:, place, None]) * np.float32(DECAY**2)
        total += (match * shared[-1, :, :-1]).sum(1)
        for size in range(SEQUENCE - 1, 0, -1):
            ends = match * shared[size - 1, :, :-1]
            for at in range(1, width):
                ends[:, at] += DECAY * ends[:, at - 1]
            shared[size, :, 1:] = DECAY * shared[size, :, 1:] + ends
    return total


def _letters(codes: np.ndarray) -> np.ndarray:
    """The letters of each word as a set of bits."""
    bits = np.where(codes == 0, 0, np.left_shift(np.uint64(1), (codes % 64).astype(np.uint64)))
    return np.bitwise_or.reduce(bits, axis=1) if len(codes) else np.zeros(0, np.uint64)


class Landmarks:
    """Kernel values between any words and the landmark words, from 0 to 1."""

    def __init__(self, words: list[str]):
        encoded = [word.encode()[:_WIDTH] for word in words]
        self.codes = _codes(encoded, max(map(len, encoded), default=1))
        self.letters = _letters(self.codes)
        self.needed = np.ceil(np.bitwise_count(self.letters) * 0.75)
        self.own = np.maximum(sequence_kernel(self.codes, self.codes), 1e-9)

    def compare(self, words: list[str]) -> np.ndarray:
        """One row per word. Words without most of a landmark's letters are 0 to it; long words
        are compared piece by piece."""
        out = np.zeros((len(words), len(self.codes)), np.float32)
        pieces = [(row, word[at:at + _WIDTH]) for row, word in enumerate(map(str.encode, words))
                  for at in range(0, max(1, len(word) - _WIDTH // 2), _WIDTH // 2)]
        if not pieces:
            return out
        rows, parts = np.array([row for row, _ in pieces]), _codes([part for _, part in pieces])
        letters = _letters(parts)
        near = np.bitwise_count(letters[:, None] & self.letters) >= self.needed
        length = (parts != 0).sum(axis=1)  # words of like length go together, which saves steps
        asked = np.flatnonzero(near.any(axis=1))
        own = np.ones(len(parts), np.float32)
        for at in np.array_split(asked[np.argsort(length[asked])], len(asked) // 20_000 + 1):
            longest = length[at].max(initial=1)
            own[at] = np.maximum(sequence_kernel(parts[at], parts[at, :longest]), 1e-9)
        first, second = np.nonzero(near)
        order = np.argsort(length[first], kind="stable")
        first, second = first[order], second[order]
        for at in np.array_split(np.arange(len(first)), len(first) // 50_000 + 1):
            a, b = first[at], second[at]
            value = sequence_kernel(parts[a], self.codes[b]) / np.sqrt(own[a] * self.own[b])
            np.maximum.at(out, (rows[a], b), value**SHARPNESS)
        return out


@dataclass
class Model:
    """Landmarks, and the weights and bias that turn the best kernel values into a log odds."""

    words: list[str]
    weights: np.ndarray
    bias: float


def _features(docs: DataFrame, words: list[str], text_col: str) -> DataFrame:
    """The rows with ``near``, each landmark's best kernel value in the text, in its place."""
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = min(1, LANDMARKS / len(words))  # more landmarks take more memory a word
        table = WordTable(Landmarks(words).compare, int(400_000 * share))
        for batch in slices(batches, text_col, int(2_000_000 * share)):
            values, places, counts = table.rows([split_words(text) for text in texts(batch, text_col)])
            best = per_document(values[places], counts, np.maximum)
            yield replace_text(batch, text_col, near=pa.array(list(best), pa.list_(pa.float32())))

    return docs.mapInArrow(run, f"{kept}near array<float>")


def _fit(near: np.ndarray, toxic: np.ndarray, copies: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine in Nyström coordinates, scaled to log odds.

    Each row counts as many times as it has ``copies``.
    """
    values, vectors = np.linalg.eigh(basis)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    inputs = np.hstack([near @ whiten, np.ones((len(near), 1))])
    sign, weight = np.where(toxic, 1.0, -1.0), np.zeros(inputs.shape[1])
    ridge = np.eye(len(weight)) * 1e-2
    ridge[-1, -1] = 0
    for _ in range(50):  # Newton steps on the squared hinge loss
        inside = sign * (inputs @ weight) < 1
        part, counted = inputs[inside], (inputs[inside] * copies[inside, None]).T / copies.sum()
        new = np.linalg.solve(counted @ part + ridge + np.eye(len(weight)) * 1e-9, counted @ sign[inside])
        if np.allclose(new, weight, atol=1e-6):
            break
        weight = new
    margin, scale = inputs @ weight, np.array([1.0, 0.0])
    for _ in range(50):  # Platt scaling
        chance = 1 / (1 + np.exp(-np.clip(scale[0] * margin + scale[1], -30, 30)))
        slope = np.stack([margin, np.ones_like(margin)])
        curve = (slope * copies * chance * (1 - chance)) @ slope.T + np.eye(2) * 1e-6
        scale = scale + np.clip(np.linalg.solve(curve, slope @ (copies * (toxic - chance))), -2, 2)
    return scale[0] * whiten @ weight[:-1], float(scale[0] * weight[-1] + scale[1])


def _different(words: list[str]) -> list[str]:
    """The words that are not much like an earlier one."""
    alike, kept = Landmarks(words).compare(words), []
    for at in range(len(words)):
        if not kept or alike[at, kept].max() <= ALIKE:
            kept.append(at)
    return [words[at] for at in kept]


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          texts_per_class: int = TEXTS_PER_CLASS) -> Model | None:
    """Learn from texts labelled 1 (toxic) or 0; other labels and null texts are left out.

    About ``texts_per_class`` different whole texts of each class are drawn by a hash of the text, and
    weighted by their copies. None if one of the classes has no text.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    return _train(rows.select(F.xxhash64("text").alias("hash"), "toxic"), rows.select("text"), texts_per_class)


def train_by_id(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", texts_per_class: int = TEXTS_PER_CLASS) -> Model | None:
    """Like ``train``, for labels in a table of their own. Only hashes of the texts are moved to meet them."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    marks = docs.select("id", F.xxhash64("text").alias("hash")).join(known, "id").select("hash", "toxic")
    return _train(marks, docs.select("text"), texts_per_class)


def _train(marks: DataFrame, all_texts: DataFrame, texts_per_class: int) -> Model | None:
    """Learn from ``marks``, the hashes of labelled texts with their class, and the texts they are of."""
    counted = marks.groupBy("hash", "toxic").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    sizes, different = {}, {}
    for row in counted.groupBy("toxic").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("texts")).collect():
        sizes[row["toxic"]], different[row["toxic"]] = row["rows"], row["texts"]
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, texts_per_class / different[1]).otherwise(texts_per_class / different[0])
    asked = counted.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).checkpoint()
    drawn = (all_texts.withColumn("hash", F.xxhash64("text")).join(asked, "hash")
             .groupBy("text", "toxic").agg(F.max("copies").alias("copies")).checkpoint())
    seen = drawn.groupBy("toxic").agg(F.sum("copies").alias("rows")).collect()
    rows_bad, rows_good = (max(1, sum(row["rows"] for row in seen if row["toxic"] == k)) for k in (1, 0))
    # near copies mostly share the three words with the least hashes; a word counts once for them all
    found = drawn.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("words"))
    found = found.withColumn("kin", F.slice(F.sort_array(F.transform("words", lambda word: F.xxhash64(word))), 1, 3)).checkpoint()
    kinds = {row["toxic"]: row["n"] for row in found.groupBy("toxic").agg(F.countDistinct("kin").alias("n")).collect()}
    bad, good = (max(1, kinds.get(k, 0)) for k in (1, 0))
    words = (found.select("toxic", "kin", F.explode("words").alias("word")).distinct()
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    expected = (F.col("bad") + F.col("good")) * bad / (bad + good)
    rest = (F.col("bad") + F.col("good")) * good / (bad + good)
    excess = F.when(F.col("bad") > expected, 2 * (F.col("bad") * F.log(F.col("bad") / expected) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / rest)).otherwise(0))).otherwise(0)
    ranked = words.select("word", excess.alias("excess")).orderBy(F.desc("excess"), "word").limit(MOST_TELLING).collect()
    telling = _different([row["word"] for at, row in enumerate(ranked) if at < LANDMARKS // 2 or row["excess"] > SIGNIFICANT])
    common = [row["word"] for row in words.orderBy((F.col("bad") + F.col("good")).desc(), "word").limit(LANDMARKS).collect()]
    marks = telling + [word for word in common if word not in telling][:LANDMARKS // 2]
    if not marks:
        return None
    sample = _features(drawn, marks, "text").toPandas()
    weights, bias = _fit(np.array(sample["near"].tolist(), float), sample["toxic"].to_numpy() == 1, sample["copies"].to_numpy(float),
                         Landmarks(marks).compare(marks).astype(float))
    prior = np.log(sizes[1] / sizes[0]) - np.log(rows_bad / rows_good)  # the classes were drawn alike
    return Model(marks, weights, bias + float(prior))


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of every row, the probability that its text is toxic.

    Null and empty texts match no landmark and get the score of such a text. Without a model all
    scores are 0.
    """
    if model is None:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = F.array(*[F.lit(float(x)) for x in model.weights])
    odds = F.aggregate(F.zip_with("near", weights, lambda a, b: a * b), F.lit(model.bias), lambda a, b: a + b)
    return _features(rows, model.words, "text").select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
