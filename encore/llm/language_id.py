"""Language identification with one character language model per language.

Each language has an interpolated Kneser-Ney model over the letters of its words. The n-grams
are kept as sorted arrays of hashes, with the log probability under every language beside
them. A text belongs to the language with the lowest cross-entropy per letter. Texts that
none of the languages explains as well as it explains its own are rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import WordTable, per_document, replace_text, slices, texts

UNDETERMINED = "und"
ORDER = 4
DISCOUNT = 0.75
#: Training texts per language; about as many are drawn at random when there are more.
TEXTS_PER_LANGUAGE = 3_000
#: A text may exceed its language's mean cross-entropy by ``ROOM`` times what all but this share of
#: the calibration texts need. The share leaves out texts with a wrong label.
OUTLIERS = 0.05
ROOM = 5
#: The least room per letter, and the least for short texts, which shrinks with the root of the letters.
LEAST_ROOM = (0.25, 4.0)

_LETTERS = regex.compile(r"\p{L}+")


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the letters with 0 to ``ORDER`` - 1 letters before them, in a row for each.

    A word starts with a mark and ends with another. Also the hashes of the contexts alone, the
    place of each letter's word and the number of its context letters.
    """
    marked = ["\x02" + word.lower() + "\x03" for word in words]
    counts = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), counts)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    rows, hashed = [], np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        earlier = np.concatenate([np.zeros(min(back, len(codes)), np.uint64), codes[:max(0, len(codes) - back)]])
        hashed = (hashed ^ (earlier + np.uint64(back << 32))) * np.uint64(0x9E3779B97F4A7C15)
        hashed = hashed ^ (hashed >> np.uint64(32))
        rows.append(hashed)
    inside = place > 0  # the start mark is a context, never predicted
    grams = np.stack(rows)
    contexts = np.roll(np.roll(grams, 1, axis=0), 1, axis=1)  # one letter earlier, one letter shorter
    return grams[:, inside], contexts[:, inside], owner[inside], np.minimum(place[inside], ORDER - 1)


@dataclass
class Model:
    """By number of context letters: n-gram hashes with their costs (negative log
    probabilities) by language, and context hashes with the cost of leaving them."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: float
    limits: np.ndarray | None = None

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word, its negative log probability by language, and its letters."""
        out = np.zeros((len(words), len(self.languages) + 1))
        if not words:
            return out
        pieces = [(at, run) for at, word in enumerate(words) for run in _LETTERS.findall(word)]
        if not pieces:
            return out
        places, runs = zip(*pieces, strict=True)
        grams, contexts, owner, known = _grams(list(runs))
        costs = np.zeros((grams.shape[1], len(self.languages)))
        left = np.arange(grams.shape[1])
        for back in range(ORDER - 1, -1, -1):
            long = known[left] >= back
            hit = _find(self.grams[back], grams[back][left], costs, left, long)
            if back:
                _find(self.contexts[back], contexts[back][left], costs, left, long & ~hit)
            left = left[~hit]
        costs[left] += self.unseen
        owner = np.asarray(places)[owner]
        for i in range(len(self.languages)):
            out[:, i] = np.bincount(owner, costs[:, i], len(words))
        out[:, -1] = np.bincount(owner, minlength=len(words))
        return out


def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, costs: np.ndarray,
          places: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Add the costs of the hashes ``asked`` for that the table holds; tells which it holds."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(wanted), bool)
    near = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = asked & (keys[near] == wanted)
    costs[places[hit]] += values[near[hit]]
    return hit


def fit(counts: dict[str, dict[str, int]]) -> Model:
    """Kneser-Ney models from the word counts of each language.

    The probability of a letter after a context is its discounted count there plus the freed
    share times its probability after the context without its first letter. Shorter contexts
    count the different letters that precede them instead of occurrences.
    """
    languages = sorted(counts)
    tables: list[dict[str, dict]] = []  # by context length: n-gram -> counts by language
    for back in range(ORDER):
        tables.append(defaultdict(lambda: np.zeros(len(languages))))
    for place, language in enumerate(languages):
        for word, count in counts[language].items():
            marked = "\x02" + word.lower() + "\x03"
            for end in range(1, len(marked)):
                tables[min(end, ORDER - 1)][marked[max(0, end - ORDER + 1):end + 1]][place] += count
    for back in range(ORDER - 1, 0, -1):
        for gram, seen in tables[back].items():
            tables[back - 1][gram[1:]] += seen > 0
    letters = max(1, len(tables[0]))
    below = {"": np.full(len(languages), 1 / (letters + 1))}
    grams, contexts = [], []
    for back in range(ORDER):
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((2, len(languages))))
        for gram, seen in tables[back].items():
            totals[gram[:-1]] += np.stack([seen, seen > 0])
        here = {}
        for gram, seen in tables[back].items():
            total, kinds = totals[gram[:-1]]
            lower = below[gram[1:] if back else ""]
            known = np.maximum(total, 1)
            here[gram] = np.where(total > 0, np.maximum(seen - DISCOUNT, 0) / known
                                  + DISCOUNT * kinds / known * lower, lower)
        below = here
        freed = {context: np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                 for context, (total, kinds) in totals.items()}
        grams.append(_sorted_costs(here, back + 1, len(languages)))
        contexts.append(_sorted_costs(freed, back, len(languages)))
    return Model(languages, grams, contexts, float(np.log(letters + 1)))


def _sorted_costs(table: dict[str, np.ndarray], size: int, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of n-grams of ``size`` letters, as ``_grams`` hashes them, and their costs."""
    codes = np.frombuffer("".join(table).encode("utf-32-le"), "<u4").astype(np.uint64)
    codes = codes.reshape(len(table), size)
    hashed = np.zeros(len(codes), np.uint64)
    for step in range(size):
        hashed = (hashed ^ (codes[:, size - 1 - step] + np.uint64(step << 32))) * np.uint64(0x9E3779B97F4A7C15)
        hashed = hashed ^ (hashed >> np.uint64(32))
    order = np.argsort(hashed)
    return hashed[order], -np.log(np.array(list(table.values())).reshape(-1, languages))[order]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit and calibrate models on rows with a language; rows without one are left out.

    Spark draws about ``texts_per_language`` whole texts of each language, by a hash of the
    text, and counts their words; the counts of that bounded sample come to the driver. A fifth of
    the sample is not learned from but sets the limits for rejection. Without
    labelled texts the model knows no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], [], [], 0.0, np.zeros((0, 2)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, texts_per_language / n)])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    aside = F.pmod(F.xxhash64(F.lit("aside"), "text"), F.lit(5)) == 0
    words = (drawn.where(~aside).select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").count())
    counts: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    for row in words.toLocalIterator():
        counts[row["lang"]][row["word"]] = row["count"]
    model = fit(counts)
    own = F.create_map(*[x for at, lang in enumerate(model.languages)
                         for x in (F.lit(lang), F.col("costs")[at] / F.col("letters"))])[F.col("lang")]
    scored = _score(drawn.where(aside).distinct(), model, "text").where("letters > 0").select(
        "lang", "letters", own.alias("cost")).checkpoint()
    means = scored.groupBy("lang").agg((F.sum(F.col("cost") * F.col("letters")) / F.sum("letters")).alias("mean"))
    excess = F.col("cost") - F.col("mean")
    tops = [F.percentile_approx(x, 1 - OUTLIERS, 100_000) for x in (excess, excess * F.sqrt("letters"))]
    limits = {}
    for row in scored.join(means, "lang").groupBy("lang", "mean").agg(*[top.alias(f"top{i}") for i, top in enumerate(tops)]).collect():
        flat, short = (max(ROOM * row[f"top{i}"], least) for i, least in enumerate(LEAST_ROOM))
        limits[row["lang"]] = (row["mean"] + flat, short)
    model.limits = np.array([limits.get(lang, (np.inf, 1.0)) for lang in model.languages])
    return model


def _score(docs: DataFrame, model: Model, text_col: str) -> DataFrame:
    """The rows with ``costs`` by language and ``letters`` in place of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.score_words)
        for batch in slices(batches, text_col):
            values, places, counts = table.rows([text.split() for text in texts(batch, text_col)])
            sums = per_document(values[places], counts, np.add)
            yield replace_text(batch, text_col, costs=pa.array(list(sums[:, :-1]), pa.list_(pa.float64())),
                               letters=pa.array(sums[:, -1].astype(np.int64)))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    return docs.mapInArrow(run, f"{kept}, costs array<double>, letters long")


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``rejected`` of every row.

    ``score`` is the share of the best language when the cross-entropies per letter are turned
    into probabilities. ``rejected`` marks texts whose cross-entropy lies above the calibrated
    limit of their language; the limit is wider for short texts. Texts that are null or have no
    letter are ``und`` with score 0, and rejected. A model that knows no language calls every text
    ``und`` and rejects none.
    """
    if not model.languages:
        return docs.select(F.col(id_col), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("rejected"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    costs = F.transform("costs", lambda c: c / F.col("letters"))
    best = F.array_min("per_letter")
    at = F.array_position("per_letter", best).cast("int") - 1
    names = F.array(*map(F.lit, model.languages))
    limits = F.array(*[F.lit(float(x)) for x in model.limits[:, 0]])
    spreads = F.array(*[F.lit(float(x)) for x in model.limits[:, 1]])
    total = F.aggregate("per_letter", F.lit(0.0),
                        lambda acc, c: acc + F.exp((best - c) * F.least(F.col("letters"), F.lit(50))))
    blank = F.col("letters") == 0
    return (_score(rows, model, "text")
            .withColumn("per_letter", F.when(~blank, costs))
            .select(F.col("id").alias(id_col),
                    F.when(blank, UNDETERMINED).otherwise(names[at]).alias("lang_pred"),
                    F.when(blank, 0.0).otherwise(1 / total).alias("score"),
                    F.when(blank, True).otherwise(
                        (best - limits[at]) * F.sqrt("letters") > spreads[at]).alias("rejected")))
