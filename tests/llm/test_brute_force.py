"""Leak search and language models against plain versions of their definitions, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from encore.llm import decontaminate, language_id


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_equal_all_pairs(spark):
    """Items of many sizes, whole, cut short, with changed words and in two parts, in documents of many sizes."""
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(pick.choices(vocabulary, k=size))) for i, size in enumerate([3, 5, 6, 9, 14, 22, 40, 75, 130, 260] * 3)]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([0, 3, 50, 900])))) for i in range(60)]
    for item, text in items:
        words = text.split()
        for share in (1.0, 0.95, 0.85, 0.7):
            part = words[:max(1, round(len(words) * share))]
            around = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 400))) for _ in range(3)]
            docs.append((len(docs), f"{around[0]} {' '.join(part)} {around[1]}"))
            half = len(part) // 2
            docs.append((len(docs), " ".join([*part[:half], around[2][:40], *part[half:]])))
        docs.append((len(docs), text))
    expected = {}
    held = {doc: _shingles(text) for doc, text in docs}
    for item, text in items:
        wanted = _shingles(text)
        for doc, shingles in held.items():
            share = len(wanted & shingles) / len(wanted)
            if share >= 0.8:
                expected[doc, item] = pytest.approx(share)
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id int, text string").repartition(5),
                                     spark.createDataFrame(items, "item_id int, text string"))
    assert {(row["doc_id"], row["item_id"]): row["containment"] for row in found.collect()} == expected
    assert len(expected) > 100


def _plain_cost(word: str, counts: dict[str, int], letters: set[str]) -> float:
    """The negative log probability of a word, straight from the recursive definition.

    A letter that no language has shown speaks for none, so it costs the same under all.
    """
    seen = [Counter() for _ in range(4)]

    def grams(text: str) -> list[str]:
        marked = f"\x02{text}\x03"
        return [marked[max(0, end - 3):end + 1] for end in range(1, len(marked))]

    for known, count in counts.items():
        for gram in grams(known):
            seen[len(gram) - 1][gram] += count
    for size in (3, 2, 1):
        for gram in seen[size]:
            seen[size - 1][gram[1:]] += 1

    def chance(gram: str) -> float:
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / (len(letters) + 1)
        if len(gram) == 1 and gram not in letters:
            return lower
        after = {other: n for other, n in seen[len(gram) - 1].items() if other[:-1] == gram[:-1]}
        if not after:
            return lower
        return (max(after.get(gram, 0) - 0.75, 0) + 0.75 * len(after) * lower) / sum(after.values())

    return -sum(math.log(chance(gram)) for gram in grams(word))


def test_costs_equal_the_definition():
    counts = {"a": {"banana": 3, "bandana": 1, "an": 7, "nab": 2}, "b": {"ωμέγα": 2, "xylem": 1, "ban": 1}}
    letters = {letter for words in counts.values() for word in words for letter in word} | {"\x03"}
    model = language_id.fit(counts)
    words = ["banana", "band", "xan", "q", "μέγας", "an", "ylem"]
    scores = model.score_words(words)
    for word, row in zip(words, scores, strict=True):
        assert list(row[:2]) == pytest.approx([_plain_cost(word, counts[language], letters) for language in model.languages])
        assert row[2] == len(word) + 1
