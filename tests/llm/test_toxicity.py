"""Toxicity with many insults; the texts and insults are made up."""

from __future__ import annotations

import random

from encore.llm import toxicity


def test_every_insult_counts(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abdeghilmnorstu", k=draw.randint(2, 8))) for _ in range(300)]
    insults = ["".join(draw.choices("cfjkpqvwxyz", k=7)) for _ in range(30)]

    def text(*more):
        return " ".join([*draw.choices(words, k=30), *more])

    rows = [(text(insults[i % 30]), 1) for i in range(900)] + [(text(), 0) for _ in range(900)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(i, text(insult)) for i, insult in enumerate(insults)] + [(-1 - i, text()) for i in range(30)]
    scores = toxicity.score(spark.createDataFrame(new, "doc_id int, text string"), model).collect()
    assert all((row["score"] > 0.5) == (row["doc_id"] >= 0) for row in scores)
