"""Dropping documents whose ids repeat or are null."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from encore.llm import decontaminate, exact_dedup

LONG = "one two three four five six seven eight nine ten eleven twelve"
OTHER = "an old boat drifts down a quiet river past green hills at dawn"


def _kept(docs):
    return Counter((row["doc_id"], row["text"]) for row in docs.collect())


def test_only_the_dropped_row_of_an_id_goes(spark):
    rows = [(None, LONG), (None, OTHER), (1, "same"), (1, "other"), (2, "same"), (3, "twice"), (3, "twice"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _kept(exact_dedup.drop_copies(docs)) == Counter(set(rows) - {(1, "same")})
    items = spark.createDataFrame([(1, LONG)], "item_id int, text string")
    assert _kept(decontaminate.drop_leaks(docs, items)) == Counter(rows) - Counter([(None, LONG)])


def test_near_copies_and_blank_texts_without_ids(spark):
    rows = [(None, LONG), (4, LONG + " "), (4, OTHER), (None, OTHER + "\n"), (None, "a third text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == Counter([rows[1], rows[2], rows[4]])
    blank = spark.createDataFrame([(None, LONG, "en"), (None, "  ", "en")], "doc_id long, text string, lang string")
    assert _kept(corpus_pipeline.keep_known_languages(spark, blank, "")) == Counter([(None, LONG)])
