"""Learning toxicity from texts with many copies; the texts are made up."""

from __future__ import annotations

from encore.llm import toxicity


def test_copies_weigh_but_take_one_row(spark, monkeypatch):
    seen, fit = [], toxicity._fit

    def watched(near, toxic, copies, basis):
        seen.append((len(near), copies.sum()))
        return fit(near, toxic, copies, basis)

    monkeypatch.setattr(toxicity, "_fit", watched)
    rows = [("you idiot", 1)] * 500 + [(f"hello number {i}", i % 2) for i in range(20)]
    toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert seen == [(21, 520)]
