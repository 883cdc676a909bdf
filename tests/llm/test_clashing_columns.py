"""Columns whose names the operators might use themselves come through unharmed; all rows are made up for the tests."""

from __future__ import annotations

from encore.llm import exact_dedup, language_id, surrogates

CLASHING = {"_key": "k", "_gone": "g", "key": "y", "row": "r", "_row": "w", "_entities": "e", "_names": "n", "names": "m",
            "entities": "s", "id": "i", "replaced": "p"}


def _docs(spark, texts):
    return spark.createDataFrame([(at, text, *[f"{v}{at}" for v in CLASHING.values()]) for at, text in enumerate(texts)],
                                 "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))


def test_exact_copies_are_dropped_from_wide_tables(spark):
    docs = _docs(spark, ["Same", "same", "other", None])
    kept = exact_dedup.drop_copies(docs.union(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.where("doc_id > 0").collect()))


def test_surrogates_leave_other_columns(spark):
    docs = _docs(spark, ["Call Mr. John Smith or john@example.org, said Smith.", "nothing", None])
    found = surrogates.replace_personal_data(docs, "key")
    assert found.columns == [*docs.columns, "replaced_"]
    assert found.drop("text", "replaced_").exceptAll(docs.drop("text")).isEmpty()
    rows = {r["doc_id"]: (r["text"], r["replaced_"]) for r in found.collect()}
    assert rows[1] == ("nothing", 0) and rows[2] == (None, 0)
    assert rows[0][1] == 3 and "Smith" not in rows[0][0] and "john@" not in rows[0][0]


def test_numerals_are_not_letters(spark):
    known = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze sitzt auf der Matte", "de")] * 20, "text string, lang string")
    asked = spark.createDataFrame([(1, "½ ² ①"), (2, "_ 12"), (3, "the mat")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, language_id.train(known)).collect()}
    assert found[1] == found[2] == "und" and found[3] in ("en", "de")
