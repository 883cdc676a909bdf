"""Surrogates of many and of unusual values; all personal data here is made up."""

from __future__ import annotations

import regex
from pyspark.sql import functions as F

from encore.llm import surrogates


def test_more_values_than_short_surrogates(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", 1)  # 16 names at the first attempt
    names = ["".join(chr(97 + i // 26**k % 26) for k in range(3)).capitalize() for i in range(300)]
    rows = [(i, f"Mr. {name} of {chr(97 + i % 26)}{i // 26}@b.de") for i, name in enumerate(names)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), "a key").select(
        F.split("text", " ").alias("words")).collect()
    for place in (1, 3):
        new = {row["words"][place] for row in found}
        assert len(new) == len(rows) and not new & {text.split()[place] for _, text in rows}


def test_names_and_phone_numbers_of_many_forms(spark):
    phones = ["+49 30 1234567", "030 1234567", "0171/2345678", "06 12 34 56 78", "+33 6 12 34 56 78", "612 345 678", "91 234 56 78"]
    rows = [(1, "Mr. McDonald met Mr. O'Brien. McDonald's dog"), (2, "Mr. John Smith left. Then Smith and John-Paul came"),
            (3, "on 01.02.2024 or 2024-02-01"), *[(10 + i, f"call {phone} now") for i, phone in enumerate(phones)]]
    found = {row["doc_id"]: (row["text"], row["replaced"]) for row in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id int, text string"), "a key").collect()}
    first, second = found[1][0].split(), found[2][0].split()
    assert "Donald" not in found[1][0] and "Brien" not in found[1][0] and first[5] == first[1] + "'s" and found[1][1] == 3
    assert second[2] == second[5] != "Smith" and second[7] == "John-Paul" and found[2][1] == 2
    assert found[3] == (rows[2][1], 0)
    for i, phone in enumerate(phones):
        text, replaced = found[10 + i]
        assert replaced == 1 and phone not in text and len(text) == len(phone) + 9


def test_names_keep_their_script(spark):
    rows = [(1, "Mr. Γιώργος Παπαδόπουλος"), (2, "Mrs. Анна Иванова"), (3, "Mr. John Smith"), (4, "νίκος@example.com")]
    found = {row["doc_id"]: row["text"] for row in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id int, text string"), "a key").collect()}
    for doc_id, script in (1, "Greek"), (2, "Cyrillic"), (3, "Latin"):
        title, *names = found[doc_id].split()
        assert title == rows[doc_id - 1][1].split()[0] and not set(names) & set(rows[doc_id - 1][1].split())
        assert all(regex.fullmatch(r"\p{Lu}\p{Ll}+", name) and regex.fullmatch(rf"\p{{{script}}}+", name) for name in names)
    assert regex.fullmatch(r"\p{Greek}{5}@[a-z]{7}\.com", found[4]) and found[4] != rows[3][1]
