"""The filter audit against applying every order step by step; all texts are made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

from encore.llm import filter_audit


def _fails(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fail in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search(r"[#$%&*|]", text), copied), strict=True) if fail}


def _expected(docs, labels):
    rows, known = [], dict((doc, (quality, toxic)) for doc, quality, toxic in labels)
    for doc, source, text in docs:
        copied = any(other < doc and (same or "") == (text or "") for other, _, same in docs)
        rows.append((source or "", _fails(text or "", copied), *known.get(doc, (0, 0))))
    found = {}
    for part in {row[0] for row in rows}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                failing = [row for row in rows if row[0] == part and name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[name] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(row[1] == {name} for row in failing),
                    sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone))
        for (at, order, step), counts in found.items():
            if at == part:
                found[at, order, step] = (*counts[:6], shares[order[step - 1]])
    return found


def test_every_order_step_by_step(spark):
    long = " ".join(f"word{i}" for i in range(250))
    same = "the same words again " * 60
    texts = [long, long, same, same.upper(), long + " #", "short", "", None, "A" * 5000, "é ß", long.upper() + "|",
             " ".join(["x"] * 99 + [f"y{i}" for i in range(101)]), "\t\n", long, "a\x1cb " * 300, "Straße " * 3]
    docs = [(i, (None, "", "web", "book")[i % 4], text) for i, text in enumerate(texts * 2)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)] + [(1, None, 1), (999, 1, 1)]
    found = filter_audit.audit(spark.createDataFrame(docs, "doc_id long, source string, text string"),
                               spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _expected(docs, labels)
    assert len(found) == 3 * 600


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int")
    kinds = "doc_id long, source string, text string, failed string, digest int"
    assert filter_audit.audit(spark.createDataFrame([], kinds), labels).isEmpty()
    rows = [(1, "a", "x", "y", 1), (1, "a", "x", "y", 1), (None, "a", "x", "y", 1)]  # one of the first two is no copy
    found = filter_audit.audit(spark.createDataFrame(rows, kinds), labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (found["kept"], found["removed"], found["good_lost"]) == (1, 2, 1)
