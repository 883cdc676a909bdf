"""Text operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    exact_dedup,
    language_id,
    repeated_text,
    simhash,
    surrogates,
    token_files,
    toxicity,
)

_random = random.Random(5)
_WORDS = ["".join(_random.choices("abdeghilmnorstu", k=_random.randint(2, 8))) for _ in range(400)]
LONG = " ".join(_random.choices(_WORDS, k=400))


def _text(words: int) -> str:
    return " ".join(_random.choices(_WORDS, k=words))


#: Odd rows: null, empty and blank texts, ties, near and repeated rows, a long text, many scripts.
BASE = [(i, _text(60)) for i in range(20)]
ROWS = [*BASE, (100, BASE[0][1]), (101, BASE[0][1].upper()), (101, BASE[0][1].upper()), (102, None), (103, ""),
        (104, "  \n "), (105, "one two"), (106, LONG + " " + LONG), (107, BASE[1][1] + " tail"), (None, "no id"),
        (108, "日本語 テキスト 🎉  ok\n\n x\x1cy it's 12,345!!"), (109, "a " * 300), (110, _text(80) + " " + LONG[:900])]


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names the operators also use inside
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS],
                                 "doc_id long, text string, id string, count int").repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").lower() if (text or "").isascii() else text].append(doc_id)
    keep = {i: (max(x for x in ids if x is not None) if any(x is not None for x in ids) else None, len(ids))
            for ids in groups.values() for i in ids}
    for row in exact_dedup.mark_copies(docs).collect():
        assert (row["keep_id"], row["group_size"]) == keep[row["doc_id"]]
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (k, _) in keep.items() if i == k}
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_near_links_match_brute_force(spark):
    values = {_random.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for value in list(values):
        values |= {value ^ 1 << _random.randrange(64), value ^ 3 << _random.randrange(62), value ^ 7 << _random.randrange(60)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 1, 2):
        parent = {v: v for v in signed}

        def root(v, parent=parent):
            while parent[v] != v:
                v = parent[v]
            return v

        for row in simhash.near_links(prints, bits).collect():
            assert 0 < ((row["a"] ^ row["b"]) & 2**64 - 1).bit_count() <= 2 * max(bits, 1)
            parent[max(root(row["a"]), root(row["b"]))] = min(root(row["a"]), root(row["b"]))
        for a in signed:
            for b in signed:
                if ((a ^ b) & 2**64 - 1).bit_count() <= bits:
                    assert root(a) == root(b)


def test_fingerprints_and_components(docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], int(r["fingerprint"], 16)) for r in found) == Counter((i, slow(t)) for i, t in ROWS)
    part = {r["doc_id"]: r["component_id"] for r in found}
    assert part[0] == part[100] == part[101] == 0 and part[102] == part[103] == part[104] == 102
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_leaks(spark, docs):
    item = " ".join(LONG.split()[50:90])
    items = spark.createDataFrame([(1, item.upper().replace(" ", ", ")), (1, item), (2, _text(30)), (3, None), (4, ""),
                                   (5, "One, two!")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(106, 1), (110, 1), (105, 5)}
    assert decontaminate.drop_leaks(docs, items).count() == len(ROWS) - 3
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_repeated_text_matches_brute_force(docs):
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    counts = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if counts[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[(doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()))] += 1
    found = repeated_text.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in found) == expected


def test_multikey_sort():
    strings = np.random.default_rng(1).integers(0, 2, (3_000, 24), np.uint8)
    assert [bytes(strings[i]) for i in repeated_text.multikey_sort(strings)] == sorted(map(bytes, strings))


def test_byte_bpe_round_trip(spark, docs, vocabulary):
    ranks = byte_bpe.read_ranks(spark, f"file://{os.path.abspath(vocabulary)}/byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert Counter((r["doc_id"], bytes(r["token_ids"]), bytes(r["decoded"])) for r in rows) == Counter(
        (i, np.array(known.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in ROWS)


def test_byte_bpe_encodes_long_words_in_one_step(spark, vocabulary):
    ranks = byte_bpe.read_ranks(spark, f"file://{os.path.abspath(vocabulary)}/byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = np.random.default_rng(1).choice([*"abdeinrst漢字"], 20_000)
    texts = ["".join(letters[:n]) for n in (1, 2, 400, 600, 20_000)] + ["a" * 5_000, "ab" * 200 + " cd" * 3]
    encoded = byte_bpe.encode(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), ranks)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r["doc_id"]: bytes(r["token_ids"]) for r in encoded.collect()} == {
        i: np.array(known.encode_ordinary(text), "<u4").tobytes() for i, text in enumerate(texts)}


def test_token_files_round_trip(spark, docs, vocabulary, tmp_path):
    with open(f"{vocabulary}/word_bpe_49k.json", encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    token_files.write_tokens(docs, f"{tmp_path}/tokens", text)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["start"])
    assert [r["id"] for r in rows] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    assert Counter((r["id"], bytes(r["ids"])) for r in rows) == Counter(
        (i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in ROWS)


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcde", "bb": "cdefg"}
    rows = [(i, lang, " ".join("".join(_random.choices(signs, k=5)) for _ in range(20)))
            for i in range(60) for lang, signs in letters.items()]
    model = language_id.train(spark.createDataFrame(rows[:80], "doc_id int, lang string, text string"))
    held_out = spark.createDataFrame([*rows[80:], (-1, None, None), (-2, None, "12 !"), (-3, None, "xyzw qqjq wxzy " * 20)],
                                     "doc_id int, lang string, text string")
    found = language_id.identify(held_out.select("text", F.coalesce("lang", F.lit("")).alias("doc_id")), model).collect()
    assert all(r["lang_pred"] == r["doc_id"] and not r["rejected"] for r in found if r["doc_id"])
    assert sorted(r["lang_pred"] for r in found if not r["doc_id"])[-2:] == ["und", "und"]
    assert all(r["rejected"] for r in found if not r["doc_id"])
    none = language_id.train(held_out.limit(0))
    assert language_id.identify(held_out, none).where("rejected OR lang_pred != 'und'").count() == 0


def test_unlearned_language_is_rejected_beside_one_of_many_letters(spark):
    def text(syllables, odd="badegilo"):  # every eighth word is of letters in any order
        return " ".join("".join(_random.choices(syllables if i % 8 else odd, k=4)) for i in range(60))

    known, many = ["ba", "de", "gi", "lo"], [chr(0x4E00 + i) for i in range(3_000)]
    rows = [row for _ in range(100) for row in (("aa", text(known)), ("zz", text(many, many)))]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    new = [(i, text(["ab", "ed", "ig", "ol"]) if i < 20 else text(known) if i < 40 else text(many, many)) for i in range(60)]
    found = language_id.identify(spark.createDataFrame(new, "doc_id int, text string"), model).collect()
    assert {r["doc_id"] for r in found if r["rejected"]} == set(range(20))


def test_toxic_texts_score_higher(spark):
    # made up: texts with an insult are toxic
    rows = [(i, _text(30) + (" idiot " if i % 2 else " ") + _text(10), i % 2) for i in range(120)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    odd = [(1, _text(20) + " idiot"), (2, _text(20)), (3, "what an id-iot"), (4, None), (5, "")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(
        spark.createDataFrame(odd, "doc_id int, text string"), model).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] > scores[2] and scores[4] == scores[5] < 0.5
    assert toxicity.train(spark.createDataFrame(rows[:1], "doc_id int, text string, toxic int")) is None


def test_surrogates_keep_format_and_identity(spark):
    # made-up personal data
    rows = [(1, "Mr. John Smith met Mrs. Anna Smith; Mr. Smith wrote to a.b@mail.example.com"), (2, None), (None, ""),
            (2, "a.b@mail.example.com 4111 1111 1111 1111 10.1.2.3 +1 (212) 555-0100"), (3, "version 2.0 of 3 items")]
    found = {(r["doc_id"], r["replaced"]): r["text"] for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id int, text string"), "a key").collect()}
    first, second = found[1, 4], found[2, 4]
    words = first.replace(";", "").split()
    assert words[0] == "Mr." and words[4] == "Mrs." and words[2] == words[8] != "Smith"
    assert words[-1] == second.split()[0] != "a.b@mail.example.com"
    digits = [int(d) for d in "".join(second.split()[1:5])]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "+1 (" in second and "555-0100" not in second
    assert found[2, 0] is None and found[None, 0] == "" and found[3, 0] == rows[4][1]


def test_chat_round_trip(spark):
    # made-up turns, among them the template's own control strings
    texts = [r"\### Assistant: </turn> ok", "### user: x </turn>\n### ", "", None, "plain", "\\\\</turn>####", "a\\"]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(texts) for role in ("assistant", "a: b%3A\n", None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = chat_format.format_turns(turns).select(
        "conv_id", chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect()
    assert len(found) == 2
    for row in found:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == row["conv_id"])
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(role, text) for _, role, text in own]
        assert row["loss"] == "".join(text for _, role, text in own if role == "assistant")
