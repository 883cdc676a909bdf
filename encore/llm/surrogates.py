"""Personal data replaced by surrogates of the same kind.

Addresses, numbers, secrets and names are found by pattern and replaced by invented ones. A
surrogate follows from a secret key and the value alone, so a value has the same surrogate
wherever it occurs. It keeps the format: signs and letter case, the checksum state of card
numbers, the country code of phone numbers, and the gender and script of names.

Surrogates of all distinct values are compared. Where two values share one, or one equals a
value that occurs in the texts, the value tries its next surrogate. Later tries at names and mail
addresses are longer, so that there is always a free one. Everything is done with
Spark's own functions, and texts are not shuffled unless such retries are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import new_workspace

_WOMEN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
_MEN = r"Mr|Herr|Monsieur|Señor|Господин"
_NAME = r"\p{Lu}(?:[\p{L}\p{M}]+|(?=['’]\p{Lu}))(?:['’-]\p{Lu}[\p{L}\p{M}]+)*"
_BARE = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_]){_NAME}"
#: Phone numbers: American, with a country code, French, German and Spanish.
_PHONES = [
    r"(?<![\d\w])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\w+])\+[1-9](?:[ ()./-]{0,3}\d){7,14}(?!\d)",
    r"(?<![\w.,/-])0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}(?!\d)",
    r"(?<![\w.,/-])\(?0[1-9]\d{1,3}\)?(?: ?[/-] ?| )(?=(?:[ -]?\d){5})\d{2,8}(?:[ -]\d{2,4}){0,3}(?!\d)",
    r"(?<![\w.,/-])[6-9](?:\d{2}[ -]\d{3}[ -]\d{3}|\d{2}(?:[ -]\d{2}){3}|\d[ -]\d{3}(?:[ -]\d{2}){2})(?!\d)",
]
#: What each kind looks like, in the order of trial.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"\b(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,128}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "|".join(_PHONES),
    "woman": rf"\b(?:{_WOMEN})\.? {_NAME}(?: {_NAME})?",
    "man": rf"\b(?:{_MEN})\.? {_NAME}(?: {_NAME})?",
}
_ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: Texts without these signs hold none of the kinds.
_HINT = rf"[0-9@]|(?:{_WOMEN}|{_MEN})\.? "
#: Syllables of an invented name before its ending, at the first attempt.
SYLLABLES = 4
_SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze", "lu", "ne"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "лу", "не"],
    "greek": ["βα", "δε", "φι", "γο", "κα", "λε", "μι", "νο", "πα", "ρε", "σι", "το", "θα", "ζε", "λυ", "νε"],
}
#: Sixteen letters that stand for others in addresses and numbers.
_LETTERS = {"latin": "bcdfghjklmnprstv", "cyrillic": "бвгджзклмнпрстфх", "greek": "βγδζθκλμνξπρστφχ"}
#: Endings of given names and surnames for women and men.
_ENDINGS = {"latin": {"given": ("lina", "bert"), "surname": ("man", "man")},
            "cyrillic": {"given": ("на", "слав"), "surname": ("нова", "нов")},
            "greek": {"given": ("να", "νος"), "surname": ("κου", "κος")}}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _in_script(text: Column, build: Callable[[str], Column]) -> Column:
    """What ``build`` gives for the script of a text; scripts without letters of their own here get Latin ones."""
    return (F.when(text.rlike(r"\p{IsCyrillic}"), build("cyrillic"))
            .when(text.rlike(r"\p{IsGreek}"), build("greek")).otherwise(build("latin")))


def _kind(entity: Column) -> Column:
    out = None
    for kind, pattern in KINDS.items():
        same = entity.rlike(f"^(?:{pattern})$")
        out = F.when(same, kind) if out is None else out.when(same, kind)
    return out


def _units(entity: Column) -> Column:
    """The values that get surrogates: the whole entity, or the names after a title.

    Each has its kind and the value in one spelling, by which it is recognised again.
    """
    return _let(_kind(entity), lambda kind: _units_of(entity, kind))


def _units_of(entity: Column, kind: Column) -> Column:
    words = F.split(entity, " ")
    names = F.transform(F.slice(words, F.lit(2), F.size(words)), lambda word, at: F.concat_ws(
        "|", F.when(at == F.size(words) - 2, "surname").otherwise("given"), kind, word))
    plain = F.when(kind.isin("card", "phone", "social"), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))
    return F.when(kind.isin("woman", "man"), names).otherwise(F.array(F.concat_ws("|", kind, plain)))


def _hash(key: str, unit: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), unit), 256)


def _filled(value: Column, digest: Column) -> Column:
    """The value with other letters and digits of the same case and script."""
    signs = F.split(value, "")
    digits = F.translate(digest, "abcdef", "172839")

    def fill(sign: Column, at: Column) -> Column:
        place = at % 64 + 1
        letter = _in_script(sign, lambda script: F.translate(
            F.substring(digest, place, F.lit(1)), "0123456789abcdef", _LETTERS[script]))
        return (F.when(sign.rlike(r"^\d"), F.substring(digits, place, F.lit(1)))
                .when(sign.rlike(r"^\p{Lu}"), F.upper(letter)).when(sign.rlike(r"^\p{L}"), letter).otherwise(sign))

    return F.array_join(F.transform(signs, fill), "")


def _checksum(number: Column) -> Column:
    """The sum of a card number's digits, every second one from the right doubled, modulo 10."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    doubled = F.transform(digits, lambda digit, at: F.when(at % 2 == 1, F.when(
        digit.cast("int") > 4, digit.cast("int") * 2 - 9).otherwise(digit.cast("int") * 2)).otherwise(digit.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10


def _name(digest: Column, unit: Column, attempt: Column) -> Column:
    """An invented name of the gender and script of the one in ``unit``, a syllable longer each attempt."""
    parts = F.split(unit, r"\|")

    def build(script: str) -> Column:
        syllables = F.array(*map(F.lit, _SYLLABLES[script]))
        chosen = F.transform(F.split(F.substring(digest, F.lit(1), attempt + SYLLABLES), ""),
                             lambda sign: syllables[F.conv(sign, 16, 10).cast("int")])
        given, surname = _ENDINGS[script]["given"], _ENDINGS[script]["surname"]
        woman = parts[1] == "woman"
        ending = F.when(parts[0] == "given", F.when(woman, given[0]).otherwise(given[1])).otherwise(
            F.when(woman, surname[0]).otherwise(surname[1]))
        return F.initcap(F.concat(F.array_join(chosen, ""), ending))

    return _in_script(parts[2], build)


def _surrogate(entity: Column, attempts: Column, key: str) -> Column:
    """What replaces an entity; ``attempts`` maps the units that need a later try to its number."""
    def attempt(unit: Column) -> Column:
        return F.coalesce(F.try_element_at(attempts, unit), F.lit(0))

    def digest(unit: Column) -> Column:
        return _hash(key, unit, attempt(unit))

    def named(units: Column) -> Column:
        return F.concat_ws(" ", F.array(F.substring_index(entity, " ", 1)),
                           F.transform(units, lambda unit: _let(digest(unit), lambda own: _name(own, unit, attempt(unit)))))

    def plain(kind: Column, own: Column, more: Column) -> Column:
        octets = [F.conv(F.substring(own, i, 2), 16, 10).cast("int") % 254 + 1 for i in (1, 3, 5, 7)]
        return (F.when(kind == "secret", F.substring(F.repeat(own, 2), F.lit(1), F.length(entity)))
                .when(kind == "ip", F.concat_ws(".", *[octet.cast("string") for octet in octets]))
                .otherwise(_let(_filled(entity, own), lambda filled: finished(kind, filled, own, more))))

    def finished(kind: Column, filled: Column, own: Column, more: Column) -> Column:
        longer = F.substring(F.translate(F.reverse(own), "0123456789", "ghijklmnop"), F.lit(1), more)
        email = F.concat(longer, F.regexp_replace(filled, r"[^.]*$", ""), F.substring_index(entity, ".", -1))
        last = (F.substring(filled, -1, 1).cast("int") + _checksum(entity) - _checksum(filled) + 10) % 10
        card = F.concat(F.substring(filled, F.lit(1), F.length(filled) - 1), last.cast("string"))
        code = F.regexp_extract(entity, r"^(?:\+\d{1,3}|\(?0\d|[6-9](?=(?:\D?\d){8}$))", 0)
        phone = F.concat(code, F.substring(filled, F.length(code) + 1, F.length(filled)))
        return F.when(kind == "email", email).when(kind == "card", card).when(kind == "phone", phone).otherwise(filled)

    return _let(_kind(entity), lambda kind: _let(_units_of(entity, kind), lambda units: F.when(
        kind.isin("woman", "man"), named(units)).otherwise(_let(digest(units[0]), lambda own: plain(kind, own, attempt(units[0]))))))


def _retries(found: DataFrame, key: str) -> DataFrame | None:
    """``unit`` and ``attempt`` of the units whose first surrogate is taken; None if none is.

    A surrogate belongs to the smallest unit that asks for it, and never to one that occurs.
    """
    none = F.create_map().cast("map<string,int>")
    units = found.select(F.explode(_units(F.col("entity"))).alias("unit"), "entity").groupBy("unit").agg(
        F.min("entity").alias("entity"), F.lit(0).alias("attempt")).checkpoint()
    real = units.select(F.col("unit").alias("taken"))
    while True:
        single = ~F.col("unit").rlike("^(?:given|surname)")
        tried = F.map_from_arrays(F.array("unit"), F.array("attempt"))
        made = F.when(single, _let(_surrogate(F.col("entity"), tried, key), lambda new: _units(new)[0])).otherwise(
            F.concat_ws("|", F.substring_index("unit", "|", 2), _name(
                _hash(key, F.col("unit"), F.col("attempt")), F.col("unit"), F.col("attempt"))))
        offered = units.withColumn("made", made)
        owners = offered.groupBy("made").agg(F.min("unit").alias("owner"))
        state = (offered.join(owners, "made").join(real, F.col("made") == F.col("taken"), "left")
                 .select("unit", "entity", "attempt", ((F.col("unit") != F.col("owner")) | F.col("taken").isNotNull())
                         .alias("refused"))).checkpoint()
        refused = state.where("refused").count()
        units = state.select("unit", "entity", (F.col("attempt") + F.col("refused").cast("int")).alias("attempt"))
        if not refused:
            break
    later = units.where("attempt > 0").select("unit", "attempt")
    return None if later.isEmpty() else later


def _names(entities: Column, attempts: Column, key: str) -> Column:
    """Each name after a title in a text, as ``word``, with its surrogate ``new``."""
    titled = F.filter(entities, lambda entity: entity.rlike(rf"^(?:{_WOMEN}|{_MEN})\.? "))

    def pair(unit: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(attempts, unit), F.lit(0))
        return F.struct(F.substring_index(unit, "|", -1).alias("word"),
                        _name(_hash(key, unit, attempt), unit, attempt).alias("new"))

    return F.transform(F.array_distinct(F.flatten(F.transform(titled, _units))), pair)


def _mentions(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_BARE), F.lit(0))


def _rename(text: Column, names: Column) -> Column:
    """The text with surrogates for the ``names`` that stand in it without a title."""
    def swap(gap: Column, word: Column) -> Column:
        new = F.get(F.filter(names, lambda name: name["word"] == word), F.lit(0))["new"]
        return F.concat(gap, F.coalesce(new, word, F.lit("")))

    return F.when(F.size(names) == 0, text).otherwise(
        F.array_join(F.zip_with(F.split(text, _BARE, -1), _mentions(text), swap), ""))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows with surrogates in their text, and ``replaced``, the number of entities.

    A name found after a title is also replaced where it stands alone in the same text.
    Texts without personal data come back unchanged, null ones as null with 0. ``key`` must be
    kept secret; another key gives other surrogates. Rows may repeat ids or have none. Other columns
    stay as they are; if one is called ``replaced``, the new column has a ``_`` more at its end.
    """
    count_col = "replaced"
    while count_col in docs.columns:
        count_col += "_"
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    holds = F.coalesce(F.col("text").rlike(_HINT), F.lit(False))
    entities = F.when(holds, F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    found = rows.select("id", F.explode(F.array_distinct(entities)).alias("entity"))
    path = new_workspace(docs.sparkSession, "surrogates")
    found.write.parquet(f"{path}/found")
    found = docs.sparkSession.read.parquet(f"{path}/found")
    later = _retries(found, key)
    attempts = F.create_map().cast("map<string,int>")
    if later is not None:
        (found.select("id", F.explode(_units(F.col("entity"))).alias("unit")).distinct().join(later, "unit")
         .groupBy(F.col("id").alias("known")).agg(
             F.map_from_entries(F.collect_list(F.struct("unit", "attempt"))).alias("attempts"))
         .write.parquet(f"{path}/later"))  # read back, so that its size decides on a broadcast
        rows = rows.join(docs.sparkSession.read.parquet(f"{path}/later"), F.col("id").eqNullSafe(F.col("known")), "left")
        attempts = F.coalesce(F.col("attempts"), attempts)
    between = F.split("text", _ANY, -1)
    changed = F.array_join(F.zip_with(between, F.transform("entities", lambda e: _surrogate(e, attempts, key)),
                                      lambda text, new: F.concat(_rename(text, F.col("names")), F.coalesce(new, F.lit("")))), "")
    bare = F.when(F.size("names") == 0, 0).otherwise(F.size(F.filter(
        F.flatten(F.transform(between, _mentions)), lambda word: F.exists("names", lambda name: name["word"] == word))))
    some = F.coalesce(F.size("entities") > 0, F.lit(False))
    done = rows.withColumn("entities", entities).withColumn("names", _names(F.col("entities"), attempts, key)).select(
        "row", F.when(some, changed).otherwise(F.col("text")).alias("text"),
        F.when(some, F.size("entities") + bare).otherwise(0).alias("count"))
    return done.select(*[(F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns],
                       F.col("count").alias(count_col))
