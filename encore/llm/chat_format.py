r"""Chat conversations as training text, checked by reading them back.

A turn is rendered as ``### role: text </turn>`` and a line end. The parser cuts the text at
turn ends and takes one backslash away from every escaped control string. A turn is rendered
plainly if the parser then finds the same role and text, and with its control strings escaped
by a backslash otherwise. Escaping ``\###`` gives ``\\###``, so any text survives.

Everything is done with Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", " </turn>\n"
_CONTROL = r"(?:###|</turn>)"
_ROLE_SIGNS = (("%", "%25"), (":", "%3A"), ("\n", "%0A"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*{_CONTROL})", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{_CONTROL})", "$1")


def _render(role: Column, text: Column) -> Column:
    for sign, code in _ROLE_SIGNS:
        role = F.replace(role, F.lit(sign), F.lit(code))
    return F.concat(F.lit(START), _escape(role), F.lit(": "), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``text`` of each, and ``body_start``
    and ``body_length``, where the escaped text lies in the rendered turn."""

    def read(turn: Column) -> Column:
        head = F.length(F.substring_index(turn, ":", 1))
        role = _unescape(F.substring(turn, F.lit(len(START) + 1), head - len(START)))
        for sign, code in reversed(_ROLE_SIGNS):
            role = F.replace(role, F.lit(code), F.lit(sign))
        return F.struct(role.alias("role"), _unescape(F.substring(turn, head + 3, F.length(turn))).alias("text"),
                        (head + 3).alias("body_start"), (F.length(turn) - head - 2).alias("body_length"))

    return F.transform(rendered_turns(formatted), read)


def rendered_turns(formatted: Column) -> Column:
    """The turns as they are written, without their ends."""
    turns = F.split(formatted, END, -1)
    return F.slice(turns, F.lit(1), F.size(turns) - 1)


def _identical(rendered: Column, role: Column, text: Column) -> Column:
    turns = parse(rendered)
    return (F.size(turns) == 1) & (turns[0]["role"] == role) & (turns[0]["text"] == text)


def format_turns(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_mask``.

    ``loss_mask`` names the text to train on: for each turn of ``trained_role``, the turn's
    place, and where its text starts and how long it is in the rendered turn. Turns follow
    their number, then role and text where numbers repeat; null numbers come first. A null role
    or text is empty. Rows with a null id form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conversation_col).alias("id"), F.col(turn_col).alias("turn"),
                        role.alias("role"), text.alias("text"))
    plain, escaped = _render(F.col("role"), F.col("text")), _render(F.col("role"), _escape(F.col("text")))
    rendered = (F.when(_identical(plain, F.col("role"), F.col("text")), plain)
                .when(_identical(escaped, F.col("role"), F.col("text")), escaped)
                .otherwise(F.raise_error(F.lit("a turn cannot be read back"))))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered"))))
    formatted = rows.groupBy("id").agg(ordered.alias("turns")).select(
        "id", F.array_join(F.col("turns.rendered"), "").alias("formatted"))
    mask = F.filter(F.transform(parse(F.col("formatted")), lambda turn, at: F.struct(
        at.alias("turn"), turn["role"].alias("role"), turn["body_start"].alias("start"),
        turn["body_length"].alias("length"))), lambda turn: turn["role"] == trained_role)
    return formatted.select(F.col("id").alias(conversation_col), "formatted", F.transform(mask, lambda m: F.struct(
        m["turn"].alias("turn"), m["start"].alias("start"), m["length"].alias("length"))).alias("loss_mask"))


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    turns = rendered_turns(formatted)
    return F.transform(F.array(turns), lambda all_turns: F.array_join(F.transform(loss_mask, lambda m: _unescape(
        F.substring(all_turns[m["turn"]], m["start"], m["length"]))), ""))[0]


def summarise(conversations: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from the text."""
    turns, loss = parse(F.col("formatted")), masked_text(F.col("formatted"), F.col("loss_mask"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.select(conversation_col, "formatted", turns.alias("turns"), loss.alias("loss"))
            .select(conversation_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars")))
