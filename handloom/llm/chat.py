"""Chat formatting: conversations of role and text become one training string each.

A conversation's rows are collected, sorted by turn and joined into

    <|im_start|>role\\ntext<|im_end|>\\n

Adjacent turns of one role share one message, with ``<|im_sep|>`` between
their texts.  Inside texts every ``<|`` is escaped by a backslash, so a text
cannot open or close a message, and :func:`read_chat` gives back exactly the
turns that went in.

Defined results: a null text or role is empty; rows with equal turns are
ordered by role, then text; repeated rows are all kept; a null turn comes
first; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape_text(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; one more backslash where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Percent signs, line breaks and ``<`` are written as %25, %0A and %3C."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_chats(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, segments (text, loss) and formatted, the segments joined.

    ``rows`` has conv_id, turn, role and text.  ``loss`` is true on exactly
    the segments that hold a text of ``trained_role``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(all_turns: Column) -> Column:
        def of(one: Column, i: Column) -> Column:
            joins = (i > 0) & (F.get(all_turns, i - 1)["role"] == one["role"])
            goes_on = F.coalesce(F.get(all_turns, i + 1)["role"] == one["role"], F.lit(False))
            opening = F.when(joins, F.lit(SEPARATOR)).otherwise(
                F.concat(F.lit(START), escape_role(one["role"]), F.lit("\n")))
            segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
            return F.array(
                segment(opening, F.lit(False)),
                segment(escape_text(one["text"]), one["role"] == trained_role),
                segment(F.when(goes_on, F.lit("")).otherwise(F.lit(END)), F.lit(False)))
        return F.flatten(F.transform(all_turns, of))

    return (turns.select("conv_id", segments(F.col("turns")).alias("segments"))
            .select("conv_id", "segments",
                    F.array_join(F.col("segments.text"), "").alias("formatted")))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    def turns_of(message: Column) -> Column:
        role = unescape_role(F.substring_index(message, "\n", 1))
        texts = F.split(F.substring(message, F.length(F.substring_index(message, "\n", 1)) + 2,
                                    F.length(message)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda text: F.struct(
            role.alias("role"), unescape_text(text).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n", -1)
    messages = F.transform(F.slice(messages, 1, F.size(messages) - 1),
                           lambda m: F.substring(m, len(START) + 1, F.length(m)))
    return F.flatten(F.transform(messages, turns_of))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows`` and digest what is read back from the formatted strings.

    Per conversation: its number of turns, a digest of roles and texts, the
    length and digest of the text under the loss mask, and the length of the
    formatted string.
    """
    chats = format_chats(rows).select(
        "conv_id", "formatted", read_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescape_text(s["text"])), "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
