"""Format conversations as marked-up text for chat training, and read them back.

    <|im_start|>ROLE<|im_sep|>TEXT<|im_next|>TEXT<|im_end|>

Turns are collected per conversation, sorted, and adjacent turns of one role
merged into one block, in which ``<|im_next|>`` keeps them apart. A ``<|`` in
a role or text gets a backslash between its characters (one more if some are
there), so that only the template writes control strings, and taking one
away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(rows: DataFrame, trained_role: str = "assistant", conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the parts of ``formatted`` in order, each with ``loss``:
    whether the model is trained on it, true for the texts of
    ``trained_role`` alone. Turns are ordered by ``turn``, nulls first, then by
    role and text; repeated rows are turns of their own. Null roles and texts
    count as empty, and a null id is a conversation like any other. Other
    columns are not read. An empty table gives no rows. One conversation is
    one output row, so it has to fit into a task's memory.
    """
    turns = F.struct(F.col(turn).alias("turn"), escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
                     escape(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    sorted_turns = rows.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(turns)).alias("turns"))
    places = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (
        (i == 0) | (F.get("turns", i - 1)["role"] != F.get("turns", i)["role"])))
    starts = sorted_turns.select("id", "turns", places.alias("starts"))
    merged = F.transform("starts", lambda at, k: F.struct(
        F.get("turns", at)["role"].alias("role"),
        F.transform(F.slice("turns", at + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - at),
                    lambda t: t["text"]).alias("texts")))

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))

    marks = F.lit(False)
    segments = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.flatten(F.transform(b["texts"], lambda t, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(START), b["role"], F.lit(SEPARATOR))).otherwise(F.lit(NEXT)), marks),
            segment(t, b["role"] == trained_role)))),
        F.array(segment(F.lit(END), marks)))))
    return (starts.select("id", merged.alias("blocks")).select("id", segments.alias("segments"))
            .select(F.col("id").alias(conversation),
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns, an array of (role, text), that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", 2)
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<\|im_next\|>"), lambda t: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(segments: Column) -> Column:
    """All text that the model is trained on, in order, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
