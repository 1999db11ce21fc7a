"""Conversations as training text, with the parts that a model learns to write.

A conversation's turns are collected and sorted as structs, adjacent turns of
one role become one message, and messages are joined between control marks:

    <|im_start|>role
    first text<|im_next|>second text<|im_end|>

Texts and roles may hold anything, control marks included: a backslash goes
into every ``<|`` that is not a mark, so the turns can be read back unchanged.
All steps are Spark expressions whose work grows with a conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<|im_start|>"
NEXT = "<|im_next|>"
CLOSE = "<|im_end|>\n"
LINE_BREAK = "<|newline|>"


def escaped(text: Column) -> Column:
    """``text`` without any control mark: each ``<|`` or ``<\\|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _between(text: Column, mark: str) -> Column:
    return F.split(text, rf"\Q{mark}\E")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``, the pieces of its training text.

    A segment is a struct of ``markup``, the ``text`` that follows it (escaped)
    and ``learned``, whether a model is trained on that text.  Other columns
    than ``conv_id``, ``turn``, ``role`` and ``text`` are ignored.

    Turns go by ``turn``, then role and text; those without a number come last.
    Repeated rows stay repeated turns.  A null role or text counts as empty, and
    rows without ``conv_id`` form one conversation.  No rows give no rows.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", LINE_BREAK)
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        "turn",
        role.alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def role_changes(at: Column) -> Column:
        return (at == 0) | (F.get("turns", at)["role"] != F.get("turns", at - 1)["role"])

    def message(start: Column, nth: Column) -> Column:
        end = F.coalesce(F.get("starts", nth + 1), F.size("turns"))
        same_role = F.slice("turns", start + 1, end - start)
        return F.struct(F.get("turns", start)["role"].alias("role"), same_role["text"].alias("texts"))

    def pieces(m: Column) -> Column:
        def piece(text: Column, nth: Column) -> Column:
            opening = F.concat(F.lit(OPEN), m["role"], F.lit("\n"))
            return F.struct(
                F.when(nth == 0, opening).otherwise(NEXT).alias("markup"),
                text.alias("text"),
                (m["role"] == learned_role).alias("learned"),
            )

        closing = F.struct(F.lit(CLOSE).alias("markup"), F.lit("").alias("text"), F.lit(False).alias("learned"))
        return F.concat(F.transform(m["texts"], piece), F.array(closing))

    return (
        collected.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), role_changes))
        .withColumn("messages", F.transform("starts", message))
        .select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    )


def chat_text(segments: Column) -> Column:
    """The training text as one string."""
    return F.array_join(F.transform(segments, lambda s: F.concat(s["markup"], s["text"])), "")


def learned_text(segments: Column) -> Column:
    """All text that a model is trained on, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def read_turns(chat: Column) -> Column:
    """The turns of a training text, each a struct of ``role`` and ``text``."""

    def of_message(message: Column) -> Column:
        head_and_body = F.split(F.substring(message, len(OPEN) + 1, 2**31 - 1), "\n", 2)
        role = unescaped(F.regexp_replace(F.get(head_and_body, F.lit(0)), rf"\Q{LINE_BREAK}\E", "\n"))
        texts = _between(F.get(head_and_body, F.lit(1)), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    messages = F.filter(_between(chat, CLOSE), lambda m: m != "")
    return F.flatten(F.transform(messages, of_message))
