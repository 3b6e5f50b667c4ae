"""Training examples from conversations: one per reply, with everything said before as context.

A turn is written as ``<|turn|>ROLE<|text|>TEXT<|end|>``. Control strings that occur
inside a text are escaped by a backslash after their first character and restored
on reading. Everything is made of DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What may follow the first character of a control string: this template's own marks and those of common chat templates.
_REST = r"(?=\\*(?:\||/?s>|/?INST\]))"


def escaped(text: str | Column) -> Column:
    """The text with one backslash more in every control string, escaped ones included, so that none is left."""
    return F.regexp_replace(text, rf"([<\[]){_REST}", r"$1\\")


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_REST}", "$1")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per reply of ``trained_role``: the conversation up to it, with only the reply trainable.

    Gives the conversation id, ``example`` (from 0), ``last``, ``text`` (the
    formatted turns), and the trainable part as ``loss_start`` and
    ``loss_length`` in code points. Turns after the last reply, or a conversation
    without one, form a last example without trainable text, so every turn is in
    the output. Turns are ordered by number, then role and text; a NULL role or
    text is an empty one. Repeated turns are kept.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)))
    body = F.transform("turns", lambda t: escaped(t["text"]))
    talks = talks.select("conv", F.transform("turns", lambda t: t["role"] == trained_role).alias("trained"),
                         head.alias("head"), body.alias("body"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        length = F.length(part["body"])
        end = start + length + len(END)
        reply = F.struct(start.alias("start"), length.alias("length"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["trained"], F.concat(state["replies"], F.array(reply))).otherwise(
            state["replies"]).alias("replies"))

    none = F.array().cast("array<struct<start: int, length: int, end: int>>")
    replies = F.aggregate(F.arrays_zip("trained", "head", "body"), F.struct(F.lit(0).alias("at"), none.alias("replies")), add)
    whole = F.array_join(F.zip_with("head", "body", lambda h, b: F.concat(h, b, F.lit(END))), "")
    talks = talks.select("conv", whole.alias("whole"), replies.alias("found"))
    rest = F.struct(F.col("found")["at"].alias("start"), F.lit(0).alias("length"), F.col("found")["at"].alias("end"))
    ends = F.element_at(F.col("found")["replies"]["end"], -1)
    complete = F.when(F.size(F.col("found")["replies"]) > 0, ends == F.col("found")["at"]).otherwise(F.lit(False))
    parts = F.when(complete, F.col("found")["replies"]).otherwise(F.concat(F.col("found")["replies"], F.array(rest)))
    rows = talks.select("conv", "whole", parts.alias("parts")).select(
        "conv", "whole", (F.size("parts") - 1).alias("final"), F.posexplode("parts").alias("example", "part"))
    return rows.select(
        F.col("conv").alias(conv_col), "example", (F.col("example") == F.col("final")).alias("last"),
        F.substring("whole", F.lit(1), F.col("part")["end"]).alias("text"),
        F.col("part")["start"].alias("loss_start"), F.col("part")["length"].alias("loss_length"))


def read_back(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation from its examples: ``turns`` (role and text), ``trained`` (all trainable text) and ``chars``.

    Only the last example of a conversation and the trainable parts of the
    others are grouped, not the repeated contexts.
    """
    reply = F.expr("substring(text, loss_start + 1, loss_length)")
    parts = examples.select(
        F.col(conv_col).alias("conv"), F.when(F.col("last"), F.col("text")).alias("whole"),
        F.struct("example", unescaped(reply).alias("reply")).alias("reply"), F.length("text").cast("long").alias("chars"))
    talks = parts.groupBy("conv").agg(F.collect_list("whole")[0].alias("whole"),
                                      F.sort_array(F.collect_list("reply")).alias("replies"), F.sum("chars").alias("chars"))
    marked = F.slice(F.split("whole", r"<\|turn\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        text = F.split(part, r"<\|text\|>")
        return F.struct(unescaped(text[0]).alias("role"),
                        unescaped(F.substring(text[1], F.lit(1), F.length(text[1]) - len(END))).alias("text"))

    return talks.select(F.col("conv").alias(conv_col), F.transform(marked, turn).alias("turns"),
                        F.array_join(F.col("replies")["reply"], "").alias("trained"), "chars")
